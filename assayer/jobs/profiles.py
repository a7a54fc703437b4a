"""Profiling and rule-suggestion jobs over the banking tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.jobs.common import BANKING_TABLES, banking_catalog, read
from assayer.operators import profile as PR
from assayer.operators import suggest as SG
from assayer.plans.rules import rule_from_row
from assayer.plans.suite import run_rules
from assayer.session import new_work_dir
from assayer.sources import csv_lines as CL
from assayer.sources.tables import TableCatalog

PRIMARY_TABLE = "transactions"


def _all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read(spark, data_dir, name) for name in BANKING_TABLES}


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distinct counts and extremes of every customers column."""
    return PR.profile_stats(spark, read(spark, data_dir, "customers"))


def customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten example values of every customers column."""
    return PR.profile_values(spark, read(spark, data_dir, "customers"))


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full profile of the transactions table."""
    return PR.profile(spark, read(spark, data_dir, "transactions"), "transactions").select(*PR.PROFILE_COLUMNS)


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full profile of all eleven banking tables, one row per table and column."""
    return PR.profile_tables(spark, _all_tables(spark, data_dir)).select(*PR.PROFILE_COLUMNS)


def transaction_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap wide profile of transactions: exact counts, approximate distinct counts."""
    return PR.approx_distinct_profile(read(spark, data_dir, "transactions"))


def upload_inferred_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each uploaded CSV file with types inferred from the text."""
    lines = read(spark, data_dir, "upload_lines")
    width = CL.header_width(lines)
    names = CL.header_names(lines, width)
    fields = CL.split_fields(F.col("line"), width)
    records = CL.data_lines(lines).select("file_name", fields.alias("_f"))
    cells = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), CL.null_tokens(F.col(f"_f._c{i}")).alias("value"))
                      for i in range(width)])
    # Cells are counted by file and place; only then do the few columns get their names.
    found = PR.inferred_profile(records.select("file_name", F.inline(cells)), ["file_name", "ordinal"])
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_count", "unique_count", "null_count")]
    # A file whose header has a column but no record lines still gets a row.
    return names.join(found, ["file_name", "ordinal"], "left").select(
        "file_name", "column_name", F.col("ordinal").cast("int").alias("ordinal"), F.coalesce("type_class", F.lit("text")).alias("type_class"),
        F.coalesce("nullable", F.lit(False)).alias("nullable"), *counts, "min_value", "max_value")


def customer_column_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column rule suggestions from the customers profile."""
    prof = PR.profile(spark, read(spark, data_dir, "customers"), "customers", samples=False)
    return SG.column_rules(prof).select("table_name", "target_column", "rule_type", "parameters", "severity",
                                        "confidence")


def shared_column_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-count rules for column names transactions shares with the other tables."""
    listing = PR.column_listing(_all_tables(spark, data_dir), spark)
    return SG.shared_column_rules(listing, PRIMARY_TABLE)


def amount_check_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """SUM equality rules between amount columns of transactions and the other tables."""
    listing = PR.column_listing(_all_tables(spark, data_dir), spark)
    return SG.amount_rules(listing, PRIMARY_TABLE)


def suggested_rule_catalog(spark: SparkSession, tables: dict[str, DataFrame], primary: str) -> DataFrame:
    """All suggestions as rule-catalog rows (rule_id, rule_set, ..., table2, confidence).

    Suggestions need counts and extremes only, so the profiles skip example values.
    """
    profiles = PR.profile_tables(spark, tables, samples=False)
    per_column = SG.column_rules(profiles).select(
        "table_name", "target_column", "rule_type", F.lit(None).cast("string").alias("table2"),
        "parameters", "severity", F.col("confidence").cast("double").alias("confidence"), "description")
    listing = PR.column_listing(tables, spark)
    shared = SG.shared_column_rules(listing, primary).select(
        F.lit(primary).alias("table_name"), "target_column", "rule_type", "table2",
        SG.shared_rule_parameters(primary).alias("parameters"), "severity",
        F.lit(None).cast("double").alias("confidence"),
        F.format_string("%s has as many distinct values in %s as in %s", F.col("target_column"),
                        F.lit(primary), F.col("table2")).alias("description"))
    amounts = SG.amount_rules(listing, primary).select(
        F.lit(primary).alias("table_name"), F.col("column1").alias("target_column"),
        F.lit("different_statistical_comparison").alias("rule_type"), "table2",
        SG.amount_rule_parameters(primary).alias("parameters"), "severity",
        F.lit(None).cast("double").alias("confidence"),
        F.format_string("SUM(%s) of %s equals SUM(%s) of %s", F.col("column1"), F.lit(primary),
                        F.col("column2"), F.col("table2")).alias("description"))
    rules = per_column.unionByName(shared).unionByName(amounts)
    rule_id = F.concat_ws(":", F.lit("suggested"), F.col("table_name"), F.col("target_column"), F.col("rule_type"),
                          F.coalesce(F.col("table2"), F.lit("")))
    return rules.select(
        rule_id.alias("rule_id"), F.lit("suggested").alias("rule_set"), F.col("description").alias("rule_name"),
        "rule_type", "table_name", "target_column", "parameters", "severity", F.lit(True).alias("enabled"),
        F.lit("profiler").alias("created_by"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("created_at"),
        "table2", "confidence")


def profile_and_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every table, suggest rules, and write them as a runnable rule catalog.

    The catalog is written under the session's shared folder and read back, so
    the returned rows are exactly the stored rule set (and the profile scans
    are not repeated by later readers).
    """
    catalog = suggested_rule_catalog(spark, _all_tables(spark, data_dir), PRIMARY_TABLE)
    path = new_work_dir(spark, "suggested-rules")
    catalog.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("table_name", "target_column", "rule_type", "table2", "parameters", "severity",
                         "confidence")


def run_suggested_catalog(spark: SparkSession, data_dir: str, catalog: DataFrame) -> DataFrame:
    """Run a suggested rule catalog over the banking tables."""
    tables = banking_catalog(spark, data_dir)
    rules = [rule_from_row(r.asDict()) for r in catalog.collect()]
    return run_rules(spark, tables, rules)


def customer_suggestions_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest rules from the customers profile, then run each on the whole table."""
    customers = read(spark, data_dir, "customers")
    suggestions = SG.column_rules(PR.profile(spark, customers, "customers", samples=False)).collect()
    rules = []
    for s in suggestions:
        rules.append(rule_from_row({
            "rule_id": f"{s.target_column}:{s.rule_type}", "rule_type": s.rule_type, "table_name": "customers",
            "target_column": s.target_column, "parameters": s.parameters, "severity": s.severity,
            "rule_set": "suggested", "rule_name": s.description,
        }))
    tables = TableCatalog(spark, {"customers": customers})
    res = run_rules(spark, tables, rules)
    key = F.split(F.col("rule_id"), ":")
    return res.select(key[0].alias("target_column"), key[1].alias("rule_type"), "status", "total_rows",
                      "failed_rows", "passed_rows")


# Reference SQL (DuckDB, tables as views) stating what each job returns.

def _profile_stats_sql(table: str, columns: list[tuple[str, str]]) -> str:
    """Per-column counts and extremes as text; timestamps formatted in UTC."""
    parts = []
    for name, kind in columns:
        text = (f"strftime(({{f}}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')" if kind == "timestamp"
                else "({f})::VARCHAR")
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS total_count, count(DISTINCT {name}) AS unique_count, "
            f"count(*) - count({name}) AS null_count, {text.format(f=f'min({name})')} AS min_value, "
            f"{text.format(f=f'max({name})')} AS max_value FROM {table}")
    return "\nUNION ALL\n".join(parts)


CUSTOMER_STATS_SQL = _profile_stats_sql("customers", [
    ("customer_id", "number"), ("email", "text"), ("phone", "text"), ("full_name", "text"),
    ("age", "number"), ("salary", "number"), ("created_at", "timestamp"),
])
