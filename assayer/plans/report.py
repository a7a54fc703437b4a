"""Storing run results: result folders, a run history, and validation reports.

A result folder is partitioned by table_name and run_id, and any reader finds
each run in it once. A write first stores the whole run under ``_writes``, which
readers skip, and then publishes it: the run's partitions are replaced, and those
of tables that the new write no longer has are left with no rows. A write stopped
before publishing changes nothing that readers see; one stopped in the middle is
finished from the whole copy by ``publish_results``.

History and report tables hold one partition per run and use dynamic partition
overwrite directly. Nothing about connections (URLs, users, passwords) is part
of any written row.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.plans.complex import complex_verdicts, expression_ids
from assayer.plans.rules import RuleSpec
from assayer.plans.summary import suite_summary

RESULT_FILE_COLUMNS = ["run_id", "run_ts", "table_name", "rules_count", "rule_id", "rule_set", "rule_name",
                       "rule_type", "severity", "status", "total_rows", "failed_rows", "passed_rows",
                       "table1_stat", "table2_stat", "error_message"]
HISTORY_COLUMNS = ["run_id", "rule_id", "status", "total_rows", "failed_rows", "passed_rows"]


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).format(fmt).save(path))


def rule_tables(spark: SparkSession, rules: list[RuleSpec], primary_table: str | None = None) -> DataFrame:
    """(rule_id, table_name): the table each rule is aimed at (one short row per rule)."""
    rows = [(r.rule_id, primary_table or r.table_name) for r in rules]
    return spark.createDataFrame(rows, "rule_id string, table_name string")


def result_rows(results: DataFrame, tables: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Suite results with run_id, run_ts, table_name and rules_count attached."""
    count = results.agg(F.count(F.lit(1)).alias("rules_count"))
    # ``tables`` and ``count`` hold one row per rule and one row: proven small sides.
    out = results.join(F.broadcast(tables), "rule_id", "left").crossJoin(count)
    return out.select(
        F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("run_ts"),
        F.coalesce(F.col("table_name"), F.lit("unknown")).alias("table_name"),
        F.col("rules_count").cast("long").alias("rules_count"),
        *[c for c in RESULT_FILE_COLUMNS[4:]],
    )


WRITES = "_writes"
# Declared schema of result files; partition columns (from folder names) stay text, so
# run ids such as "007" are not read back as numbers.
RESULT_SCHEMA = (
    "run_ts timestamp, rules_count bigint, rule_id string, rule_set string, rule_name string, rule_type string, "
    "severity string, status string, total_rows bigint, failed_rows bigint, passed_rows bigint, "
    "table1_stat string, table2_stat string, error_message string, table_name string, run_id string"
)


def write_results(results: DataFrame, tables: DataFrame, path: str, run_id: str,
                  run_ts: dt.datetime | None = None, fmt: str = "parquet") -> None:
    """Store a run's results under ``path``, partitioned by table_name and run_id.

    Writing a run again replaces all of its rows. ``fmt`` is the file format of
    the result rows (``parquet`` or ``json``).
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    _overwrite_partitions(result_rows(results, tables, run_id, run_ts), f"{path.rstrip('/')}/{WRITES}", ["run_id"], fmt)
    publish_results(results.sparkSession, path, run_id, fmt)


def publish_results(spark: SparkSession, path: str, run_id: str, fmt: str = "parquet") -> None:
    """Show readers of ``path`` the last whole write of a run, and nothing else of that run.

    Doing it again changes nothing.
    """
    whole = spark.read.schema(RESULT_SCHEMA).format(fmt).load(f"{path.rstrip('/')}/{WRITES}").where(F.col("run_id") == run_id)
    _overwrite_partitions(whole, path, ["table_name", "run_id"], fmt)
    published = spark.read.schema(RESULT_SCHEMA).format(fmt).load(path).where(F.col("run_id") == run_id)
    files = published.select("table_name", F.col("_metadata.file_path").alias("file"))
    left_over = files.join(whole.select("table_name"), "table_name", "left_anti").select("file").distinct()
    # A run has a folder per table: a short list.
    for folder in sorted({unquote(r.file).rsplit("/", 1)[0] for r in left_over.collect()}):
        whole.drop("table_name", "run_id").limit(0).write.mode("overwrite").format(fmt).save(folder)


def read_results(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every run's results stored under ``path``."""
    return spark.read.schema(RESULT_SCHEMA).format(fmt).load(path).select(*RESULT_FILE_COLUMNS)


def append_history(results: DataFrame, path: str, run_id: str, run_ts: dt.datetime | None = None) -> None:
    """Add a run's results to the history table; a repeated run_id replaces its rows."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    rows = results.select(F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("run_ts"), *HISTORY_COLUMNS[1:])
    _overwrite_partitions(rows, path, ["run_id"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """``HISTORY_COLUMNS`` and ``run_ts`` of every stored run."""
    schema = "run_ts timestamp, rule_id string, status string, total_rows bigint, failed_rows bigint, passed_rows bigint, run_id string"
    return spark.read.schema(schema).parquet(path).select(*HISTORY_COLUMNS, "run_ts")


def verdict_changes(history: DataFrame) -> DataFrame:
    """Rules whose status differs from the run before, in order of ``run_ts``.

    A rule that the run before did not hold gives no row.
    """
    runs = history.groupBy("run_id").agg(F.min("run_ts").alias("_ts"))
    # One row per run: a short list, ordered to number the runs.
    numbered = runs.withColumn("_run", F.row_number().over(Window.orderBy("_ts", "run_id"))).drop("_ts")
    rule = Window.partitionBy("rule_id").orderBy("_run")
    before = {c: F.lag(c).over(rule) for c in ("_run", "status", "failed_rows")}
    pairs = history.join(F.broadcast(numbered), "run_id").select(
        "*", before["_run"].alias("_before"), before["status"].alias("previous_status"),
        before["failed_rows"].alias("previous_failed_rows"))
    changed = (F.col("_before") == F.col("_run") - 1) & (F.col("status") != F.col("previous_status"))
    return pairs.where(changed).select("run_id", "rule_id", "previous_status", "status", "previous_failed_rows", "failed_rows")


def write_report(spark: SparkSession, results: DataFrame, tables: DataFrame, complex_rules: DataFrame,
                 rule_set: str, rule_ids: list[str], path: str, run_id: str,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Write per-rule results, complex verdicts and the run summary; return the summary.

    The results are written first and read back, so verdicts and summary come
    from the stored rows (no second evaluation of the rules, and a short
    lineage). Only complex rules whose members all belong to the run are
    evaluated.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    base = path.rstrip("/")
    write_results(results, tables, f"{base}/results", run_id, run_ts)
    stored = read_results(spark, f"{base}/results").where(F.col("run_id") == run_id)

    in_run = set(rule_ids)
    keep = [r.complex_id for r in complex_rules.where(F.col("enabled")).select(
        "complex_id", "member_ids", "expression").collect()
        if set(r.member_ids or []) | set(expression_ids(r.expression)) <= in_run]
    verdicts = complex_verdicts(spark, complex_rules.where(F.col("complex_id").isin(keep)), stored)
    verdicts = verdicts.select(F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("run_ts"),
                               "complex_id", "status")
    _overwrite_partitions(verdicts, f"{base}/complex", ["run_id"])

    summary = suite_summary(stored, rule_set).select(
        F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("run_ts"), "*")
    _overwrite_partitions(summary, f"{base}/summary", ["run_id"])
    summary_schema = ("run_ts timestamp, rule_set string, total_rules bigint, passed_rules bigint, "
                      "failed_rules bigint, warning_rules bigint, error_rules bigint, execution_rate double, "
                      "success_rate double, data_quality_score double, run_id string")
    written = spark.read.schema(summary_schema).parquet(f"{base}/summary").where(F.col("run_id") == run_id)
    return written.select("rule_set", "total_rules", "passed_rules", "failed_rules", "warning_rules",
                          "error_rules", "execution_rate", "success_rate", "data_quality_score")
