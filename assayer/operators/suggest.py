"""Suggest rules from column profiles and schemas.

Per-column heuristics (confidence 0.6, severity error):

* no NULL seen                       -> null_check
* a number type with observed values -> range_check over [min, max]
* a name containing ``email``        -> regex_check with the email pattern
* a name containing id/key/identifier -> duplicate_check

Cross-table suggestions for a primary table:

* each column name it shares with another table (except id, created_at,
  updated_at) -> COUNT_DISTINCT equality, severity error
* its first amount-like column against each other table's first one
  -> SUM equality over non-null values, severity warning

Everything is computed from profile or schema DataFrames with Spark
expressions; suggested parameters are JSON text that ``plans.rules`` reads
back, so suggested rules run unchanged through a suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The email format suggested for columns whose name mentions email.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"
# Name fragments that mark an identifier column.
ID_FRAGMENTS = ("id", "key", "identifier")
# Name fragments that mark an amount column.
AMOUNT_FRAGMENTS = ("amount", "value", "price", "cost", "total", "sum")
# Column names never suggested for cross-table distinct-count rules.
SHARED_EXCLUDED = ("id", "created_at", "updated_at")

CONFIDENCE = 0.6
SUGGESTION_COLUMNS = ["table_name", "target_column", "rule_type", "parameters", "severity", "confidence",
                      "description"]


def _contains_any(col, fragments) -> F.Column:
    out = None
    for frag in fragments:
        term = F.lower(col).contains(frag)
        out = term if out is None else out | term
    return out


def column_rules(profiles: DataFrame) -> DataFrame:
    """Suggested rules from profile rows (table_name, column_name, type_class, null_count, min/max)."""
    name = F.col("column_name")
    range_json = F.concat(F.lit('{"min_value": '), F.col("min_value"), F.lit(', "max_value": '),
                          F.col("max_value"), F.lit("}"))
    email_json = F.to_json(F.struct(F.lit(EMAIL_PATTERN).alias("pattern")))

    def suggestion(cond, rule_type, params, description):
        return F.when(cond, F.struct(
            F.lit(rule_type).alias("rule_type"), params.alias("parameters"), description.alias("description")))

    candidates = F.array(
        suggestion(F.col("null_count") == 0, "null_check", F.lit("{}"),
                   F.format_string("%s has no NULL values, so it should stay complete", name)),
        suggestion((F.col("type_class") == "numeric") & F.col("min_value").isNotNull(), "range_check", range_json,
                   F.format_string("%s should stay within its observed range %s to %s", name,
                                   F.col("min_value"), F.col("max_value"))),
        suggestion(F.lower(name).contains("email"), "regex_check", email_json,
                   F.format_string("%s should hold well-formed email addresses", name)),
        suggestion(_contains_any(name, ID_FRAGMENTS), "duplicate_check", F.lit("{}"),
                   F.format_string("%s looks like an identifier, so its values should not repeat", name)),
    )
    return (
        profiles.select("table_name", "column_name", F.inline(F.filter(candidates, lambda x: x.isNotNull())))
        .select(
            "table_name", F.col("column_name").alias("target_column"), "rule_type", "parameters",
            F.lit("error").alias("severity"), F.lit(CONFIDENCE).alias("confidence"), "description",
        )
    )


def shared_column_rules(listing: DataFrame, primary: str) -> DataFrame:
    """COUNT_DISTINCT equality for each column name the primary table shares with another table.

    ``listing`` has one row per (table_name, column_name); names match exactly.
    """
    p = listing.where(F.col("table_name") == primary).select("column_name")
    o = listing.where(F.col("table_name") != primary).select(F.col("table_name").alias("table2"), "column_name")
    shared = p.join(o, "column_name").where(~F.col("column_name").isin(list(SHARED_EXCLUDED)))
    return shared.select(
        F.col("column_name").alias("target_column"), "table2",
        F.lit("same_statistical_comparison").alias("rule_type"),
        F.lit("COUNT_DISTINCT").alias("function"),
        F.lit("=").alias("comparison_operator"),
        F.lit("error").alias("severity"),
    )


def amount_columns(listing: DataFrame) -> DataFrame:
    """Each table's first amount-like column by position: (table_name, column_name)."""
    amountish = _contains_any(F.col("column_name"), AMOUNT_FRAGMENTS)
    return listing.where(amountish).groupBy("table_name").agg(
        F.min_by("column_name", "ordinal").alias("column_name"))


def amount_rules(listing: DataFrame, primary: str) -> DataFrame:
    """SUM equality between the primary table's amount column and each other table's."""
    amounts = amount_columns(listing)
    p = amounts.where(F.col("table_name") == primary).select(F.col("column_name").alias("column1"))
    o = amounts.where(F.col("table_name") != primary).select(
        F.col("table_name").alias("table2"), F.col("column_name").alias("column2"))
    # p holds at most one row (one amount column per table).
    return p.crossJoin(o).select(
        "table2", "column1", "column2",
        F.lit("SUM").alias("function"),
        F.lit("=").alias("comparison_operator"),
        F.concat(F.col("column1"), F.lit(" IS NOT NULL")).alias("filter1"),
        F.concat(F.col("column2"), F.lit(" IS NOT NULL")).alias("filter2"),
        F.lit("warning").alias("severity"),
    )


def shared_rule_parameters(primary: str) -> F.Column:
    """Parameters JSON of a shared-column rule row (target_column, table2)."""
    def side(table):
        return F.struct(table.alias("table"), F.array(F.col("target_column")).alias("columns"))
    return F.to_json(F.struct(
        F.col("function").alias("function"), F.col("comparison_operator").alias("comparison_operator"),
        side(F.lit(primary)).alias("table1"), side(F.col("table2")).alias("table2")))


def amount_rule_parameters(primary: str) -> F.Column:
    """Parameters JSON of an amount rule row (column1, column2, table2, filters)."""
    def side(table, column, flt):
        return F.struct(table.alias("table"), F.array(F.col(column)).alias("columns"),
                        F.col("function").alias("function"), F.col(flt).alias("filter"))
    return F.to_json(F.struct(
        F.col("comparison_operator").alias("comparison_operator"),
        side(F.lit(primary), "column1", "filter1").alias("table1"),
        side(F.col("table2"), "column2", "filter2").alias("table2")))
