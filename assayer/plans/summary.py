"""Run summaries: rule counts by outcome, rates and a data quality score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.operators.checks import ERROR, FAIL, PASS

SUMMARY_COLUMNS = [
    "rule_set", "total_rules", "passed_rules", "failed_rules", "warning_rules", "error_rules",
    "execution_rate", "success_rate", "data_quality_score",
]


def percent(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half away from zero to 2 decimals, in exact decimal arithmetic; NULL for d = 0."""
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    value = F.try_divide(n * F.lit(100), F.when(d != 0, d))
    return F.round(value, 2).cast("double")


def suite_summary(results: DataFrame, rule_set: str | None) -> DataFrame:
    """One row summarising suite results (one row per rule, with status and counts).

    warning_rules are FAIL results of severity warning (also in failed_rules);
    execution_rate = 100 * (total - error) / total; success_rate = 100 *
    passed / total; data_quality_score = 100 * sum(passed_rows) /
    sum(total_rows) over all results.
    """
    s = F.col("status")
    agg = results.agg(
        F.count(F.lit(1)).alias("total_rules"),
        F.count_if(s == PASS).alias("passed_rules"),
        F.count_if(s == FAIL).alias("failed_rules"),
        F.count_if((s == FAIL) & (F.lower(F.col("severity")) == "warning")).alias("warning_rules"),
        F.count_if(s == ERROR).alias("error_rules"),
        F.coalesce(F.sum("passed_rows"), F.lit(0)).alias("_passed_rows"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("_total_rows"),
    )
    return agg.select(
        F.lit(rule_set).cast("string").alias("rule_set"),
        "total_rules", "passed_rules", "failed_rules", "warning_rules", "error_rules",
        percent(F.col("total_rules") - F.col("error_rules"), F.col("total_rules")).alias("execution_rate"),
        percent(F.col("passed_rules"), F.col("total_rules")).alias("success_rate"),
        percent(F.col("_passed_rows"), F.col("_total_rows")).alias("data_quality_score"),
    )
