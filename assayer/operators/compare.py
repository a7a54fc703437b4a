"""Cross-table comparisons of statistics.

A side is a table, an optional filter (trusted SQL, applied before the
aggregate and pushed down to the scan), a column group and a statistic. The
side's value is ``f(c1) + f(c2) + ...``. Both sides are one-row aggregates,
so their cross join is a one-row broadcast nested-loop join whatever the
table sizes; each side's aggregate runs partially on every task first.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.functions.stats import compare, group_stat
from assayer.operators.checks import FAIL, PASS

COMPARE_COLUMNS = ["total_rows", "failed_rows", "passed_rows", "status", "table1_stat", "table2_stat"]


@dataclass
class StatSide:
    """One side of a comparison: ``function`` over ``columns`` of ``frame`` rows passing ``filter``."""

    frame: DataFrame
    columns: list[str]
    function: str = "SUM"
    filter: str | None = None
    name: str = field(default="")


def side_stat(spark: SparkSession, side: StatSide, alias: str) -> DataFrame:
    """One-row frame holding the side's statistic under ``alias``."""
    if not side.columns:
        raise ValueError("a comparison side needs at least one column")
    frame = side.frame
    if side.filter is not None and str(side.filter).strip():
        frame = frame.where(F.expr(str(side.filter)))
    stat = group_stat(spark, side.function, [F.col(c) for c in side.columns])
    return frame.agg(stat.alias(alias))


def compare_stats(spark: SparkSession, left: StatSide, right: StatSide, operator: str = "=") -> DataFrame:
    """One result row: total_rows 1, failed 0 or 1, status, and both stats (native types).

    A NULL stat fails under every operator, ``!=`` included; the comparison is
    exact, with no tolerance.
    """
    joined = side_stat(spark, left, "table1_stat").crossJoin(side_stat(spark, right, "table2_stat"))
    ok = compare(operator, F.col("table1_stat"), F.col("table2_stat"))
    return joined.select(
        F.lit(1).cast("long").alias("total_rows"),
        F.when(ok, 0).otherwise(1).cast("long").alias("failed_rows"),
        F.when(ok, 1).otherwise(0).cast("long").alias("passed_rows"),
        F.when(ok, F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"),
        "table1_stat",
        "table2_stat",
    )


def stat_values(spark: SparkSession, df: DataFrame, column: str) -> DataFrame:
    """The eight statistics of one column, in one aggregate (one scan)."""
    c = F.col(column)
    return df.agg(
        F.sum(c).alias("sum_value"),
        F.avg(c).alias("avg_value"),
        F.min(c).alias("min_value"),
        F.max(c).alias("max_value"),
        F.count(c).alias("count_value"),
        F.count_distinct(c).alias("count_distinct_value"),
        F.stddev_samp(c).alias("stddev_value"),
        F.var_samp(c).alias("variance_value"),
    )


def operator_verdicts(stats: DataFrame, operators: list[str]) -> DataFrame:
    """One row per operator: PASS when ``table1_stat op table2_stat`` holds."""
    rows = [
        F.struct(F.lit(op).alias("operator"),
                 F.when(compare(op, F.col("table1_stat"), F.col("table2_stat")), F.lit(PASS)).otherwise(F.lit(FAIL)).alias("status"))
        for op in operators
    ]
    return stats.select(F.inline(F.array(*rows)))
