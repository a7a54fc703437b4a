"""Column profiles of successive loads, stored and compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.functions.text import session_time_zone, value_text

TOLERANCE = 10  # a tenth


def load_profiles(rows: DataFrame, load: str, columns: list[str]) -> DataFrame:
    """One row per load and column: row, NULL and distinct counts, smallest and largest value as text."""
    zone = session_time_zone(rows.sparkSession)
    aggs, out = [F.count(F.lit(1)).alias("_rows")], []
    for i, name in enumerate(columns):
        c, dtype = F.col(name), rows.schema[name].dataType
        aggs += [F.count(c).alias(f"n{i}"), F.count_distinct(c).alias(f"u{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        out.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(isinstance(dtype, T.NumericType)).alias("is_number"),
            F.col("_rows").alias("total_count"), (F.col("_rows") - F.col(f"n{i}")).alias("null_count"),
            F.col(f"u{i}").alias("unique_count"), value_text(F.col(f"lo{i}"), dtype, zone).alias("min_value"),
            value_text(F.col(f"hi{i}"), dtype, zone).alias("max_value")))
    return rows.groupBy(load).agg(*aggs).select(load, F.inline(F.array(*out)))


def profile_drift(profiles: DataFrame, load: str, source: str) -> DataFrame:
    """Compare each load's profile with that of the same source's load before it.

    ``profiles`` is the output of :func:`load_profiles` with the load's source.
    Flags say that the NULL rate moved by more than 0.1, the distinct count by
    more than a tenth, or an extreme of a number column by more than a tenth of
    the previous range. They are false for a source's first load.
    """
    order = Window.partitionBy(source, "column_name").orderBy(load)
    measures = ["total_count", "null_count", "unique_count", "min_value", "max_value"]
    pairs = profiles.select("*", *[F.lag(c).over(order).alias(f"_{c}") for c in [load, *measures]])

    def exact(name: str, dtype: str = "decimal(18,0)") -> Column:
        return F.col(name).try_cast(dtype)

    def moved(now: Column, before: Column, scale: Column) -> Column:
        return F.abs(now - before) * TOLERANCE > scale

    nulls = moved(exact("null_count") * exact("_total_count"), exact("_null_count") * exact("total_count"),
                  exact("total_count") * exact("_total_count"))
    distinct = moved(exact("unique_count"), exact("_unique_count"), exact("_unique_count"))
    low, high, low_before, high_before = (exact(c, "decimal(30,6)") for c in ("min_value", "max_value", "_min_value", "_max_value"))
    span = high_before - low_before
    ranges = F.col("is_number") & (moved(low, low_before, span) | moved(high, high_before, span))
    flags = {"null_moved": nulls, "distinct_moved": distinct, "range_moved": ranges}
    return pairs.select(
        load, "column_name", F.col(f"_{load}").alias(f"previous_{load}"),
        (F.col("null_count") / F.col("total_count")).alias("null_rate"), "unique_count", "min_value", "max_value",
        *[F.coalesce(flag, F.lit(False)).alias(name) for name, flag in flags.items()])
