"""Continuity checks: id sequences and timestamp gaps, without a global sort.

Both checks ask a question about neighbours in sorted order: does each value
equal the previous one plus a step, or lie within a limit of it? A plain
``lag`` over ``Window.orderBy(column)`` answers it by moving every row into a
single partition. Here the answer is computed from order-preserving buckets:

1. Each value goes to bucket ``g = floor(v / width)``; one ``groupBy(g)``
   keeps the bucket's row count, minimum and maximum. Partial aggregation
   makes hot values cheap, and the summary is mergeable (streams reuse it).
2. With ``width`` equal to the step (or the gap limit), neighbours inside one
   bucket are decided by the width alone, and non-adjacent buckets are always
   too far apart. Only *adjacent* buckets g-1, g need their edge values
   compared, which is an equi-join on g. It is done as a second ``groupBy``:
   every bucket emits itself under key g and its maximum under key g + 1.
3. A final global aggregate adds up runs of consecutive buckets, adjacent
   edge mismatches and surplus rows.

Ids that should run 1, 2, 3 are summarised further: 64 neighbouring ids share one
word with a bit each (:mod:`assayer.operators.words`), in which steps are counted
by comparing the word with itself, moved by one.

The result is exact and independent of storage order and partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.operators.checks import RESULT_COLUMNS, column_type, with_status
from assayer.operators.words import FIRST, STEPS, words_of

_EPOCH_NTZ = "1970-01-01 00:00:00"


class NotContinuous(TypeError):
    """The column type does not support the requested continuity check."""


def sequence_key(col: Column, dtype: T.DataType) -> Column:
    """Integral view of a sequence column (ids, or dates as day numbers)."""
    if isinstance(dtype, T.IntegralType):
        return col.cast("long")
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return col.cast("long")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long")
    raise NotContinuous(f"sequence checks need an integer or date column, not {dtype.simpleString()}")


def time_key(col: Column, dtype: T.DataType) -> Column:
    """Microseconds since the epoch for date and timestamp columns."""
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long") * F.lit(86_400_000_000)
    raise NotContinuous(f"time gap checks need a date or timestamp column, not {dtype.simpleString()}")


def floor_div(width: int) -> Column:
    """floor(_v / width) for the long column ``_v``, exact for negative values too, down to the smallest long."""
    if width == 1:
        return F.col("_v")
    return F.expr(f"_v div {width}L - IF(_v % {width}L < 0, 1L, 0L)")


def bucket_summary(keys: DataFrame, width: int) -> DataFrame:
    """Rows (g, n, lo, hi) from a frame with one long column ``_v``; NULLs form g = NULL."""
    return keys.groupBy(floor_div(width).alias("g")).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    )


def neighbour_totals(summary: DataFrame, mismatch) -> DataFrame:
    """One row: total, nonnull, nonempty buckets, runs, adjacent mismatches, first value.

    ``mismatch(prev_hi, lo)`` decides whether the step from the previous
    bucket's maximum to this bucket's minimum is a break.
    """
    own = F.struct(
        F.col("g").alias("k"), F.lit(1).alias("own"), F.lit(0).alias("pred"),
        F.col("n").alias("n"), F.col("lo").alias("lo"), F.lit(None).cast("long").alias("prev_hi"),
    )
    nxt = F.struct(
        F.try_add(F.col("g"), F.lit(1).cast("long")).alias("k"), F.lit(0).alias("own"), F.lit(1).alias("pred"),
        F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("lo"), F.col("hi").alias("prev_hi"),
    )
    # Every bucket appears under its own key, and (if it exists) under the
    # key of the bucket after it, carrying its maximum there.
    pairs = summary.select(F.inline(F.array(own, F.when(F.col("g").isNotNull(), nxt)))).where(
        F.col("own").isNotNull() & ~((F.col("pred") == 1) & F.col("k").isNull())
    )
    per_key = pairs.groupBy("k").agg(
        F.sum("n").alias("n"), F.max("own").alias("own"), F.max("pred").alias("pred"),
        F.min("lo").alias("lo"), F.max("prev_hi").alias("prev_hi"),
    )
    present = (F.col("own") == 1) & F.col("k").isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("nonnull"),
        F.count_if(present).alias("nonempty"),
        F.count_if(present & (F.col("pred") == 0)).alias("runs"),
        F.count_if(present & (F.col("pred") == 1) & mismatch(F.col("prev_hi"), F.col("lo"))).alias("mismatches"),
        F.min(F.when(present, F.col("lo"))).alias("first"),
    )


def result_row(totals: DataFrame, failed: Column) -> DataFrame:
    return with_status(
        totals.select(
            F.col("total").alias("total_rows"), failed.cast("long").alias("failed_rows"),
            F.lit(True).alias("empty_passes"),
        )
    ).select(*RESULT_COLUMNS)


def sequence_totals(keys: DataFrame, increment: int = 1) -> DataFrame:
    """Neighbour totals for an integer sequence in ``_v`` with the given step."""
    width = increment if increment >= 1 else 1
    step = int(increment)
    summary = bucket_summary(keys, width)
    return neighbour_totals(summary, lambda prev, lo: F.coalesce(F.try_subtract(lo, prev) != F.lit(step), F.lit(True)))


def sequence_failures(totals: DataFrame, increment: int = 1, start_value=None) -> Column:
    """Failed rows from neighbour totals.

    Each value after the first must equal the previous plus ``increment``:
    every surplus copy, every in-bucket step and every break between buckets
    fails; a wrong first value adds one more failure.
    """
    runs_after_first = F.greatest(F.col("runs") - 1, F.lit(0))
    if increment >= 1:
        failed = F.col("nonnull") - F.col("nonempty") + F.col("mismatches") + runs_after_first
    elif increment == 0:
        failed = F.greatest(F.col("nonempty") - 1, F.lit(0))
    else:
        failed = F.greatest(F.col("nonnull") - 1, F.lit(0))
    if start_value is not None:
        wrong_start = F.when(F.col("first").isNotNull() & (F.col("first") != F.lit(int(start_value))), 1).otherwise(0)
        failed = failed + wrong_start
    return failed


def check_sequence(df: DataFrame, column: str, increment: int = 1, start_value=None) -> DataFrame:
    """Sorted non-null values must run v, v + increment, ...; NULL rows count and pass.

    A gap counts once whatever its width, each extra copy of a value counts
    once, the first value is never compared, and with ``start_value`` a wrong
    smallest value adds one failure.
    """
    dtype = column_type(df, column)
    keys = df.select(sequence_key(F.col(column), dtype).alias("_v"))
    if start_value is not None and isinstance(dtype, T.DateType) and not isinstance(start_value, int):
        start_value = None if start_value is None else _date_number(start_value)
    if int(increment) == 1:
        return _unit_sequence(keys, start_value)
    totals = sequence_totals(keys, int(increment))
    return result_row(totals, sequence_failures(totals, int(increment), start_value))


def _unit_sequence(keys: DataFrame, start_value=None) -> DataFrame:
    """``check_sequence`` with steps of one, from a row per 64 ids."""
    words = words_of(keys, "_v")
    inside = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("n"))), F.lit(0)).alias("nonnull"),
        F.coalesce(F.sum(F.expr(STEPS)), F.lit(0)).alias("steps"), F.min(F.expr(FIRST)).alias("first"))
    # A step from one word to the next: the highest bit here, the lowest there.
    edges = F.array(F.when(F.col("bits") < 0, F.try_add(F.col("word"), F.lit(1).cast("long"))), F.when(F.col("bits").bitwiseAND(1) == 1, F.col("word")))
    met = words.select(F.explode(edges).alias("k")).where("k IS NOT NULL").groupBy("k").count()
    # Both sides are one-row aggregates.
    totals = inside.crossJoin(met.agg(F.count_if(F.col("count") == 2).alias("crossing")))
    failed = F.when(F.col("nonnull") > 0, F.col("nonnull") - 1 - F.col("steps") - F.col("crossing")).otherwise(0)
    if start_value is not None:
        failed = failed + F.coalesce((F.col("first") != F.lit(int(start_value))).cast("long"), F.lit(0))
    return result_row(totals, failed)


def _date_number(value) -> int:
    import datetime as dt
    d = value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
    return (d - dt.date(1970, 1, 1)).days


def gap_micros(max_gap_seconds) -> int:
    micros = int((Decimal(str(max_gap_seconds)) * 1_000_000).to_integral_value())
    if micros < 0:
        raise ValueError("max_gap_seconds must not be negative")
    return micros


def gap_totals(keys: DataFrame, limit_micros: int) -> DataFrame:
    """Neighbour totals for timestamps (microseconds in ``_v``) against a gap limit."""
    summary = bucket_summary(keys, max(limit_micros, 1))
    return neighbour_totals(summary, lambda prev, lo: F.coalesce(F.try_subtract(lo, prev) > F.lit(limit_micros), F.lit(True)))


def gap_failures() -> Column:
    """Adjacent sorted values strictly further apart than the limit."""
    return F.col("mismatches") + F.greatest(F.col("runs") - 1, F.lit(0))


def check_time_gaps(df: DataFrame, column: str, max_gap_seconds=3600) -> DataFrame:
    """Count adjacent sorted timestamps more than ``max_gap_seconds`` apart.

    Exactly the limit passes, one microsecond more fails, ties pass, and NULL
    rows count in the total and pass.
    """
    dtype = column_type(df, column)
    keys = df.select(time_key(F.col(column), dtype).alias("_v"))
    totals = gap_totals(keys, gap_micros(max_gap_seconds))
    return result_row(totals, gap_failures())
