"""Any number of range rules on a table's columns from one scan.

The bounds of a column's rules, in order, cut its values into intervals. Each row
is put into its interval by binary search, and rows are counted per interval. A
rule's failures are then the rows before its lower bound and those after its
upper one: two running totals, whatever the number of rules.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayer.operators.dimensions import per_dimension

Bounds = tuple[float | None, float | None]
_EXACT = Context(prec=400)


def interval_bounds(dtype: T.DataType, min_value, max_value) -> Bounds | None:
    """Bounds [from, to) of the values that pass, or None where doubles can't hold a column's values exactly.

    A bound with more decimals than the column moves to the column's next value
    inside the range, so that comparing doubles gives exactly what comparing the
    original numbers does.
    """
    if isinstance(dtype, T.DecimalType) and dtype.precision <= 15:
        scale = dtype.scale
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        scale = 0
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        scale = None
    else:
        return None

    def bound(value, rounding: str) -> float | None:
        if value is None:
            return None
        exact = Decimal(repr(value)) if isinstance(value, float) else Decimal(int(value) if isinstance(value, bool) else value)
        if not exact.is_finite():
            raise ValueError(f"not a finite bound: {value}")
        if scale is not None:
            exact = exact.quantize(Decimal(1).scaleb(-scale), rounding, _EXACT)
        return float(exact) + 0.0  # no negative zero

    try:
        low, high = bound(min_value, ROUND_CEILING), bound(max_value, ROUND_FLOOR)
    except (ArithmeticError, ValueError, TypeError):
        return None
    after = None if high is None else math.nextafter(high, math.inf) + 0.0
    return None if math.inf in (low, after) or low == -math.inf else (low, after)


def count_in_intervals(df: DataFrame, rules: dict[str, list[tuple[str, Bounds]]], by: tuple[str, ...] = ()) -> DataFrame:
    """Counts of range rules: ``check``, ``total_rows`` and ``failed_rows``.

    ``rules`` gives each column's rules by name, with their
    :func:`interval_bounds`. NULLs are out of scope, and NaN is outside every
    range. A column without values gives zero counts. With columns ``by`` there is
    a row per value of each of them, as :func:`per_dimension` names it.
    """
    columns = list(rules)
    cuts = [sorted({b for _, bounds in rules[c] for b in bounds if b is not None}) or [0.0] for c in columns]
    values = df.select(*by, *[(F.col(f"`{c}`").cast("double") + F.lit(0.0)).alias(f"v{i}") for i, c in enumerate(columns)])
    places = Bucketizer(
        splitsArray=[[-math.inf, *found, math.inf] for found in cuts], handleInvalid="keep",
        inputCols=[f"v{i}" for i in range(len(columns))], outputCols=[f"p{i}" for i in range(len(columns))],
    ).transform(values)
    cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"p{i}").cast("int").alias("place")) for i in range(len(columns))])
    counted = places.select(*by, F.inline(cells)).where("place IS NOT NULL").groupBy(*by, "column", "place").agg(F.count("*").alias("n"))
    keys = ["_dimension", "_value"] if by else []
    if by:
        counted = per_dimension(counted, by, ["column", "place"], ["n"])

    # Intervals are numbered from 0; the one after the last bound is len(cuts), that of NaN len(cuts) + 1.
    sizes = F.array(*[F.lit(len(found) + 2) for found in cuts])
    every = df.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("column"))
    every = every.select("column", F.explode(F.sequence(F.lit(0), F.get(sizes, F.col("column")))).alias("place"), F.lit(0).cast("long").alias("n"))
    if by:
        every = counted.select(*keys).distinct().crossJoin(F.broadcast(every))
    # A few rows per rule, and per value of a dimension, from here on.
    earlier = Window.partitionBy(*keys, "column").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    dense = counted.unionByName(every).groupBy(*keys, "column", "place").agg(F.sum("n").alias("n"))
    before = dense.select(*keys, "column", "place", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    asked = []
    for i, column in enumerate(columns):
        last = len(cuts[i]) + 1
        for name, (low, after) in rules[column]:
            first = 0 if low is None else bisect_left(cuts[i], low) + 1
            asked += [(i, first, name, 1), (i, last if after is None else bisect_left(cuts[i], after) + 1, name, -1), (i, last + 1, name, 0)]
    wanted = df.sparkSession.createDataFrame(asked, "column int, place int, check string, sign int")
    total = F.sum(F.when(F.col("sign") == 0, F.col("before")))
    outside = F.sum(F.when(F.col("sign") != 0, F.col("before") * F.col("sign")))
    found = before.join(F.broadcast(wanted), ["column", "place"]).groupBy(*keys, "check").agg(total.alias("total_rows"), outside.alias("outside"))
    # A range whose bounds are the wrong way round holds nothing.
    return found.select(*keys, "check", "total_rows", F.least("total_rows", F.col("total_rows") + F.col("outside")).alias("failed_rows"))
