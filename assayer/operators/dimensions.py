"""Totals per value of several dimensions, from one count per combination of their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_dimension(counts: DataFrame, dimensions: tuple[str, ...], keys: list[str], sums: list[str]) -> DataFrame:
    """Add up ``sums`` per ``keys``, ``_dimension`` (a column's name) and ``_value`` (its value).

    ``counts`` has a row per combination, so that a row of the data is counted
    once however many dimensions there are.
    """
    named = F.array(*[F.struct(F.lit(d).alias("_dimension"), F.col(f"`{d}`").alias("_value")) for d in dimensions])
    return counts.select(*keys, *sums, F.inline(named)).groupBy("_dimension", "_value", *keys).agg(*[F.sum(s).alias(s) for s in sums])
