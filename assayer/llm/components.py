"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is connected with.

    ``edges`` has bigint columns ``a`` and ``b``; nodes without an edge are not
    returned. Rounds of large-star and small-star steps turn every component
    into a star around its smallest node; the number of rounds grows with the
    logarithm of the graph's size. Neighbourhoods are never gathered: only their
    smallest node is, and that is aggregated before the shuffle.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Large star: larger neighbours move to the smallest node around.
        large = both.where("b > a").join(nearest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: smaller neighbours, and the node itself, do too.
        lowest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        moved = large.join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        links = stored(moved.union(lowest.select("node", "low")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
