"""Exact nearest vectors by a three-phase uniform threshold.

Vectors are cut into slices, and each slice scores all vectors on its own: a
score is the sum over the slices. In the first phase every slice gives its best
vectors for each query; their whole scores are worked out, and the k-th best is a
cutoff that no answer falls below. In the second, each slice gives the vectors
that reach its even share of the cutoff: a vector below it in every slice can't
reach the cutoff in sum. In the third, the scores of these few vectors are worked
out exactly.

Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayer.llm.storage import stored

SLICES = 2
QUERY_BLOCK, VECTOR_BLOCK = 1024, 4096


def integer_vector(embedding: Column) -> Column:
    """floor(256 * x) of each component, or null if any is null or not finite."""
    parts = F.transform(embedding, lambda x: x.cast("double"))
    broken = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(parts, lambda x: F.floor(x * 256)))


def _blocks(rows: DataFrame, size: int, *with_row: str) -> DataFrame:
    """Slices of the vectors, gathered into blocks of about ``size`` rows."""
    n = max(1, -(-rows.count() // size))

    def part(number: int) -> Column:
        return F.filter("vector", lambda _, i: i % SLICES == number)

    parts = F.array(*[F.struct(F.lit(s).alias("slice"), part(s).alias("part")) for s in range(SLICES)])
    cut = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias("block"), F.explode(parts).alias("p"))
    return cut.groupBy("block", "p.slice").agg(F.collect_list(F.struct("vec_id", F.col("p.part").alias("part"), *with_row)).alias("rows"))


def _meet(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each block of queries beside each block of vectors of the same slice."""
    ids = [r["block"] for r in queries.select("block").distinct().collect()]  # one number per 1,024 queries
    spread = 16
    left = queries.select("slice", "block", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"), F.col("rows").alias("queries"))
    right = vectors.select(
        "slice", F.explode(F.array(*map(F.lit, ids)).cast("array<bigint>")).alias("block"), F.pmod("block", F.lit(spread)).cast("int").alias("part"), F.col("rows").alias("vectors")
    )
    return left.join(right, ["slice", "block", "part"])


def _matrix(rows: pa.StructScalar, width: int) -> np.ndarray:
    lists = rows.values.field("part")
    out = np.zeros((len(lists), width))
    lengths = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _scores(queries: pa.StructScalar, vectors: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of both and the slice's scores; a vector is no match of its own."""
    width = max(1, *(int(np.diff(r.values.field("part").offsets.to_numpy()).max(initial=0)) for r in (queries, vectors)))
    q, v = _matrix(queries, width), _matrix(vectors, width)
    if np.abs(q).max() * np.abs(v).max() * width >= 1 << 53:  # too large for exact doubles
        q, v = q.astype(np.int64), v.astype(np.int64)
    return queries.values.field("vec_id").to_numpy(), vectors.values.field("vec_id").to_numpy(), q @ v.T


def _exact(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Whole scores of pairs of ``query_id`` and ``vec_id``."""
    q = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("q"))
    product = F.aggregate(F.zip_with("q", "vector", lambda x, y: F.coalesce(x * y, F.lit(0))), F.lit(0).cast("long"), lambda a, x: a + x)
    return pairs.join(q, "query_id").join(vectors, "vec_id").select("query_id", "vec_id", product.alias("score"))


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query, itself excepted.

    Both tables have ``vec_id`` and ``embedding``; components are compared as
    floor(256 * x). Equal scores are ranked by ``vec_id``. Vectors that are
    null, have no id, or hold a null or non-finite component take no part.
    Of several rows with one id, the smallest vector counts. Vectors of different lengths are compared over
    the shorter one. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    def clean(rows: DataFrame) -> DataFrame:
        whole = rows.select(F.col("vec_id").cast("long").alias("vec_id"), integer_vector(F.col("embedding")).alias("vector"))
        return whole.where("vec_id IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    # Of equal vectors only the k + 1 with the smallest ids can be among k answers.
    same = Window.partitionBy("vector").orderBy("vec_id")
    vectors = stored(clean(embeddings).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = stored(clean(queries), "queries")
    vector_blocks = stored(_blocks(vectors, VECTOR_BLOCK), "vector-blocks")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asks, rows in zip(batch.column("queries"), batch.column("vectors"), strict=True):
                q, v, scores = _scores(asks, rows)
                scores = np.where(q[:, None] == v, np.iinfo(np.int64).min, scores)
                top = np.argpartition(-scores, min(k, len(v) - 1), axis=1)[:, :k]
                at = np.repeat(np.arange(len(q)), top.shape[1])
                ids, partial = v[top.ravel()], scores[at, top.ravel()]
                other = ids != q[at]
                yield pa.RecordBatch.from_arrays([pa.array(q[at][other]), pa.array(ids[other]), pa.array(partial[other].astype(np.int64))], ["query_id", "vec_id", "partial"])

    found = _meet(_blocks(asked, QUERY_BLOCK), vector_blocks)
    local = found.select("slice", "queries", "vectors")
    lists = local.mapInArrow(best, "query_id bigint, vec_id bigint, partial bigint")
    leading = Window.partitionBy("query_id").orderBy(F.desc("partial"), "vec_id")
    candidates = lists.withColumn("r", F.row_number().over(leading)).where(F.col("r") <= 2 * SLICES * k).select("query_id", "vec_id").distinct()
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = _exact(candidates, asked, vectors).withColumn("r", F.row_number().over(ranked)).where(F.col("r") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    informed = stored(asked.join(cutoffs, "vec_id", "left"), "queries")

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asks, rows in zip(batch.column("queries"), batch.column("vectors"), strict=True):
                q, v, scores = _scores(asks, rows)
                cutoff = asks.values.field("cutoff").fill_null(np.iinfo(np.int64).min).to_numpy()
                at, to = np.nonzero((scores * SLICES >= cutoff[:, None]) & (q[:, None] != v))
                yield pa.RecordBatch.from_arrays([pa.array(q[at]), pa.array(v[to])], ["query_id", "vec_id"])

    reaching = _meet(_blocks(informed, QUERY_BLOCK, "cutoff"), vector_blocks).select("queries", "vectors")
    remaining = reaching.mapInArrow(sufficient, "query_id bigint, vec_id bigint").distinct()
    answers = _exact(remaining, asked, vectors).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")
