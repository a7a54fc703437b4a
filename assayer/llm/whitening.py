"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a tall matrix X, which stays where it is.
Each step sends one direction v to the rows and gets back two products from a
single pass: u = Xv, of which only the length returns, and Xᵀu. After as many
steps as there are dimensions, X = U B Vᵀ with a small bidiagonal B, whose
singular values and vectors give the components and their deviations.

Every u is X times some short vector p, so that U is kept as these p and never
stored by row. As Xᵀu is known for earlier u, the driver can make each new u
orthogonal to all of them, and each v to all earlier v, with small products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.storage import stored

#: Lengths below this share of the largest one are rounding errors.
NOTHING = 1e-11
BLOCK_BYTES = 1 << 22


@dataclass(frozen=True)
class Whitening:
    """Fitted components: ``axes`` has one unit vector per column, ``variances`` fall."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def integer_vector(embedding: Column, scale: int, shift: int = 0) -> Column:
    """floor(scale * x) + shift of each component, or null if any is null or not finite."""
    parts = F.transform(embedding, lambda x: x.cast("double"))
    broken = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(parts, lambda x: F.floor(x * scale) + shift))


def _centring(n: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean: its whole part exactly, then the rest."""
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n / n for s in sums])
    return lambda x: (x - whole) - rest


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _blocks(vectors: DataFrame, column: str, change: Callable[[np.ndarray], np.ndarray] = lambda x: x) -> DataFrame:
    """A list column's rows, changed by ``change``, as binary blocks of bounded size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = change(_matrix(batch.column(0))).astype("<f8")
                rows = max(1, BLOCK_BYTES // (8 * found.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array([found[i:i + rows].tobytes() for i in range(0, len(found), rows)])], ["block"])

    return vectors.select(column).mapInArrow(pack, "block binary")


def _total(blocks: DataFrame, width: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function``'s vectors over all blocks, added up on the cluster."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for block in batch.column("block"):
                more = function(np.frombuffer(block.as_buffer(), "<f8").reshape(-1, width))
                found = more if found is None else found + more
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["at", "value"])

    added = blocks.mapInArrow(partial, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(added.collect())])


def _orthogonal(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What is left of ``vector`` outside the columns of ``basis``; twice, against rounding."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalize(blocks: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """B and V of X = U B Vᵀ, in ``width`` passes over the blocks of X."""
    draw = np.random.default_rng(0)
    v_all, p_all, w_all = (np.zeros((width, 0)) for _ in range(3))  # v, p and Xᵀu = XᵀXp by column
    b = np.zeros((width, width))
    largest = beta = 0.0
    v = draw.standard_normal(width)
    v /= np.linalg.norm(v)
    for j in range(width):
        p = v - beta * p_all[:, -1] if j else v
        p = p - p_all @ (w_all.T @ p)

        def products(x: np.ndarray, p: np.ndarray = p) -> np.ndarray:
            u = x @ p
            return np.append(x.T @ u, u @ u)

        *w, square = _total(blocks, width, products)
        w = np.array(w)
        # What rounding left of the earlier u is taken out afterwards.
        more = w_all.T @ p
        p, w = p - p_all @ more, w - w_all @ more
        alpha = float(np.sqrt(max(0.0, square - more @ more)))
        largest = max(largest, alpha)
        alpha = alpha if alpha > NOTHING * largest else 0.0
        p, w = (p / alpha, w / alpha) if alpha else (0 * p, 0 * w)
        b[j, j] = alpha
        v_all, p_all, w_all = (np.column_stack(pair) for pair in ((v_all, v), (p_all, p), (w_all, w)))
        if j + 1 < width:
            v = _orthogonal(w, v_all)
            beta = float(np.linalg.norm(v))
            if beta <= NOTHING * largest:  # the directions so far are closed under X; go on with a new one
                beta, v = 0.0, _orthogonal(draw.standard_normal(width), v_all)
            v /= np.linalg.norm(v)
            b[j, j + 1] = beta
    return b, v_all


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on the ``vector`` column (whole numbers, all of one length); None without rows.

    Directions in which the vectors don't vary are no components.
    """
    sums = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum("x").alias("s")).orderBy("at").collect()
    if not sums:
        return None
    n, totals = sums[0]["n"], [r["s"] for r in sums]
    b, v = bidiagonalize(stored(_blocks(vectors, "vector", _centring(n, totals)), "centred-vectors"), len(totals))
    _, deviations, right = np.linalg.svd(b)
    varying = int((deviations > NOTHING * deviations[0]).sum()) if deviations[0] else 0
    keep = min(components, varying)
    return Whitening(n, totals, (v @ right.T)[:, :keep], deviations[:keep] ** 2 / n, float((b**2).sum() / n))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``: a vector's value on each component, in units of its deviation."""
    centre, axes = _centring(model.n, model.sums), model.axes / np.sqrt(model.variances)
    schema = vectors.withColumn("whitened", F.array(F.lit(0.0))).schema

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = centre(_matrix(batch.column("vector"))) @ axes
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

    return vectors.mapInArrow(project, schema)


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    size = len(model.variances)
    if not size:
        return 0.0

    def moments(block: np.ndarray) -> np.ndarray:
        return np.concatenate([block.sum(axis=0), (block.T @ block).ravel()])

    found = _total(_blocks(whitened, "whitened"), size, moments) / model.n
    mean, square = found[:size], found[size:].reshape(size, size)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(size)).max())


def whole_vectors(embeddings: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``vec_id`` and the whole-number ``vector`` of every usable embedding.

    Vectors that are null or hold null or non-finite components are left out, as
    are empty ones and those of another length than most. Repeated rows and rows
    without a ``vec_id`` count like any other; other columns are ignored.
    """
    found = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), integer_vector(F.col("embedding"), scale, shift).alias("vector")).where("size(vector) > 0")
    lengths = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (lengths["length"] if lengths else 0))
