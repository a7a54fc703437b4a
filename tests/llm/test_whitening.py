"""Whitening against the eigenvectors of a dense covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from assayer.llm import whitening


def fitted(spark, rows: np.ndarray, components: int):
    table = spark.createDataFrame([(i, row) for i, row in enumerate(rows.tolist())], "vec_id long, embedding array<double>").repartition(3)
    vectors = whitening.whole_vectors(table.withColumn("vector", F.lit("x")), 1, 1_000_000)
    model = whitening.fit_whitening(vectors, components)
    found = whitening.whiten(vectors, model)
    return model, found, np.array([r["whitened"] for r in found.orderBy("vec_id").collect()])


@pytest.mark.parametrize("rank", [6, 3])
def test_components_equal_eigenvectors(spark, rank):
    draw = np.random.default_rng(rank)
    rows = np.rint(draw.normal(size=(200, rank)) * 3.0 ** np.arange(rank, 0, -1)) @ np.eye(rank, 6)
    if rank == 3:  # the last three dimensions depend on the others, or never vary
        rows[:, 4] = rows[:, 0] - rows[:, 1]
        rows[:, 5] = 7
    model, found, whitened = fitted(spark, rows, 4)
    centred = rows - rows.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    keep = min(4, rank)
    expected = centred @ axes[:, ::-1][:, :keep] / np.sqrt(values[::-1][:keep])
    assert whitened.shape == (200, keep)
    assert np.abs(np.abs(whitened) - np.abs(expected)).max() < 1e-9
    assert np.allclose(model.variances / model.total_variance, values[::-1][:keep] / values.sum(), rtol=1e-12)
    assert whitening.identity_error(found, model) < 1e-12


def test_equal_spread_in_all_directions_still_gives_all_components(spark):
    rows = np.concatenate([np.eye(5), -np.eye(5)]) * 100
    model, found, whitened = fitted(spark, rows, 5)
    assert whitened.shape == (10, 5) and np.allclose(model.variances, 2000)
    assert whitening.identity_error(found, model) < 1e-12


def test_vectors_that_take_no_part(spark):
    odd = [(1, [1.5, 2.0]), (1, [1.5, 2.0]), (None, [3.0, -0.5]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("-inf"), 1.0]), (8, []), (9, [1.0])]
    table = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    vectors = whitening.whole_vectors(table, 2)
    assert sorted((r["vec_id"] or 0, r["vector"]) for r in vectors.collect()) == [(0, [6, -1]), (1, [3, 4]), (1, [3, 4])]
    assert whitening.fit_whitening(whitening.whole_vectors(table.limit(0), 2), 2) is None
    same = whitening.whole_vectors(table.where("vec_id = 1"), 2)
    model = whitening.fit_whitening(same, 2)
    assert len(model.variances) == 0
    assert [r["whitened"] for r in whitening.whiten(same, model).collect()] == [[], []]
