import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm.whitening import fixed_point, leading_eigenvectors, whitened


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def test_components_equal_those_of_numpy(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 50).astype(int) + 1_000_000
    x[200:] = x[:100]
    rows = whitened(table(spark, [(i, v.tolist()) for i, v in enumerate(x)]), components=5).orderBy("vec_id", "component").collect()
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = different - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    want, got = (x - sums / n) @ vectors / np.sqrt(values), np.array([r.whitened for r in rows]).reshape(-1, 5)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [r.deviation for r in rows[::5]] == [int(d) for d in ((n * x - sums) ** 2).sum(axis=1)]
    assert np.allclose([r.explained for r in rows[:5]], values / np.trace(centred.T @ centred / n))
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 0], [3, 3 - 1e-9, 2, 2, 1e-7, 0], [0] * 4, [1]])
def test_close_eigenvalues_get_vectors_at_right_angles(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    found, vectors = leading_eigenvectors(matrix, len(values))
    assert np.allclose(found, values, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10)


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 5]), (3, None), (4, [1, None]), (5, [1, 2, 3]), (6, []), (None, [7, 1])]
    got = whitened(table(spark, rows).withColumn("place", F.lit(1))).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (2, 1), (2, 2)]
    assert {r.n for r in got} == {3}
    assert whitened(table(spark, [])).count() == 0
    assert whitened(table(spark, [(1, [4, 4]), (2, [4, 4])])).count() == 0  # no variance


def test_fractions_become_whole_steps(spark):
    rows = [([0.5, -0.001],), ([math.inf, 1.0],), ([math.nan],), ([None],), (None,)]
    got = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"), 64, 100).alias("x")).collect()
    assert [r.x for r in got] == [[132, 99], None, None, None, None]
