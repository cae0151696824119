"""Whitening against a direct decomposition of the covariance."""

import numpy as np

from fieldbook.llm import whitening


def test_factor_and_rotations_decompose_a_matrix():
    rng = np.random.default_rng(1)
    for size, rank in ((7, 7), (12, 5), (1, 1), (9, 0)):
        rows = rng.normal(size=(size, rank)) * 10.0 ** -np.arange(rank)
        scatter = rows @ rows.T
        factor = whitening.pivoted_cholesky(scatter)
        assert factor.shape == (size, rank)
        np.testing.assert_allclose(factor @ factor.T, scatter, atol=1e-12)
        columns = whitening.orthogonal_columns(factor)
        np.testing.assert_allclose(columns @ columns.T, scatter, atol=1e-12)
        norms = (columns**2).sum(axis=0)
        np.testing.assert_allclose(np.sort(norms)[::-1], np.linalg.svd(rows, compute_uv=False) ** 2, atol=1e-15)


def test_report_equals_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32)
    rows = [(i, vector.tolist(), 5) for i, vector in enumerate(vectors)]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [3e30] * 12]
    table = spark.createDataFrame(rows + [(900 + i, vector, 5) for i, vector in enumerate(odd)], "vec_id long, embedding array<float>, n int")
    numbers = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64) + 100_000
    sums, n = numbers.sum(axis=0), len(numbers)
    centred = numbers - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :8] / np.sqrt(values[:8])
    found = whitening.whitening_report(table).orderBy("vec_id", "component").toPandas()
    assert len(found) == n * 8 and (found.n == n).all() and (found.identity_error < 1e-10).all()
    got = found.whitened.to_numpy().reshape(n, 8)
    signs = np.sign((got * want).sum(axis=0))
    np.testing.assert_allclose(got * signs, want, atol=1e-8)
    assert found.deviation.tolist() == np.repeat(((n * numbers - sums) ** 2).sum(axis=1), 8).tolist()
    np.testing.assert_allclose(found.explained[:8], values[:8] / values.sum(), rtol=1e-9)


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    # two lengths, a null id and a repeated row
    mixed = spark.createDataFrame([(1, [0.0, 1.0]), (None, [0.0, 3.0]), (None, [0.0, 3.0]), (4, [1.0]), (5, [2.0])], schema)
    found = whitening.whitening_report(mixed).collect()
    want = [("1", 1, 3), ("4", 1, 2), ("5", 1, 2), ("None", 1, 3), ("None", 1, 3)]
    assert sorted((str(r.vec_id), r.component, r.n) for r in found) == want
    assert all(abs(r.explained - 1) < 1e-12 for r in found)
    equal = spark.createDataFrame([(1, [2.0, 2.0]), (2, [2.0, 2.0])], schema)
    assert whitening.whitening_report(equal).count() == 0
    assert whitening.whitening_report(equal.limit(0)).count() == 0
