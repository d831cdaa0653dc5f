import numpy as np
import pytest

from routerank.llm.feast import count_above, largest_eigenpairs
from routerank.llm.whitening import fit_whitening, whiten, whitened_embeddings, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, n string"


def _symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (turn * np.array(values, float)) @ turn.T


@pytest.mark.parametrize(
    "values",
    [np.arange(1, 41), np.logspace(0, -6, 60), [5] * 10 + [1] * 30, [1] * 40, [3] + [0] * 9, [7], list(range(-9, 10))],
)
def test_components_equal_a_dense_solver(values):
    matrix = _symmetric(values)
    found, vectors = largest_eigenpairs(matrix, 16, 1e-12)
    largest = sorted((v for v in values if v > 0), reverse=True)[:16]
    np.testing.assert_allclose(found, largest, rtol=1e-8)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert count_above(matrix, 0.5) == sum(v > 0.5 for v in values)


def test_no_components_of_nothing():
    assert len(largest_eigenpairs(np.zeros((5, 5)), 3, 1e-12)[0]) == 0


def test_whitened_vectors_equal_a_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 20)) * np.linspace(0.1, 1, 20)).astype(np.float32).tolist()
    good += [good[0]] * 200  # a common vector counts once in the fit
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] * 20, [1e30] * 20, [0.5] * 3, []]
    rows = [(i, v, "x") for i, v in enumerate(good + odd)] + [(None, good[1], None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_embeddings(spark, str(tmp_path)).toPandas()

    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    known = found.dropna(subset="vec_id").sort_values(["vec_id", "component"])
    assert known["vec_id"].nunique() == len(good) and len(found) == 16 * (len(good) + 1)
    got = known["whitened"].to_numpy().reshape(-1, 16)
    np.testing.assert_allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-8)
    assert known["deviation"][::1].to_numpy().reshape(-1, 16)[:, 0].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    np.testing.assert_allclose(known["explained"][:16], values / np.cov(fit.T, bias=True).trace(), rtol=1e-9)


def test_tables_without_spread(spark, tmp_path):
    same = spark.createDataFrame([(1, [0.5, 1.0], "x"), (2, [0.5, 1.0], "x")], SCHEMA)
    vectors = whole_vectors(same)
    assert [(row.deviation, row.whitened) for row in whiten(vectors, fit_whitening(vectors)).collect()] == [(0, [])] * 2
    assert fit_whitening(whole_vectors(same.limit(0))) is None
    same.limit(0).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).count() == 0
