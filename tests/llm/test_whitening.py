import math

import numpy as np
import pytest

from tidewater.llm import whitening
from tidewater.llm.spectrum import leading_eigenvectors


@pytest.mark.parametrize("values", [
    1 + 0.02 * np.arange(80.0), 1 / (1 + np.arange(80.0)) ** 2, 10.0 ** -np.arange(80.0), np.zeros(80),
    np.r_[1000.0, 100.0, np.linspace(1, 1.2, 78)]])
def test_eigenvectors_equal_a_dense_solution(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((80, 80)))[0]
    matrix = (turn * values) @ turn.T
    got, vectors = leading_eigenvectors(lambda block: matrix @ block, 80, 20)
    want = np.sort(values)[::-1][:20]
    assert np.abs(got - want).max() <= 1e-13 * max(want[0], 1e-300)
    assert np.abs(matrix @ vectors - vectors * got).max() <= 1e-12 * max(want[0], 1e-300)
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-13


def test_whitened_embeddings_equal_a_dense_solution(spark, scratch):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((700, 60)) * np.linspace(1, 3, 60) + 5).tolist()
    odd = [None, [], [math.nan] * 60, [1.0] * 59 + [math.inf], [1.0] * 59 + [None], [1.0] * 7]
    rows = [(n, v, 0) for n, v in enumerate(vectors + odd + vectors[:3])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{scratch}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, scratch).toPandas()

    kept = np.array([v for _, v, _ in rows if v and len(v) == 60 and None not in v and np.isfinite(v).all()])
    x = np.floor(64 * kept.astype(np.float32).astype(float)).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, turn = np.linalg.eigh(covariance)
    values, turn = values[::-1][:32], turn[:, ::-1][:, :32]
    white = (x - sums / n) @ turn / np.sqrt(values)
    ids = [i for i, v, _ in rows if v and len(v) == 60 and None not in v and np.isfinite(v).all()]

    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == ids and list(table.columns) == list(range(1, 33))
    mine = table.to_numpy()
    assert np.abs(mine * np.sign((mine * white).sum(axis=0)) - white).max() < 1e-8
    assert (got.n == n).all() and got.identity_error.max() < 1e-9 and got.identity_error.nunique() == 1
    deviation = dict(zip(ids, ((n * x - sums) ** 2).sum(axis=1), strict=True))
    assert all(deviation[i] == d for i, d in zip(got.vec_id, got.deviation, strict=True))
    explained = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values / np.trace(covariance), rtol=1e-10)


def test_vectors_without_variance_and_empty_tables(spark, scratch):
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], schema).write.parquet(
        f"{scratch}/same/embeddings.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{scratch}/same").collect() == []
    assert whitening.whitened_embeddings(spark, f"{scratch}/none").collect() == []


def test_deviation_beyond_a_long_is_null_and_names_are_replaced(spark):
    df = spark.createDataFrame([([2**40, 0], 1), ([0, 0], 2)], "x array<long>, Whitened int")
    fit = whitening.fit_whitening(df, "x", 1)
    out = whitening.whiten(df, fit, "x")
    assert out.columns == ["x", "whitened", "deviation"]
    assert [r.deviation for r in out.collect()] == [None, None]
    assert [round(abs(r.whitened[0]), 9) for r in out.collect()] == [1, 1]
