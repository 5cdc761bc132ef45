import numpy as np
import pytest

from tests.llm.test_near_duplicates import roots
from tidewater.llm import vectors

NAN = float("nan")


def table(spark, rows):
    return spark.createDataFrame([(n, v) for n, v in enumerate(rows)], "vec_id long, embedding array<float>")


@pytest.mark.parametrize("block", [16, 4096])
def test_links_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(12, 10))
    close = middle[rng.integers(0, 12, 150)] + rng.normal(size=(150, 10)) * 0.2
    rows = [v.astype(np.float32).tolist() for v in np.concatenate([close, rng.normal(size=(60, 10)), close[:5] * 3])]
    rows += rows[:4] + [None, [], [0.0] * 10, [NAN] * 10, [1.0, None], [1.0], [2.0], [float("inf")] * 10]
    good = [v for v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
    number = [n for n, v in enumerate(rows) if any(v is g for g in good)]
    pairs = []
    for i, a in zip(number, good, strict=True):
        for j, b in zip(number, good, strict=True):
            if i < j and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                pairs.append((i, j))
    root = roots(pairs)
    got = vectors.link_vectors(table(spark, rows).selectExpr("*", "1 as _same", "2 as N_links")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_links == sum(r.vec_id in p for p in pairs)
        assert r.component_id == root.get(r.vec_id, r.vec_id)


def test_no_link_is_missed_in_a_dense_group_of_few_directions(spark):
    rng = np.random.default_rng(8)
    directions = np.linalg.qr(rng.normal(size=(64, 5)))[0].T
    group = directions[0] + rng.normal(size=(1500, 4)) @ directions[1:] * 0.25
    rows = np.concatenate([group, rng.normal(size=(1500, 64))]).astype(np.float32)
    units = rows / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    want = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = vectors.link_vectors(table(spark, rows.tolist())).select("vec_id", "n_links").toPandas()
    assert got.sort_values("vec_id")["n_links"].tolist() == want.tolist()


def test_empty_table_and_nothing_usable(spark):
    assert vectors.link_vectors(table(spark, [])).collect() == []
    assert [tuple(r)[2:] for r in vectors.link_vectors(table(spark, [None])).collect()] == [(0, 0)]
