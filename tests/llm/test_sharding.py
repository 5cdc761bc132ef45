import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, documents
from tidewater.llm import sharding


def test_counts_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(5)
    good, bad, draws, n = 7, 9, 6, 20_000
    seen = Counter(sharding.hypergeometric(rng, good, bad, draws) for _ in range(n))
    for k in range(draws + 1):
        p = math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws)
        assert abs(seen[k] / n - p) < 5 * math.sqrt(p * (1 - p) / n) + 1e-9


def test_counts_of_tables_beyond_a_billion_rows():
    rng = np.random.default_rng(1)
    got = [sharding.hypergeometric(rng, 10**11, 7 * 10**11, 4 * 10**6) for _ in range(300)]
    sd = math.sqrt(4e6 / 8 * 7 / 8)
    assert abs(np.mean(got) - 5e5) < 5 * sd / math.sqrt(300)
    assert 0.8 < np.std(got) / sd < 1.2


def test_matrix_keeps_row_and_column_sums():
    matrix = sharding.communication_matrix([5, 0, 11, 4], [7, 7, 6], seed=3)
    assert [sum(r) for r in matrix] == [5, 0, 11, 4]
    assert [sum(c) for c in zip(*matrix, strict=True)] == [7, 7, 6]


@pytest.mark.parametrize("rows_per_block", [3, 10_000])
def test_every_row_gets_one_place(spark, rows_per_block):
    docs = documents(spark, ODD_TEXTS * 9).withColumn("SHARD", F.lit("mine")).withColumn("_part", F.lit(None))
    docs = docs.unionByName(docs.limit(5)).repartition(5)
    placed = sharding.shuffle_into_shards(docs, 4, rows_per_block=rows_per_block)
    assert "_part" in placed.columns and "SHARD" not in placed.columns
    rows = placed.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in docs.collect())
    sizes = Counter(r.shard for r in rows)
    assert sorted(sizes.values()) == [19, 19, 19, 20]
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))


def test_places_are_uniform(spark):
    hits = Counter()
    docs = spark.range(0, 12, 1, 3)
    for seed in range(60):
        hits.update((r.id, r.shard) for r in sharding.shuffle_into_shards(docs, 2, seed=seed).collect())
    expected = 60 / 2
    assert sum((hits[i, s] - expected) ** 2 / expected for i in range(12) for s in range(2)) < 45


def test_empty_table(spark):
    assert sharding.shuffle_into_shards(documents(spark, []), 8).collect() == []
