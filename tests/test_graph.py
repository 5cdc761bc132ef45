"""Follow-graph jobs against plain Python and dense algebra.  All accounts and
posts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.operators.graph import common_followees, influence
from tidewater.plans import graph

T0 = dt.datetime(2026, 3, 1)


def made_up_edges(seed: int) -> list[tuple[int, int]]:
    """A few hundred edges; account 1 is followed by nearly all and follows
    many, accounts from 80 on follow nobody."""
    r = random.Random(seed)
    edges = {(a, r.randrange(100)) for _ in range(5) for a in range(2, 80)}
    edges |= {(a, 1) for a in range(2, 78)} | {(1, b) for b in range(2, 60)}
    return sorted(edges)


def write_follows(spark, folder, edges):
    twice = [(a, b, T0) for a, b in edges] + [(a, b, T0 + dt.timedelta(days=1)) for a, b in edges[::3]]
    spark.createDataFrame(twice, "follower_id long, followee_id long, fetched_at timestamp").write.parquet(
        f"{folder}/follows.parquet")


def test_influence_is_within_one_percent_of_a_dense_solution(spark, scratch):
    edges = made_up_edges(1) + [(500, 500)]
    write_follows(spark, scratch, edges)
    got = dict(graph.account_influence(spark, scratch).collect())

    nodes = sorted({n for e in edges for n in e})
    at = {n: i for i, n in enumerate(nodes)}
    out = Counter(a for a, b in edges if a != b)
    matrix = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        if a != b:
            matrix[at[b], at[a]] = 1 / out[a]
    for n in nodes:
        if not out[n]:
            matrix[:, at[n]] = 1 / len(nodes)
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * matrix, np.full(len(nodes), 0.15 / len(nodes)))
    assert sorted(got) == nodes and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[n] / want[at[n]] - 1) for n in nodes) < 0.01


def test_influence_without_edges(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "node long")
    none = spark.createDataFrame([], "follower long, followee long")
    assert sorted(influence(nodes, none).collect()) == [(1, 0.5), (2, 0.5)]
    assert influence(nodes.limit(0), none).collect() == []


@pytest.mark.parametrize("followers_per_task", [10, 100_000])
def test_common_followees_with_an_account_that_nearly_all_follow(spark, followers_per_task):
    edges = [e for e in made_up_edges(2) if e[0] != e[1]]
    follows = defaultdict(set)
    for a, b in edges:
        follows[a].add(b)
    want = Counter((a, c) for a, b in edges for c in follows[b] if c != a and c not in follows[a])
    df = spark.createDataFrame(edges, "follower long, followee long")
    got = {(r.account, r.candidate): r.common for r in common_followees(df, followers_per_task).collect()}
    assert got == want
