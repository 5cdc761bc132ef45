"""Connected components of links between numbered nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import saved


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what the links ``a``-``b`` join: one from
    every node to the smallest of its component."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    low = np.arange(len(nodes))
    while True:
        least = np.minimum(low[left], low[right])
        new = low.copy()
        for end in (left, right, low[left], low[right]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    moved = low != np.arange(len(nodes))
    return nodes[moved], nodes[low[moved]]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any path,
    for every node of ``links`` (long columns ``a``, ``b``) but the roots.

    Every round hangs a node's neighbours under the smallest of them, first the
    larger neighbours and then the smaller ones, until only stars are left.
    The number of rounds grows with the logarithm of the longest path.  Each
    round is written to the shared folder.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    before = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(low, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(low, "a").where("b > low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = saved(smaller.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        now = state(edges)
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
