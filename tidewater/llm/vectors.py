"""Finding vectors that point in nearly the same direction.

A coarse clustering deals the vectors into inverted lists.  A vector's residual
to its list's centre is stored as one code per subspace, and distances from a
query to all vectors of a list are sums of table entries.  A query probes every
list that can hold a vector within reach of it, so no pair is missed: what the
tables let through is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import prepare, saved, spare_names
from tidewater.llm.components import components, forest
from tidewater.tables import read_table

#: The cosine from which vectors are linked.
COSINE = 0.95

#: Vectors that the lists and codes are fitted on, at most.  The choice moves
#: only the cost: every vector is indexed, and probes and distances have exact
#: bounds.
FIT_ROWS = 20_000

#: Lists at most, dimensions per code and codes per subspace.
LISTS, CODE_DIMENSIONS, CODES = 1024, 4, 64

#: Stored vectors and queries that one comparison holds.
BLOCK = 4096


def centres(points: np.ndarray, k: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """k-means centres; fewer than ``k`` where there are fewer points."""
    rng = np.random.default_rng(seed)
    middle = points[rng.permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        own = nearest(points, middle)
        count = np.bincount(own, minlength=len(middle))
        total = np.zeros_like(middle)
        np.add.at(total, own, points)
        middle[count > 0] = total[count > 0] / count[count > 0, None]
    return middle


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def nearest(points: np.ndarray, middle: np.ndarray) -> np.ndarray:
    return squared_distances(points, middle).argmin(axis=1)


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Quantiser:
    """Centres of the lists, and the codebook of each subspace of residuals."""

    lists: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, lists: int) -> Quantiser:
        middle = centres(points, lists)
        rest = points - middle[nearest(points, middle)]
        parts = np.array_split(rest, math.ceil(points.shape[1] / CODE_DIMENSIONS), axis=1)
        return cls(middle, [centres(part, CODES) for part in parts])

    def split(self, rest: np.ndarray) -> list[np.ndarray]:
        return np.split(rest, np.cumsum([b.shape[1] for b in self.books])[:-1], axis=1)

    def encode(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A byte per subspace, and how far each point is from what its codes say."""
        parts = self.split(points - self.lists[own])
        codes = [nearest(part, book) for part, book in zip(parts, self.books, strict=True)]
        off = sum(((part - book[code]) ** 2).sum(1) for part, book, code in zip(parts, self.books, codes, strict=True))
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(off)

    def distances(self, queries: np.ndarray, which: int, codes: np.ndarray) -> np.ndarray:
        """From what the codes of list ``which`` stand for to each query (codes x
        queries, in single precision)."""
        parts = self.split(queries - self.lists[which])
        total = np.zeros((len(codes), len(queries)), dtype=np.float32)
        for n, (part, book) in enumerate(zip(parts, self.books, strict=True)):
            total += squared_distances(book, part).astype(np.float32)[codes[:, n]]
        return np.sqrt(total)

    def probes(self, points: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a point within ``reach`` (points x lists): a list
        lies behind the plane halfway between its centre and the point's own."""
        squared = squared_distances(points, self.lists)
        apart = np.sqrt(squared_distances(self.lists, self.lists))[own]
        beyond = squared - squared[np.arange(len(points)), own][:, None]
        return beyond <= 2 * apart * reach + 1e-9


def indexer(quantiser: Quantiser, reach: float) -> Callable:
    """Emits each vector once as stored in its list and once per list it probes."""

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                rows = frame.iloc[at:at + 1000]
                points = unit(rows["vector"])
                own = nearest(points, quantiser.lists)
                codes, off = quantiser.encode(points, own)
                yield rows.assign(list=own, stored=True, codes=[c.tobytes() for c in codes], off=off)
                query, probed = np.nonzero(quantiser.probes(points, own, reach))
                yield rows.iloc[query].assign(list=probed, stored=False, codes=None, off=0.0)

    return index


def comparer(quantiser: Quantiser, reach: float, cosine: float) -> Callable:
    """Compares the queries of a block with the vectors stored in it.

    Emits how many rows each query is linked to (``b`` null), and links that
    join what is linked (``links`` 0).
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        stored, queries = rows[rows["stored"]], rows[~rows["stored"]]
        out = [pd.DataFrame({"a": [], "b": [], "links": []}, dtype="Int64")]
        if len(stored) and len(queries):
            there, asked = unit(stored["vector"]), unit(queries["vector"])
            codes = np.frombuffer(b"".join(stored["codes"]), dtype=np.uint8).reshape(len(stored), -1)
            near = (reach + stored["off"].to_numpy() + 1e-3)[:, None]
            nodes, times = stored["node"].to_numpy(), stored["n"].to_numpy()
            pairs = []
            for at in range(0, len(queries), 256):
                block = asked[at:at + 256]
                passed = quantiser.distances(block, stored["list"].iat[0], codes) <= near
                some, any_of = np.flatnonzero(passed.any(0)), np.flatnonzero(passed.any(1))
                own = queries["node"].to_numpy()[at:at + 256][some]
                linked = (block[some] @ there[any_of].T >= cosine) & (own[:, None] != nodes[any_of])
                found = linked @ times[any_of]
                out.append(pd.DataFrame({"a": own[found > 0], "b": pd.NA, "links": found[found > 0]}, dtype="Int64"))
                q, s = np.nonzero(linked)
                pairs.append(forest(own[q], nodes[any_of][s]))
            a, b = forest(*(np.concatenate(x) for x in zip(*pairs, strict=True)))
            out.append(pd.DataFrame({"a": a, "b": b, "links": 0}, dtype="Int64"))
        return pd.concat(out)

    return compare


def vector_links(vectors: DataFrame, cosine: float) -> DataFrame:
    """Links between ``vectors`` (``node``, ``vector``, ``n`` rows that have it),
    all of one length: see ``comparer``."""
    rows = vectors.count()
    reach = math.sqrt(2 - 2 * cosine)
    sample = vectors.orderBy(F.xxhash64("node")).limit(FIT_ROWS).select("vector").toPandas()
    quantiser = Quantiser.fit(unit(sample["vector"]), min(LISTS, math.isqrt(rows) // 4 + 1))

    kind = vectors.schema["vector"].dataType.simpleString()
    index = saved(vectors.mapInPandas(indexer(quantiser, reach), (
        f"node long, vector {kind}, n long, list int, stored boolean, codes binary, off double")), "vector-lists")
    # one row per list, of which there are LISTS at most
    blocks = index.groupBy("list").agg(*[
        F.greatest(F.lit(1), F.ceil(F.count_if(side) / BLOCK)).cast("int").alias(name)
        for side, name in ((F.col("stored"), "s_blocks"), (~F.col("stored"), "q_blocks"))])
    own = F.pmod(F.xxhash64("node"), F.when(F.col("stored"), F.col("s_blocks")).otherwise(F.col("q_blocks")))
    others = F.sequence(F.lit(0), F.when(F.col("stored"), F.col("q_blocks")).otherwise(F.col("s_blocks")) - 1)
    cut = index.join(F.broadcast(blocks), "list").withColumn("own", own.cast("int")).withColumn(
        "other", F.explode(others))
    met = cut.withColumn("s_block", F.when(F.col("stored"), F.col("own")).otherwise(F.col("other"))).withColumn(
        "q_block", F.when(F.col("stored"), F.col("other")).otherwise(F.col("own")))
    return met.groupBy("list", "s_block", "q_block").applyInPandas(
        comparer(quantiser, reach, cosine), "a long, b long, links long")


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    wrong = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~wrong & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(df: DataFrame, vector: str = "embedding", key: str = "vec_id", cosine: float = COSINE) -> DataFrame:
    """``df`` with the links of each row's vector to others of ``cosine`` or more.

    Adds ``n_links`` (long: other rows linked directly) and ``component_id``
    (the smallest ``key`` reachable by links, the row's own included); input
    columns of these names are replaced.  Vectors that are null, zero or hold
    null or non-finite components link with nothing, and neither do vectors of
    different lengths.  Rows with the same vector are linked; an empty table
    gives an empty result.
    """
    df = df.drop("n_links", "component_id")
    same, links, first = spare_names(df, "_same", "_links", "_first")
    good = df.where(usable(F.col(vector))).select(F.col(vector).alias("vector"), F.col(key).alias("id"))
    nodes = saved(good.groupBy("vector").agg(F.count("*").alias("n"), F.min("id").alias("id"))
                  .withColumn("node", F.monotonically_increasing_id()), "vectors")

    found = None
    for (length,) in nodes.select(F.size("vector")).distinct().collect():
        part = saved(vector_links(nodes.where(F.size("vector") == length).select("node", "vector", "n"), cosine),
                     "vector-links")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return df.withColumn("n_links", F.lit(0).cast("long")).withColumn("component_id", F.col(key))

    direct = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = components(found.where("b is not null").select("a", "b"))
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("id").alias("least"))
    known = saved(rooted.join(direct, "node", "left").join(least, "root").select(
        F.col("vector").alias(same), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias(links),
        F.col("least").alias(first)), "linked-vectors")
    return df.join(known, F.col(vector) == F.col(same), "left").select(
        *df.columns, F.coalesce(links, F.lit(0)).alias("n_links"), F.coalesce(first, key).alias("component_id"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, how many others point its way, the smallest id of those
    linked with it over any path, and whether it is that one."""
    prepare(spark)
    out = link_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return out.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
