"""A Merkle tree over a dataset, with proofs that single rows belong to it.

Every row's digest is a leaf.  Within each source, runs of sixteen nodes become
their parent until one is left; the sources' last nodes form a tree of their
own, whose last node is the root.  A parent keeps a copy of the hash state
before each of its children, so that a changed child is folded in from there:
only the replacement and the siblings to its right are hashed again.

The leaves are worked on in blocks of ``FANOUT ** HEIGHT``, each a whole subtree
of the same height, so that no source is gathered in one task.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import ascii_lower, prepare, saved
from tidewater.tables import read_table

FANOUT = 16

#: Levels of the tree that one block spans.
HEIGHT = 3
BLOCK = FANOUT ** HEIGHT

#: The way from a node to the root: the run it is in and its place there, for
#: every level.
PATH = "array<struct<slot: int, run: array<string>>>"
WAYS = f"tree string, place long, path {PATH}, root string"
WAYS_ARROW = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", pa.list_(pa.struct(
    [("slot", pa.int32()), ("run", pa.list_(pa.string()))]))), ("root", pa.string())])


def row_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row's values, each preceded by its length, `-` for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[field(value) for value in columns.values()]), 256)


class Parent:
    """A run of nodes with the hash states before each of them."""

    def __init__(self, run: list[str]):
        self.run = [child.encode() for child in run]
        self.before = []
        state = hashlib.sha256()
        for child in self.run:
            self.before.append(state.copy())
            state.update(child)
        self.right = [b"".join(self.run[n + 1:]) for n in range(len(run))]
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The digest with ``child`` in place of the node at ``slot``."""
        state = self.before[slot].copy()
        state.update(child.encode())
        state.update(self.right[slot])
        return state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        return b"".join(self.run[:slot]) + self.right[slot]


def subtree(digests: list[str], size: int) -> tuple[list[list[Parent]], str]:
    """The parents above a block's nodes, level by level, and its top node.

    ``size`` is the number of nodes in the whole source: a source of one block
    ends with its single node, a block of many ends at its full height.
    """
    levels: list[list[Parent]] = []
    while len(digests) > 1 or (size > BLOCK and len(levels) < HEIGHT):
        parents = [Parent(digests[n:n + FANOUT]) for n in range(0, len(digests), FANOUT)]
        levels.append(parents)
        digests = [parent.digest for parent in parents]
    return levels, digests[0]


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``tree`` by ``order``,
    and ``size``, the number of rows in the tree.

    Rows are sorted over the cluster; only the numbers of rows that a tree has
    in each partition are added up.
    """
    ranged = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()),
                   "manifest-order")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("n").over(tree).alias("size")))
    return (ranged.join(starts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("part", "at", "shift"))


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def sorted_block(nodes: pa.Table) -> tuple[pa.Table, list[list[Parent]], str]:
    nodes = nodes.sort_by("place")
    return nodes, *subtree(nodes["digest"].to_pylist(), nodes["size"][0].as_py())


def floors(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, the tops of those, and so on up to
    the single node of each tree (columns tree, place, size, digest)."""
    def top(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1)
        size = -(-first["size"][0].as_py() // BLOCK)
        return pa.table({"tree": first["tree"], "place": first["block"], "size": [size],
                         "digest": [sorted_block(block)[2]]})

    out = [nodes]
    size = nodes.agg(F.max("size")).first()[0]
    while size > 1:
        lower = in_blocks(out[-1].select("tree", "place", "size", "digest"))
        out.append(saved(lower.groupBy("tree", "block").applyInArrow(
            top, "tree string, place long, size long, digest string"), "manifest-floor"))
        size = -(-size // BLOCK)
    return out


def one_floor_down(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """The ways from ``nodes`` to the root, given those from the tops of their blocks.

    ``ways`` has tree, place, path (one step a level, lowest first) and root.
    """
    def lengthen(block: pa.Table, way: pa.Table) -> pa.Table:
        block, levels, _ = sorted_block(block)
        above, root = way["path"][0].as_py(), way["root"][0].as_py()
        rows = []
        for row in block.select(["tree", "place"]).to_pylist():
            at, steps = row["place"] % BLOCK, []
            for parents in levels:
                at, slot = divmod(at, FANOUT)
                steps.append({"slot": slot, "run": [child.decode() for child in parents[at].run]})
            rows.append(row | {"path": steps + above, "root": root})
        return pa.Table.from_pylist(rows, WAYS_ARROW)

    lower = in_blocks(nodes.select("tree", "place", "size", "digest"))
    return saved(lower.groupBy("tree", "block").cogroup(ways.groupBy("tree", "place"))
                 .applyInArrow(lengthen, WAYS), "manifest-paths")


def ways_from(stories: list[DataFrame], top: DataFrame) -> DataFrame:
    """The ways from the nodes of the lowest of ``stories``, given those from the
    highest."""
    for nodes in reversed(stories[:-1]):
        top = one_floor_down(nodes, top)
    return top


def build_manifest(rows: DataFrame, source: str, order: str, leaf: str, presented: str | None = None) -> DataFrame:
    """``rows`` with the columns subroot, root, proof_sha256 and folded_root.

    Column ``leaf`` holds the rows' digests; in each ``source``, leaves follow
    each other by ``order`` (nulls first, ties by digest).  ``subroot`` is the
    last node of the row's source, ``root`` that of all of them, sources being
    ordered bytewise, null first.  ``proof_sha256`` is a digest of the siblings
    on the way to the root.  ``folded_root`` is what that way gives for the digest
    in column ``presented`` (by default the leaf): a row is proven where it equals
    the root.  Input columns of these names are replaced.  Repeated rows are leaves
    of their own; an empty table has no root and gives no rows.
    """
    added = ["subroot", "root", "proof_sha256", "folded_root"]
    rows = rows.drop(*added)
    name = F.coalesce(F.concat(F.lit(":"), F.col(source).cast("string")), F.lit(""))
    leaves = numbered(rows.select(name.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"),
                                  F.col(presented or leaf).alias("presented"), F.struct(*rows.columns).alias("row")),
                      ["key", "digest"])
    if leaves.isEmpty():
        return rows.select("*", *[F.lit(None).cast("string").alias(c) for c in added])

    trees = floors(leaves)
    sources = floors(saved(numbered(
        trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), "manifest-sources"))
    ways = ways_from(sources, sources[-1].select(
        "tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("root")))
    ways = (ways.drop("tree").join(sources[0].select("place", "name", F.col("digest").alias("subroot")), "place")
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root", "subroot"))
    subroots = ways.select("tree", "subroot")
    ways = ways_from(trees[1:] or trees, ways.drop("subroot"))

    def prove(block: pa.Table, way: pa.Table) -> pa.Table:
        block, levels, _ = sorted_block(block)
        above = [(Parent(step["run"]), step["slot"]) for step in way["path"][0].as_py()]
        proofs, folded = [], []
        for at, digest in enumerate(block["presented"].to_pylist()):
            steps = []
            for parents in levels:
                at, slot = divmod(at, FANOUT)
                steps.append((parents[at], slot))
            proof = hashlib.sha256()
            for parent, slot in steps + above:
                proof.update(parent.siblings(slot))
                digest = parent.fold(slot, digest)
            proofs.append(proof.hexdigest())
            folded.append(digest)
        return pa.table({"tree": block["tree"], "row": block["row"], "root": [way["root"][0].as_py()] * len(proofs),
                         "proof_sha256": proofs, "folded_root": folded})

    shape = leaves.select("tree", "row", *[F.lit("").alias(c) for c in added[1:]]).schema
    proven = (in_blocks(leaves).groupBy("tree", "block").cogroup(ways.groupBy("tree", "place"))
              .applyInArrow(prove, shape))
    return proven.join(subroots, "tree").select("row.*", *added)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf and proof in a manifest of the corpus, and whether
    the document as presented belongs to it.

    One document in five is presented with its text in lower case (A-Z only), as a
    careless copy would hold it; the others are presented as they are.
    """
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    fields = {c: F.col(c) for c in ["doc_id", "source", "lang", "n_chars", "text"]}
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.select("doc_id", "source", row_digest(fields).alias("leaf"), F.when(
        altered, row_digest(fields | {"text": ascii_lower(F.col("text"))})).alias("presented"))
    rows = rows.withColumn("presented", F.coalesce("presented", "leaf"))
    proven = build_manifest(rows, "source", "doc_id", "leaf", "presented")
    return proven.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
