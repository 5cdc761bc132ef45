"""Finding texts that are nearly the same.

A text is the multiset of its five-word shingles, and two texts are as similar
as their weighted Jaccard index.  Every occurrence of a shingle throws hashed
darts, a random process along a rank axis that is the same in every text; the
first dart on each of a signature's coordinates is kept.  How many darts are
looked at hardly depends on the length of the text.  Texts that agree in a band
of coordinates meet in a bucket, where all that are not linked yet are compared:
first by signature, and what passes in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import digest, prepare, saved, spare_names
from tidewater.llm.components import components
from tidewater.tables import read_table

#: Words of a shingle, and the similarity from which texts are near duplicates.
SHINGLE, SIMILARITY = 5, 0.8

#: A signature has ``BANDS`` bands of ``ROWS`` coordinates: of two texts of
#: similarity 0.8, all but one pair in 2,800 share a bucket.
BANDS, ROWS = 20, 5

#: Signatures agree in a share of coordinates that scatters by 0.04 around the
#: similarity; pairs from this share on are compared in full.
CANDIDATE = 0.66

#: Rows of one bucket that are compared in one go, with all their shingles;
#: larger buckets are split.
BLOCK = 2_000


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing function (unsigned; wraps around)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_cells(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One number per occurrence of a shingle, the same for the n-th occurrence
    in any text, and the number of these cells of each text.

    ``texts`` holds hashed words; a text of fewer words than a shingle is one
    shingle, and an empty text too.
    """
    padded = [t if len(t) >= SHINGLE else np.pad(t, (0, SHINGLE - len(t))) for t in texts]
    sizes = np.array([len(t) for t in padded])
    words = mixed(np.concatenate(padded).astype(np.int64).view(np.uint64) + np.uint64(1))
    shingles = words.copy()
    for n in range(1, SHINGLE):
        shingles[:-n] += words[n:] * np.uint64(2 * n + 1) * np.uint64(0x9E3779B97F4A7C15)
    text = np.repeat(np.arange(len(texts)), sizes)
    starts_one = np.arange(len(words)) < np.cumsum(sizes)[text] - SHINGLE + 1
    text, shingles = text[starts_one], mixed(shingles[starts_one])

    order = np.argsort(mixed(shingles + text.astype(np.uint64)), kind="stable")
    shingles, text = shingles[order], text[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])]
    at = np.arange(len(new))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    back = np.argsort(text, kind="stable")
    return mixed(shingles + occurrence.astype(np.uint64))[back], sizes - SHINGLE + 1


def dart_signatures(cells: np.ndarray, sizes: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """For each text, the first dart on every coordinate (texts x coordinates).

    A cell's darts have exponential gaps in rank, drawn from its own hash.  A
    text looks only as far along the ranks as it takes to hit all coordinates
    most of the time, and twice as far again where one was missed.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    reach = coordinates * (math.log(coordinates) + 2) / sizes
    first = np.full(len(sizes) * coordinates, np.inf)
    dart = np.zeros(len(first), dtype=np.uint64)

    def gap(seed: np.ndarray) -> np.ndarray:
        return -np.log((seed >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)

    seeds = mixed(cells + np.uint64(0x632BE59BD9B4E019))
    ranks = gap(seeds)
    waiting = [(text, seeds, ranks)]
    while waiting:
        text, seeds, ranks = (np.concatenate(x) for x in zip(*waiting, strict=True))
        waiting = []
        while len(text):
            near = ranks <= reach[text]
            waiting.append((text[~near], seeds[~near], ranks[~near]))
            text, seeds, ranks = text[near], seeds[near], ranks[near]
            place = text * coordinates + (mixed(seeds) % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(first, place, ranks)
            wins = first[place] == ranks
            dart[place[wins]] = seeds[wins]
            seeds = mixed(seeds + np.uint64(0x632BE59BD9B4E019))
            ranks = ranks + gap(seeds)
        missed = np.isinf(first).reshape(len(sizes), -1).any(axis=1)
        if not missed.any():
            break
        reach[missed] *= 2
        waiting = [tuple(x[missed[t]] for x in (t, s, r)) for t, s, r in waiting]
    return dart.reshape(len(sizes), coordinates)


def hashed_words(text: Column) -> Column:
    """The words of a text (runs of letters and digits, in lower case), hashed."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.hash(w))


def same_words(text: Column, words: Column) -> Column:
    """Identity of a text's words; texts without any are told apart as they are."""
    return digest(F.struct(words, F.when(F.size(words) == 0, F.coalesce(text, F.lit("")))))


def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds the keys of a signature's bands and one byte of each coordinate.
    Texts without words have no bands: they are like nothing but themselves."""
    for frame in frames:
        if not len(frame):
            continue
        words = list(frame.pop("words"))
        darts = dart_signatures(*shingle_cells(words))
        bands = darts.reshape(len(frame), BANDS, ROWS)
        keys = np.arange(BANDS, dtype=np.uint64)[None, :].repeat(len(frame), axis=0)
        for n in range(ROWS):
            keys = mixed(keys * np.uint64(31) + bands[:, :, n])
        frame["bands"] = [row if len(w) else row[:0] for row, w in zip(keys.view(np.int64), words, strict=True)]
        frame["bytes"] = [row.tobytes() for row in (mixed(darts) >> np.uint64(56)).astype(np.uint8)]
        yield frame


def bucket_links(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join the similar texts of one bucket.

    Every row that ``asks`` is compared with all others that have another
    ``root``, and takes over those it is similar to.  These ask next: the text
    that many copies were made from soon gathers them all.
    """
    node, root, asks = rows["node"].to_numpy(), rows["root"].to_numpy().copy(), rows["asks"].to_numpy()
    signature = np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8).reshape(len(rows), -1)
    sizes = np.array([len(c) for c in rows["cells"]])
    distinct, cells = np.unique(np.concatenate(list(rows["cells"])), return_inverse=True)
    cells = np.split(cells, np.cumsum(sizes)[:-1])
    held, waits = np.zeros(len(distinct), dtype=np.int32), np.ones(len(rows), dtype=bool)
    a, b, turns = [node[:0]], [node[:0]], np.flatnonzero(asks)[::-1].tolist()
    while turns and (root != root[0]).any():
        at = turns.pop()
        if not waits[at]:
            continue
        waits[at] = False
        near = np.flatnonzero(waits & (root != root[at]))
        near = near[(signature[near] == signature[at]).mean(axis=1) >= CANDIDATE]
        if len(near):
            held[cells[at]] = 1
            common = np.add.reduceat(held[np.concatenate([cells[n] for n in near])], np.cumsum(sizes[near]) - sizes[near])
            held[cells[at]] = 0
            near = near[common >= SIMILARITY * (sizes[near] + sizes[at] - common)]
            roots, one = np.unique(root[near], return_index=True)
            a.append(np.full(len(one), node[at]))
            b.append(node[near[one]])
            root[np.isin(root, roots)] = root[at]
            turns += near[asks[near]].tolist()
    return np.concatenate(a), np.concatenate(b)


def compare_blocks(members: DataFrame, cells: DataFrame, rows: int) -> DataFrame:
    """Links (``a``, ``b``) within each block of each bucket; ``members`` has
    ``bucket``, ``block``, ``node``, ``root`` and ``asks``, and about so many ``rows``."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = [bucket_links(part) for _, part in frame.groupby(["bucket", "block"], sort=False)]
        a, b = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame({"a": a, "b": b})

    task = F.pmod(F.xxhash64("bucket", "block"), F.lit(max(1, rows // BLOCK)))
    return members.join(cells, "node").groupBy(task.alias("task")).applyInPandas(compare, "a long, b long")


def block_of(count: Column) -> Column:
    """A row's block, where a bucket's ``count`` rows are dealt over blocks."""
    return F.pmod(F.xxhash64("node", "bucket"), F.ceil(count / BLOCK))


def links_across(members: DataFrame, cells: DataFrame, links: DataFrame) -> DataFrame:
    """Links between the blocks of split buckets, beyond ``links``.

    Most of a large bucket is one group by now.  Only the rows outside of it
    are compared with all others.
    """
    rooted = saved(members.join(components(links), "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root")), "split-buckets")
    most = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.sum("n").alias("all"), F.max(F.struct("n", "root")).alias("most"))
    most = most.select("bucket", "all", F.col("most.root").alias("main"), (F.col("all") - F.col("most.n")).alias("others"))
    rows = rooted.join(most.where("others > 0"), "bucket")

    def blocks(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count) / BLOCK) - 1))

    stored = rows.select("bucket", "node", "root", F.lit(False).alias("asks"),
                         block_of(F.col("all")).alias("x"), blocks("others").alias("y"))
    asking = rows.where("root != main").select("bucket", "node", "root", F.lit(True).alias("asks"),
                                               blocks("all").alias("x"), block_of(F.col("others")).alias("y"))
    both = saved(stored.unionByName(asking).withColumn("block", F.struct("x", "y")).withColumn(
        "block", F.xxhash64("block")).drop("x", "y"), "split-blocks")
    return compare_blocks(both, cells, both.count())


def similar_texts(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all similar texts that share a bucket.

    ``texts`` has ``node``, ``same``, ``id``, ``bands`` and ``bytes``; ``rows``
    has the ``words`` of each ``same`` and ``id``.
    """
    spread = texts.select("node", F.explode("bands").alias("bucket"))
    # buckets that hold the same texts are compared once
    met = spread.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("y")).where("n > 1").groupBy("n", "x", "y").agg(
            F.min("bucket").alias("bucket")).select("bucket", "n")
    members = saved(spread.join(met, "bucket"), "buckets")

    involved = members.select("node").distinct().join(texts.select("node", "same", "id", "bytes"), "node")
    full = rows.join(involved, (rows.same == involved.same) & rows.id.eqNullSafe(involved.id), "inner").select(
        "node", "bytes", "words")
    cells = saved(full.mapInPandas(lambda frames: cells_of(frames), "node long, bytes binary, cells array<int>")
                  .dropDuplicates(["node"]), "cells")

    whole = members.select("bucket", "node", block_of(F.col("n")).alias("block"), F.col("node").alias("root"),
                           F.lit(True).alias("asks"))
    links = saved(compare_blocks(whole, cells, members.count()), "pairs")
    split = members.where(F.col("n") > BLOCK).select("bucket", "node")
    return links if split.isEmpty() else links.unionByName(links_across(split, cells, links))


def cells_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replaces the hashed words by the text's cells, cut to 32 bits."""
    for frame in frames:
        if len(frame):
            cells, sizes = shingle_cells(list(frame.pop("words")))
            frame["cells"] = np.split(cells.astype(np.uint32).view(np.int32), np.cumsum(sizes)[:-1])
            yield frame


def near_duplicate_groups(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The groups of near duplicates of ``docs``, one row per distinct text.

    Returns ``same`` (see ``same_words``), ``group`` (a number), ``first_id``
    (the smallest ``key`` of the group) and ``n_first`` (how many of the group's
    rows have that ``key``).  Near duplicates are texts of similarity 0.8 or more, and what
    is linked over others is one group.  Texts that differ only in case or in
    what stands between words are copies; so are all null and empty texts.
    Rows whose ``key`` is null count last.  An empty table has no groups.
    """
    words = hashed_words(F.col(text))
    rows = docs.select(F.col(key).alias("id"), same_words(F.col(text), words).alias("same"), words.alias("words"))
    sketched = saved(rows.mapInPandas(lambda frames: sketch(frames), (
        f"id {docs.schema[key].dataType.simpleString()}, same struct<a: long, b: long>, "
        "bands array<long>, bytes binary")), "sketches")
    # the fewest columns first: how many rows of a text have its smallest id
    ids = sketched.groupBy("same", "id").agg(F.count("*").alias("n"), F.first(F.struct("bands", "bytes")).alias("s"))
    order = F.struct(F.col("id").isNull(), F.col("id"))
    texts = saved(ids.groupBy("same").agg(F.min_by(F.struct("id", "n", "s"), order).alias("first")).select(
        F.monotonically_increasing_id().alias("node"), "same", "first.id", "first.n", "first.s.*"), "texts")

    rooted = saved(texts.join(components(similar_texts(texts, rows)), "node", "left").select(
        "same", "id", "n", F.coalesce("root", "node").alias("group")), "rooted")
    first = rooted.groupBy("group", "id").agg(F.sum("n").alias("n")).groupBy("group").agg(
        F.min_by(F.struct("id", "n"), order).alias("first"))
    return saved(rooted.select("same", "group").join(first, "group").select(
        "same", "group", F.col("first.id").alias("first_id"), F.col("first.n").alias("n_first")), "groups")


def with_groups(docs: DataFrame, text: str, key: str) -> tuple[DataFrame, str, str, str]:
    """``docs`` with each row's group, the group's first id and how many of its
    rows have that, and the names of these three columns."""
    same, group, first, n = spare_names(docs, "_same", "_group", "_first", "_n")
    groups = near_duplicate_groups(docs, text, key).toDF(same, group, first, n)
    return docs.withColumn(same, same_words(F.col(text), hashed_words(F.col(text)))).join(
        groups, same).drop(same), group, first, n


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of every group of near duplicates: that of the smallest ``key``.

    See ``near_duplicate_groups`` for what a group is; where rows share the
    smallest ``key``, any one of them stays.
    """
    grouped, group, first, n = with_groups(docs, text, key)
    stays = grouped.where(F.col(key).eqNullSafe(F.col(first)))
    once = stays.where(F.col(n) == 1)
    return once.unionByName(stays.where(F.col(n) > 1).dropDuplicates([group])).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the smallest id of its group of near duplicates, and
    whether it is the one to keep."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    grouped, _, first, _ = with_groups(docs, "text", "doc_id")
    return grouped.select("doc_id", F.col(first).alias("group_id"), (F.col("doc_id") == F.col(first)).alias("kept"))
