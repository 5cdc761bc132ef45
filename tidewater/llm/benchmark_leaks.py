"""Finding benchmark passages in training texts.

A text region within ``k`` edits of a passage of ``m`` characters shares at
least ``m + 1 - q * (k + 1)`` of its q-grams, and all on diagonals no further
than ``k`` apart.  Shared q-grams are counted in overlapping bands of
diagonals; a banded alignment then measures the regions that reach the bound.
Passages shorter than a q-gram count where they stand as whole words.
Passages are searched in blocks of bounded size, each against all texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import WHITE_SPACE, prepare, saved, spare_names
from tidewater.tables import read_table

#: Characters of a q-gram.
Q = 7

#: Edits per character of a passage that still count as the passage.
EDITS = 0.1

#: Characters of passages that one block holds, on average.
BLOCK_CHARS = 1_000_000

FILTER_BITS = 22

#: Text characters scanned in one go, and matches of q-grams counted in one go.
SCAN = 250_000


def characters(text: str) -> np.ndarray:
    """Code points in lower case, all white space being a space."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters grow when lower-cased
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where((codes >= 9) & (codes <= 13), np.uint32(32), codes)


def allowed_edits(size: np.ndarray) -> np.ndarray:
    """Edits allowed to passages of ``size`` characters: short ones are granted
    fewer, so that any with edits shares 3 q-grams or more."""
    return np.minimum((size * EDITS).astype(int), np.maximum((size - 2) // Q - 1, 0))


def grams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A hash of the q-gram that starts at each character."""
    count = len(codes) - q + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    wide, out = codes.astype(np.uint64), np.zeros(count, dtype=np.uint64)
    for n in range(q):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += wide[n:n + count]
    out ^= out >> np.uint64(29)
    return out * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Passages:
    """The q-grams of a block of passages, in order, with where they occur.

    Up to half of the shared q-grams that a passage asks for may be given up
    beforehand, if the bound is lowered as much.  Those that most passages have
    go first: they are the ones that any text has.
    """

    codes: list[np.ndarray]

    def __post_init__(self):
        self.size = np.array([len(c) for c in self.codes])
        self.edits = allowed_edits(self.size)
        self.needed = self.size + 1 - Q * (self.edits + 1)
        self.grams = [grams(c) for c in self.codes]
        hashes = np.concatenate(self.grams)
        _, which, often = np.unique(hashes, return_inverse=True, return_counts=True)
        item = np.repeat(np.arange(len(self.codes)), [len(g) for g in self.grams])
        by_item = np.lexsort([-often[which], item])
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = np.ones(len(item), dtype=bool)
        kept[by_item] = rank >= (self.needed // 2)[item]

        at = rank[kept]
        order = np.argsort(hashes[kept], kind="stable")
        self.item, self.at = item[kept][order], at[order]
        self.hashes, self.start = np.unique(hashes[kept][order], return_index=True)
        self.count = np.diff(np.append(self.start, len(order)))
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def regions(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Text number, passage number and first diagonal of all pairs of
        neighbouring bands that hold enough q-grams."""
        # a region lies within one cut, since cuts overlap by twice the longest passage
        reach, cuts, total = 2 * int(self.size.max()), [], 0
        for number, text in enumerate(texts):
            for begin in range(0, max(1, len(text) - reach), SCAN):
                cuts.append((number, begin, text[begin:begin + SCAN + reach]))
                total += len(cuts[-1][2])
                if total >= SCAN:
                    yield from self._scan(cuts)
                    cuts, total = [], 0
        if cuts:
            yield from self._scan(cuts)

    def _scan(self, cuts: list[tuple[int, int, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
        starts = np.cumsum([0, *(len(c) + 1 for _, _, c in cuts)])
        joined = np.zeros(starts[-1], dtype=np.uint32)
        for start, (_, _, codes) in zip(starts, cuts, strict=False):
            joined[start:start + len(codes)] = codes
        hashes = grams(joined)
        places = np.flatnonzero(self.known[hashes >> np.uint64(64 - FILTER_BITS)])
        row = np.minimum(np.searchsorted(self.hashes, hashes[places]), len(self.hashes) - 1)
        true = self.hashes[row] == hashes[places]
        places, row = places[true], row[true]
        cut = np.searchsorted(starts, places, side="right") - 1
        # a key holds the cut, the passage and the band, from the highest bits on
        keys = []
        for part in np.split(np.arange(len(row)), np.flatnonzero(np.diff(np.cumsum(self.count[row]) // SCAN)) + 1):
            times = self.count[row[part]]
            spot = np.arange(times.sum()) + np.repeat(self.start[row[part]] - np.cumsum(times) + times, times)
            item = self.item[spot]
            diagonal = np.repeat(places[part] - starts[cut[part]], times) - self.at[spot] + self.size[item]
            keys.append(np.unique((np.repeat(cut[part], times) << 44) + (item << 24)
                                  + diagonal // (self.edits[item] + 1), return_counts=True))
        key, back = np.unique(np.concatenate([k for k, _ in keys]), return_inverse=True)
        count = np.bincount(back, np.concatenate([n for _, n in keys]), len(key))
        # a region's diagonals lie in one band or in two neighbours, of which only the second may have any
        after = np.append(np.diff(key) == 1, False) * np.append(count, 0)[1:]
        enough = key[count + after >= (self.needed - self.needed // 2)[key >> 24 & 0xFFFFF]]
        for key in enough.tolist():
            number, begin, codes = cuts[key >> 44]
            item = key >> 24 & 0xFFFFF
            diagonal = (key & 0xFFFFFF) * (int(self.edits[item]) + 1) - int(self.size[item])
            near = codes[max(0, diagonal):diagonal + int(self.size[item] + 2 * self.edits[item]) + 2]
            if np.isin(self.grams[item], grams(near)).sum() >= self.needed[item]:
                yield number, item, begin + diagonal

    def align(self, text: np.ndarray, item: int, diagonal: int) -> tuple[int, int]:
        """The fewest edits that turn a region into the passage, among regions
        on the two bands from ``diagonal`` on, and where that region ends."""
        passage, width = self.codes[item], 4 * (int(self.edits[item]) + 1)
        first = diagonal - (int(self.edits[item]) + 1)
        padded = np.zeros(len(passage) + width, dtype=np.uint32)
        low, high = max(first, 0), min(first + len(padded), len(text))
        padded[low - first:high - first] = text[low:high]
        # cost[d]: fewest edits for the passage so far, ending on diagonal first + d
        shift = np.arange(width)
        cost = np.zeros(width, dtype=int)
        for n, char in enumerate(passage):
            replaced = cost + (padded[n:n + width] != char)
            dropped = np.append(cost[1:], len(passage)) + 1
            best = np.minimum(replaced, dropped)
            cost = np.minimum.accumulate(best - shift) + shift
        end = int(cost.argmin())
        return int(cost[end]), first + end + len(passage)


def whole_words(codes: np.ndarray, short: dict[int, dict[int, int]]) -> Iterator[tuple[int, int]]:
    """The passages below a q-gram that stand in a text as whole words, and where
    each ends first.  ``short`` gives their numbers by size and hash."""
    word = (codes > 127) | ((codes >= 48) & (codes <= 57)) | ((codes >= 97) & (codes <= 122))
    border = np.concatenate([[True], ~(word[:-1] & word[1:]), [True]])[:len(codes) + 1]
    for size, numbers in short.items():
        starts = np.flatnonzero(border[:-size] & border[size:])
        hashes, first = np.unique(grams(codes, size)[starts], return_index=True)
        for at in np.flatnonzero(np.isin(hashes, np.array(list(numbers), dtype=np.uint64))):
            yield numbers[int(hashes[at])], int(starts[first[at]]) + size


def searcher(ids: list[str], texts: list[str]) -> Callable:
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = [characters(t) for t in texts]
        long = [n for n, c in enumerate(asked) if len(c) >= Q]
        passages = Passages([asked[n] for n in long]) if long else None
        short: dict[int, dict[int, int]] = {}
        for n, c in enumerate(asked):
            if len(c) < Q:
                short.setdefault(len(c), {})[int(grams(c, len(c))[0])] = n
        for frame in frames:
            codes, best = [characters(t) for t in frame["text"]], {}
            for text, item, diagonal in passages.regions(codes) if passages else []:
                edits, end = passages.align(codes[text], item, diagonal)
                if edits <= passages.edits[item]:
                    at = text, long[item]
                    best[at] = min(best.get(at, (edits, end)), (edits, end))
            for text, chars in enumerate(codes):
                best |= {(text, n): (0, end) for n, end in whole_words(chars, short)}
            found = sorted(best.items())
            keys = frame["key"].iloc[[text for (text, _), _ in found]].to_numpy()
            yield pd.DataFrame({
                # strings as objects: Arrow-backed columns may arrive in chunks, which Spark cannot write
                "key": pd.Series(keys, dtype=keys.dtype),
                "passage": pd.Series([ids[item] for (_, item), _ in found], dtype=object),
                "edits": [edits for _, (edits, _) in found], "end_char": [end for _, (_, end) in found]})

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
               passage: str = "text", item: str = "item_id") -> DataFrame:
    """Every passage found in every text: ``key``, ``item``, ``edits`` (int) and
    ``end_char`` (long: where the best match ends, in code points).

    A passage is found where a region is within an edit per ten characters of
    it (fewer below 30 characters: see ``allowed_edits``), not counting case and
    kinds of white space.  Passages of fewer than ``Q`` characters must stand as
    whole words.  Each passage counts once per row.  Null and blank passages are
    not searched and null texts hold nothing; repeated rows on either side are
    all reported.  The result takes the names of ``key`` and ``item``.
    """
    spark = docs.sparkSession
    asked = saved(benchmark.where(F.col(passage).rlike(f"[^{WHITE_SPACE}]")).select(
        F.col(item).alias("item"), F.col(passage).alias("text"), F.sha2(passage, 256).alias("passage")), "passages")
    # passages that several items share are searched once
    distinct = saved(asked.select("passage", "text").distinct(), "distinct-passages")
    blocks = (distinct.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    rows = docs.where(F.length(text) > 0).select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, passage string, edits int, end_char long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        part = distinct.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if part:
            search = searcher([r["passage"] for r in part], [r["text"] for r in part])
            found = found.unionByName(rows.mapInPandas(search, schema))
    return found.join(asked, "passage").select(
        F.col("key").alias(key), F.col("item").alias(item), "edits", "end_char")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a passage.

    See ``find_leaks``.  Rows are told apart by their texts, so a row needs no id.
    """
    same, = spare_names(docs, "_same")
    marked = docs.withColumn(same, F.unhex(F.md5(text)))
    leaks = saved(find_leaks(marked, benchmark, text, same).select(same).distinct(), "leaks")
    return marked.join(leaks, same, "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages that documents hold, with the edits to each."""
    prepare(spark)
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
