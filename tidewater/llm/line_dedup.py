"""Removing lines that many documents share.

How often each line occurs is kept in levelled runs: tables of line hashes
with document counts, each sorted by hash.  A new batch of documents is
merge-joined against the runs, adds what is not settled yet as a run of its
own, and runs of one level are merged into the next once there are several.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import WHITE_SPACE, ascii_lower, digest, let, prepare, saved, spare_names
from tidewater.tables import read_table


def line_key(line: Column) -> Column:
    """What makes two lines the same: white space at both ends and the case
    of A-Z do not count."""
    return F.btrim(line, F.lit(WHITE_SPACE))


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """The key of every line of a text, in order; blank lines have the empty key."""
    return F.transform(lines_of(ascii_lower(text)), line_key)


def without(lines: Column, places: Column) -> Column:
    """``lines`` but for those at ``places`` (from 0).

    Both are sorted together, so that a place stands right before its line: the
    work does not grow with the number of lines times that of places.
    """
    marks = F.transform(places, lambda at: F.struct(at.alias("at"), F.lit(0).alias("n"), F.lit("").alias("line")))
    numbered = F.transform(lines, lambda line, at: F.struct(at.alias("at"), F.lit(1).alias("n"), line.alias("line")))
    return let(F.array_sort(F.concat(marks, numbered)), lambda both: F.transform(
        F.filter(both, lambda x, n: (x["n"] == 1) & ((n == 0) | (F.get(both, n - 1)["at"] != x["at"]))),
        lambda x: x["line"]))


@dataclass
class LineRuns:
    """Document counts per line hash (columns ``line``, ``docs``), in levels.

    ``enough`` is the count from which a line is settled as shared; later
    batches do not store it again.  A level holds up to ``fanout`` runs.
    """

    enough: int
    fanout: int = 3
    levels: list[list[DataFrame]] = field(default_factory=lambda: [[]])

    def merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("docs").alias("docs"))

    def shared(self) -> DataFrame:
        """The hashes of all lines found in ``enough`` documents so far."""
        runs = [run for level in self.levels for run in level]
        return self.merged(runs).where(F.col("docs") >= self.enough).select("line")

    def add(self, batch: DataFrame) -> None:
        """Take the line counts of a new batch of documents."""
        if any(self.levels):
            batch = batch.join(self.shared(), "line", "left_anti")
        self._store(0, batch)

    def _store(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(saved(run.sortWithinPartitions("line"), "line-run"))
        if len(self.levels[level]) >= self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._store(level + 1, self.merged(runs))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4, text: str = "text") -> DataFrame:
    """``docs`` without the lines whose key occurs in ``min_docs`` documents or more.

    Adds ``n_lines`` (before) and ``n_dropped`` (long), replacing input columns
    of these names.  Every row counts as a document, repeated rows included.
    Blank lines always stay.  A text that loses nothing is returned as it was
    (null stays null); one that loses all its lines becomes empty.

    The documents' line counts enter the runs in ``batches`` batches, as a crawl
    delivers them.  What a text loses is looked up once per distinct text.
    """
    docs = docs.drop("n_lines", "n_dropped")
    same, lost, kept = spare_names(docs, "_same", "_lost", "_kept")

    batch = F.pmod(F.xxhash64(text), F.lit(batches)).cast("int")
    # here and below, the text is hashed before its lines are dealt out, not once for each
    counts = saved(docs.select(batch.alias("batch"), F.array_distinct(line_keys(F.col(text))).alias("keys"))
                   .select("batch", F.explode("keys").alias("key"))
                   .where(F.col("key") != "").groupBy("batch", digest(F.col("key")).alias("line")).agg(F.count("*").alias("docs")), "line-counts")
    runs = LineRuns(min_docs)
    for n in range(batches):
        runs.add(counts.where(F.col("batch") == n).select("line", "docs"))
    shared = saved(runs.shared(), "shared-lines")

    found = (docs.select(digest(F.col(text)).alias(same), line_keys(F.col(text)).alias("keys"))
             .select(same, F.posexplode("keys").alias("place", "key"))
             .where(F.col("key") != "").withColumn("line", digest(F.col("key"))).join(shared, "line")
             .groupBy(same).agg(F.collect_set("place").alias(lost)))
    marked = docs.withColumn(same, digest(F.col(text))).join(saved(found, "lines-lost"), same, "left")

    stays = without(lines_of(F.col(text)), F.col(lost))
    lines = F.size(lines_of(F.col(text))).cast("long")
    return (marked.withColumn(kept, F.when(F.col(lost).isNotNull(), stays))
            .withColumn("n_lines", lines)
            .withColumn("n_dropped", F.coalesce(F.col("n_lines") - F.size(kept), F.lit(0)).cast("long"))
            .withColumn(text, F.when(F.col(kept).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
            .select(*docs.columns, "n_lines", "n_dropped"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its lines, how many of them ten or more documents share,
    and a checksum of the text without those."""
    prepare(spark)
    out = drop_shared_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
