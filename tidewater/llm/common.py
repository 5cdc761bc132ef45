"""What the corpus operators share: session settings, tables written to the
shared folder, text identity, ASCII lower-casing and the places of patterns."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session

#: Rows per Arrow batch: a batch of very long texts still fits a Python worker.
ARROW_ROWS = "100"

#: The characters that count as white space: space and U+0009 to U+000D.
WHITE_SPACE = " \t\n\x0b\f\r"


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus jobs."""
    session.prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    true size, so that it broadcasts a small table and shuffles a large one.
    """
    spark = df.sparkSession
    path = session.job_folder(spark, f"llm/{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spare_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def digest(value: Column) -> Column:
    """A 128-bit identity of ``value``, as a struct of two longs."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(1), value).alias("b"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, all values up to it combined (their sum, say).

    The reach of each place doubles from round to round, so the work grows with
    n log n and not with the square of the array's length.
    """
    def widened(done: Column, reach: Column) -> Column:
        return F.transform(done, lambda value, at: F.when(at < reach, value).otherwise(
            combine(F.get(done, at - reach), value)))

    def all_rounds(first: Column) -> Column:
        reaches = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda reach: reach < F.size(first))
        return F.aggregate(reaches, first, widened)

    return let(values, all_rounds)


#: What ``pattern_spans`` returns.
SPANS = "array<struct<start: int, end: int, found: string, before: string>>"


def pattern_spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first, as structs of start, end (code
    points, exclusive), the matched string, and the text since the match before."""
    def placed(found: Column) -> Column:
        parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("before"),
                             found.alias("found"))
        steps = F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["found"]))
        return F.zip_with(running(steps, lambda a, b: a + b), parts, lambda end, p: F.struct(
            (end - F.length(p["found"])).alias("start"), end.alias("end"),
            p["found"].alias("found"), p["before"].alias("before")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(SPANS)))


def apart_from(spans: Column, known: Column) -> Column:
    """The ``spans`` that overlap none of ``known`` (non-empty structs with start and end).

    Both are put in order together; the furthest end so far and, from the back,
    the nearest start of a known span tell whether one reaches into a span.
    """
    far = 2**31 - 1

    def judged(places: Column) -> Column:
        ends = running(F.transform(places, lambda p: F.when(p["own"].isNull(), p["end"]).otherwise(0)), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(
            places, lambda p: F.when(p["own"].isNull(), p["start"]).otherwise(far))), F.least))
        free = F.filter(F.arrays_zip(places.alias("p"), ends.alias("ends"), starts.alias("starts")),
                        lambda x: x["p"]["own"].isNotNull() & (x["ends"] <= x["p"]["start"])
                        & (x["starts"] >= x["p"]["end"]))
        return F.transform(free, lambda x: F.get(spans, x["p"]["own"]))

    def places(of: Column, own: bool) -> Column:
        return F.transform(of, lambda s, n: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), (n if own else F.lit(None).cast("int")).alias("own")))

    return F.when((F.size(spans) == 0) | (F.size(known) == 0), spans).otherwise(
        let(F.array_sort(F.concat(places(spans, True), places(known, False))), judged))
