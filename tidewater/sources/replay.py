"""Replaying a stored table through a streaming query, in order and in place.

What is streamed is a log of ranges of the table's order column, one range to a
micro-batch; the rows of a range are read from the table itself when their turn
comes, with the range pushed down to the files.  Nothing is copied, and the
query's checkpoint tells which ranges are done: a restarted replay goes on with the
next one, a repeated micro-batch reads the same rows again, and rows that
were added behind the last range become new ranges.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.streaming import runner

#: Steps of the order column in which rows are counted to find even ranges.
STEPS = 10_000


def even_bounds(table: DataFrame, order: str, ranges: int) -> list:
    """Upper bounds of consecutive ranges with about equally many rows.

    Rows are counted in ``STEPS`` equal steps of the order column (a timestamp or
    a whole number), so at most that many counts reach the driver.  Rows of one
    step, and so equal ones, stay together.  The last bound is the largest value.
    """
    is_time = table.schema[order].dataType.typeName().startswith("timestamp")
    number = F.unix_micros(order) if is_time else F.col(order)
    low, high, last = table.agg(F.min(number), F.max(number), F.max(order)).first()
    if low is None:
        return []
    width = (high - low) // STEPS + 1
    step = F.floor((number - F.lit(low)) / F.lit(width))
    upper = F.max(order).alias("upper")
    counts = sorted(table.where(F.col(order).isNotNull()).groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("n"), upper)
                    .collect())
    share, seen, bounds = math.ceil(sum(r.n for r in counts) / ranges), 0, []
    for row in counts:
        seen += row.n
        if seen >= share * (len(bounds) + 1):
            bounds.append(row.upper)
    return bounds if bounds and bounds[-1] == last else [*bounds, last]


def add_ranges(table: DataFrame, order: str, log: str, ranges: int, after=None) -> None:
    """Append ranges covering the rows behind ``after`` (by default all rows, those
    without a value in the first range) to the log, one file each."""
    spark = table.sparkSession
    kind = table.schema[order].dataType.simpleString()
    rows = table if after is None else table.where(F.col(order) > F.lit(after))
    for upper in even_bounds(rows, order, ranges):
        spark.createDataFrame([(after, upper)], f"low {kind}, high {kind}").coalesce(1).write.mode("append").parquet(log)
        after = upper


def replay(table: DataFrame, order: str, folder: str, handle: Callable[[DataFrame, int], None], ranges: int = 2,
           trigger: dict | None = None) -> None:
    """Hand ``table`` to ``handle(rows, batch_id)`` in ``ranges`` micro-batches by
    ``order``.  ``folder`` keeps the log of ranges and the checkpoint: called again
    with it, only rows behind the last range are new (``handle`` must write
    repeatably per batch id, as the store helpers do).
    """
    spark = table.sparkSession
    log, value = f"{folder}/ranges", F.col(order)
    kind = table.schema[order].dataType.simpleString()
    schema = f"low {kind}, high {kind}"
    last = spark.read.schema(schema).parquet(log).agg(F.max("high")).first()[0] if _exists(spark, log) else None
    add_ranges(table, order, log, ranges, last)
    if not _exists(spark, log):
        return  # the table is empty

    def read_range(batch: DataFrame, batch_id: int) -> None:
        for low, high in batch.collect():  # one range
            after = (value > F.lit(low)) if low is not None else F.lit(True)
            upto = (value <= F.lit(high)) if low is not None else (value <= F.lit(high)) | value.isNull()
            handle(table.where(after & upto), batch_id)

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(log)
    runner.run(stream, f"{folder}/checkpoint", read_range, trigger=trigger, idle_batches=False)


def _exists(spark, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
