"""Starting and draining streaming queries.

Every query gets its own checkpoint folder, set on the stream writer (never on
an inner batch writer, where it would not checkpoint the stream).
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def writer(stream: DataFrame, checkpoint: str, mode: str = "append",
           trigger: dict | None = None, name: str | None = None) -> DataStreamWriter:
    """A stream writer with checkpoint, output mode and trigger.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; the default
    drains the available input and stops (``availableNow``).
    """
    w = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    return w


def drain(query: StreamingQuery, trigger: dict | None = None) -> StreamingQuery:
    """Wait until a query has consumed its input and stopped.

    ``trigger`` is the one the query was started with: a query that would wait
    for more input is stopped once it has taken all there is.  Errors of the
    query are raised here.
    """
    if trigger and "processingTime" in trigger:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@contextmanager
def idle_micro_batches(spark, enabled: bool):
    """Set, for queries started inside the block, whether Spark runs
    micro-batches without new data to advance the watermark."""
    before = spark.conf.get(IDLE_BATCHES)
    spark.conf.set(IDLE_BATCHES, str(enabled).lower())
    try:
        yield
    finally:
        spark.conf.set(IDLE_BATCHES, before)


def for_each_batch(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None],
                   mode: str = "append", trigger: dict | None = None,
                   idle_batches: bool = True) -> StreamingQuery:
    """Hand each micro-batch to batch code as a table, with its batch id.

    ``foreachBatch`` is at-least-once: ``fn`` must write idempotently per
    batch id (the store helpers do).  ``idle_batches=False`` skips the
    micro-batches Spark runs without new data just to advance the watermark;
    use it only where the output does not wait for the watermark (stateless
    appends, deduplication), where they would only evict state early.
    """
    with idle_micro_batches(stream.sparkSession, idle_batches):
        return writer(stream, checkpoint, mode, trigger).foreachBatch(fn).start()


def run(stream: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None],
        mode: str = "append", trigger: dict | None = None, idle_batches: bool = True) -> StreamingQuery:
    """Start a ``foreachBatch`` query and drain it."""
    return drain(for_each_batch(stream, checkpoint, fn, mode, trigger, idle_batches), trigger)
