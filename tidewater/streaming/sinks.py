"""Micro-batch sinks: store writes with quarantine, change logs of update-mode
aggregates, and queryable tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import pick_by_key
from tidewater.sources import stores
from tidewater.sources.stores import StoreSpec


def store_batches(spec: StoreSpec, transform: Callable[[DataFrame], DataFrame] | None = None
                  ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to a store."""
    def write(batch: DataFrame, batch_id: int) -> None:
        stores.write(transform(batch) if transform else batch, spec, batch_id)
    return write


def split_batches(accept: Column, good: StoreSpec, rejected: StoreSpec,
                  transform: Callable[[DataFrame], DataFrame] | None = None
                  ) -> Callable[[DataFrame, int], None]:
    """Write rows passing ``accept`` to ``good`` and the others to a
    quarantine store.  Each micro-batch is persisted once and read twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ok = batch.where(F.coalesce(accept, F.lit(False)))
            stores.write(transform(ok) if transform else ok, good, batch_id)
            stores.write(batch.where(~F.coalesce(accept, F.lit(False))), rejected, batch_id)
        finally:
            batch.unpersist()
    return write


def complete_results(spec: StoreSpec) -> Callable[[DataFrame, int], None]:
    """For complete mode: each micro-batch carries the whole result and is
    kept under its batch id; :func:`tidewater.sources.stores.read_latest_batch`
    reads the current result."""
    return store_batches(spec)


def change_log(spec: StoreSpec) -> Callable[[DataFrame, int], None]:
    """Record every emitted row of an update-mode query with its batch id."""
    return store_batches(spec)


def latest_of_change_log(spark: SparkSession, spec: StoreSpec, keys: Sequence[str],
                         schema: str | None = None) -> DataFrame:
    """The final value per key of an update-mode change log: the row of the
    last batch that emitted the key."""
    log = stores.read_batches(spark, spec, schema)
    return pick_by_key(log, keys, [F.col("batch")]).drop("batch")


def to_kafka(stream: DataFrame, servers: str, topic: str, checkpoint: str, **options: str):
    """Publish ``key``/``value`` rows of a stream to a Kafka topic."""
    w = (stream.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).option("checkpointLocation", checkpoint))
    for k, v in options.items():
        w = w.option(k, v)
    return w.start()


def to_table(stream: DataFrame, name: str, checkpoint: str, trigger: dict | None = None):
    """Publish an append-mode stream as a catalog table that SQL can query
    while the stream runs."""
    from tidewater.streaming.runner import writer
    return writer(stream, checkpoint, "append", trigger).toTable(name)
