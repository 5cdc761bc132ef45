"""Event-time windows whose watermark moves with every arrival.

Spark's own watermark moves once per micro-batch, so which rows are late would
depend on how the input is cut into micro-batches.  Here the rows of a
micro-batch are judged by what arrived before each of them, and the open
windows and the newest event time are handed from one micro-batch to the next.
Rows that arrive at the same instant must come in the same micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.arrival import on_time, with_arrival_watermark
from tidewater.sources import stores


@dataclass
class WindowSums:
    """Sums per event-time window and ``keys``, kept in the store ``state`` after
    every micro-batch.  ``total`` is the type of the sums."""

    state: stores.StoreSpec
    width: str
    delay_us: int
    total: str
    keys: tuple[str, ...] = ()

    def advance(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Take the ``time``, ``received_at``, keys and ``value`` of a micro-batch; rows
        without a value move the watermark only.

        Returns ``window_start``, ``window_end``, keys and ``total`` of the windows
        open until now: ``changed`` are those that gained rows, ``closed``
        those that no later row can reach.  A repeated micro-batch starts from
        the state before it again, and gives the same windows.
        """
        spark = rows.sparkSession
        rows = rows.select("time", "received_at", *self.keys, "value")
        before = None
        if batch_id > 0:
            before = stores.read_batches(spark, self.state).where(F.col("batch") == batch_id - 1).drop("batch")
            # the newest event time of earlier micro-batches arrived before all of this one
            rows = rows.unionByName(before.where("window_start is null").select(
                "time", F.timestamp_seconds(F.lit(0)).alias("received_at"), *self.keys,
                F.lit(None).cast(rows.schema["value"].dataType).alias("value")))
        kept = on_time(with_arrival_watermark(rows, "time", "received_at", self.delay_us), "time")
        sums = kept.where("value is not null").groupBy(F.window("time", self.width).alias("w"), *self.keys).agg(
            F.sum("value").cast(self.total).alias("total")).select(
                F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *self.keys, "total",
                F.lit(True).alias("changed"))
        if before is not None:
            sums = sums.unionByName(before.where("not closed").select(
                "window_start", "window_end", *self.keys, "total", F.lit(False).alias("changed")))
        newest = rows.agg(F.max("time").alias("time"))
        limit = F.timestamp_micros(F.unix_micros(newest.scalar()) - F.lit(self.delay_us))
        windows = sums.groupBy("window_start", "window_end", *self.keys).agg(
            F.sum("total").cast(self.total).alias("total"), F.max("changed").alias("changed")).withColumn(
                "closed", F.coalesce(F.col("window_end") <= limit, F.lit(False)))
        stores.write(windows.unionByName(newest, allowMissingColumns=True), self.state, batch_id)
        return stores.read_batches(spark, self.state).where(
            (F.col("batch") == batch_id) & F.col("window_start").isNotNull()).drop("batch", "time")
