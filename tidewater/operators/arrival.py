"""Arrival-order watermark semantics, computed exactly over stored data.

A streaming job with a watermark judges each arriving group of rows against
the largest event time seen in *earlier* arrivals, minus a delay.  Replaying a
stored table through micro-batches reproduces that only approximately (the
watermark advances per micro-batch), so these operators compute the rule
directly with a distributed prefix maximum over arrival time:

* rows are reduced to one per arrival instant, carrying its largest event;
* instants are cut into arrival buckets (one minute wide by default); inside a
  bucket, a running window gives the largest event time of earlier instants;
* across buckets, a carry table holds, per bucket, the largest event time of
  all earlier buckets.  It has one row per bucket, so its size grows with the
  covered time span, not with the data; adaptive execution broadcasts it
  when its measured size allows;
* the resulting watermark per instant is joined back to the rows.

The streaming counterparts (``withWatermark`` jobs) live in
``tidewater.streaming.jobs``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir, ship_to_workers

DEFAULT_BUCKET_US = 60 * 1_000_000


def with_arrival_watermark(df: DataFrame, event: str, arrival: str, delay_us: int,
                           name: str = "watermark",
                           bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``name``: the largest ``event`` among rows whose ``arrival`` is
    strictly earlier, minus ``delay_us``; null when nothing arrived earlier.

    The rows are first reduced to one per arrival instant (a hash aggregate
    that combines map-side, so an instant or a burst holding a large share of
    the rows costs one partial row per task).  The prefix maximum runs over
    the instants only, and the watermark is joined back on the arrival
    instant (adaptive execution splits a skewed instant on the row side).
    """
    instants = (df.groupBy(arrival).agg(F.max(event).alias("_gmax"))
                .where(F.col(arrival).isNotNull())
                .withColumn("_arr_us", F.unix_micros(arrival))
                .withColumn("_bucket", F.floor(F.col("_arr_us") / bucket_us)))
    per_bucket = instants.groupBy("_bucket").agg(F.max("_gmax").alias("_bmax"))
    carry = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    earlier = Window.partitionBy("_bucket").orderBy("_arr_us").rowsBetween(Window.unboundedPreceding, -1)
    inside = instants.withColumn("_inside", F.max("_gmax").over(earlier))
    # carry has one row per arrival bucket (time span / bucket width): small
    # for weeks of data, large for years, so adaptive execution picks the join
    # from its measured size instead of a forced broadcast.
    marks = (inside.join(carry, "_bucket", "left")
             .select(arrival, F.timestamp_micros(
                 F.unix_micros(F.greatest(F.col("_inside"), F.col("_carry"))) - F.lit(delay_us)).alias(name)))
    return df.join(marks, arrival, "left")


def on_time(df: DataFrame, event: str, watermark: str = "watermark") -> DataFrame:
    """Rows a watermark keeps: event time after the watermark (or no watermark yet)."""
    return df.where(F.col(watermark).isNull() | (F.col(event) > F.col(watermark)))


def late(df: DataFrame, event: str, watermark: str = "watermark") -> DataFrame:
    """Rows a watermark discards: event time at or before the watermark."""
    return df.where(F.col(event) <= F.col(watermark))


def closed_before(df: DataFrame, end: str, all_rows: DataFrame, event: str, delay_us: int) -> DataFrame:
    """Windows an append-mode stream has emitted once the input is drained:
    those ending at or before (largest event time overall) - delay.  The
    largest event time is a scalar subquery, evaluated once."""
    horizon = all_rows.agg(F.max(event)).scalar()
    limit = F.timestamp_micros(F.unix_micros(horizon) - F.lit(delay_us))
    return df.where(F.col(end) <= limit)


def _plain(k):
    """A key as a plain Python value (NumPy scalars unwrapped)."""
    return k.item() if hasattr(k, "item") else k


def _scan(pdf: pd.DataFrame, key: str, delay_us: int, carry: tuple | None) -> tuple[list, tuple]:
    """Apply the bounded-deduplication rule to rows sorted by (key, arrival),
    one row per (key, arrival).  ``carry`` is ``(repr(key), kept_max)`` for
    the rows of that key before this chunk.  Returns the keep flags and the
    carry after the chunk.

    The state of a key is the event time of its last kept row: a row kept at
    watermark W has event time above W, which is above every earlier kept
    event time plus the delay, so the maximum is always the last kept row.
    """
    current, kept_max = carry if carry is not None else (object(), None)
    keep = []
    for k, ev, mark in zip(pdf[key].tolist(), pdf["_event_us"].tolist(), pdf["_mark_us"].tolist()):
        rk = repr(_plain(k))
        if rk != current:
            current, kept_max = rk, None
        is_repeat = (kept_max is not None and mark is not None and not pd.isna(mark)
                     and kept_max + delay_us >= mark)
        keep.append(not is_repeat)
        if not is_repeat:
            kept_max = int(ev) if kept_max is None else max(kept_max, int(ev))
    return keep, (current, kept_max)


def dedup_within_watermark(df: DataFrame, key: str, event: str, arrival: str, seq: str,
                           delay_us: int) -> DataFrame:
    """Drop repeats of ``key`` only while an earlier kept copy is within the
    watermark, as a streaming ``dropDuplicatesWithinWatermark`` would.

    A row at or before the watermark is late and dropped.  Otherwise it is a
    repeat when a kept row of the same key from an earlier arrival has
    event + delay at or after the current watermark, or a row of the same key
    with smaller ``seq`` arrived with it.  Each key's rows are scanned in
    arrival order carrying one number (the last kept event time);
    :func:`_ranged_dedup` splits hot keys across tasks.
    """
    marked = on_time(with_arrival_watermark(df, event, arrival, delay_us), event)
    rest = [c for c in marked.columns if c not in (key, arrival)]
    firsts = (marked.groupBy(key, arrival)
              .agg(F.min_by(F.struct(*rest), F.col(seq)).alias("_row"))
              .select(key, arrival, *[F.col("_row")[c].alias(c) for c in rest])
              .withColumn("_event_us", F.unix_micros(event))
              .withColumn("_mark_us", F.unix_micros("watermark")))
    return _ranged_dedup(firsts, key, arrival, delay_us)


def _ranged_dedup(firsts: DataFrame, key: str, arrival: str, delay_us: int,
                  partitions: int | None = None) -> DataFrame:
    """Bounded deduplication over range partitions of ``(key, arrival)``.

    A hot key's rows are spread over consecutive partitions, pinned by a
    reliable checkpoint.  Each pass scans all partitions in parallel, each
    assuming a carry for its first key, and returns one summary row per
    partition (its first and last key and the carry after it).  The carries
    are chained in partition order on the driver and the pass repeats until
    no assumed carry changes.  Pass ``k`` makes partition ``k`` exact, so the
    loop ends after at most one pass per partition; as a carry matters only
    until a partition's first kept row, it usually ends after two or three.
    """
    spark = firsts.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (firsts.repartitionByRange(n, key, arrival).sortWithinPartitions(key, arrival)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    summary_schema = "_part INT, first_key STRING, last_key STRING, kept_max BIGINT"

    def summarise(carries: dict):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            carry, first, part = None, None, None
            for pdf in batches:
                if pdf.empty:
                    continue
                if part is None:
                    part = int(pdf["_part"].iloc[0])
                    first = repr(_plain(pdf[key].iloc[0]))
                    carry = carries.get(part)
                _, carry = _scan(pdf, key, delay_us, carry)
            if part is not None:
                yield pd.DataFrame({"_part": [part], "first_key": [first], "last_key": [carry[0]],
                                    "kept_max": [carry[1]]})
        return run

    carries: dict = {}
    for _ in range(n + 1):
        # One row per non-empty partition: bounded by the partition count.
        rows = sorted(ranged.mapInPandas(summarise(carries), summary_schema).collect(),
                      key=lambda r: r["_part"])
        chained, previous = {}, None
        for r in rows:
            if previous is not None and previous[0] == r["first_key"]:
                chained[r["_part"]] = previous
            previous = (r["last_key"], r["kept_max"])
        if chained == carries:
            break
        carries = chained

    def keep_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry, started = None, False
        for pdf in batches:
            if pdf.empty:
                continue
            if not started:
                carry, started = carries.get(int(pdf["_part"].iloc[0])), True
            keep, carry = _scan(pdf, key, delay_us, carry)
            yield pdf[keep].drop(columns="_part")

    out_schema = ranged.drop("_part").schema
    return ranged.mapInPandas(keep_rows, out_schema).drop("_event_us", "_mark_us")


ship_to_workers(sys.modules[__name__])
