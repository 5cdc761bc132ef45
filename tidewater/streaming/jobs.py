"""Streaming forms of the event-time jobs: deduplication, watermarked window
sums and stream-stream joins.  All of them also accept bounded tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_forever(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row seen for each key, for ever (state grows with the
    number of distinct keys)."""
    return stream.dropDuplicates(list(keys))


def dedup_within_watermark(stream: DataFrame, keys: Sequence[str], ts: str, delay: str) -> DataFrame:
    """Drop repeats of a key only while its first copy is within the
    watermark; state is evicted as the watermark passes, and a key may
    reappear afterwards."""
    return stream.withWatermark(ts, delay).dropDuplicatesWithinWatermark(list(keys))


def watermarked_window_sum(stream: DataFrame, ts: str, delay: str, size: str, value: str,
                           name: str = "total", slide: str | None = None,
                           keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``value`` per event-time window (and optional keys) behind a
    watermark.  In append mode each window is emitted once, when the
    watermark passes its end; in update mode changed windows are re-emitted."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = (stream.withWatermark(ts, delay).groupBy(w.alias("_w"), *keys)
           .agg(F.sum(value).alias(name)))
    return out.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *keys, name)


def stream_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Equi-join two streams on one key column, keeping a single key column.
    Rows with a null key never match.  Without watermarks on both sides the
    join keeps all rows as state."""
    return left.where(F.col(on).isNotNull()).join(right.where(F.col(on).isNotNull()), on, how)


def drop_replays(stream: DataFrame, keys: Sequence[str], ts: str, delay: str) -> DataFrame:
    """Keep one copy of rows that are equal in ``keys`` and, as copies are, in ``ts``.

    A copy that comes after the watermark is late and goes as such, so only keys
    within ``delay`` of the newest row are kept as state.
    """
    return stream.withWatermark(ts, delay).dropDuplicates([*keys, ts])


def join_within(left: DataFrame, right: DataFrame, on: str, left_ts: str, right_ts: str, bound: str) -> DataFrame:
    """Equi-join two streams on ``on`` where their times differ by ``bound`` at most.

    Both streams need a watermark on their time column.  Rows leave the state once
    the watermark, which follows the stream that is further behind, has passed
    the last time that could still match them.
    """
    span = F.expr(f"interval {bound}")
    other = right.withColumnRenamed(on, "_on")
    return left.join(other, (F.col(on) == F.col("_on")) & (F.col(left_ts) >= F.col(right_ts) - span)
                     & (F.col(left_ts) <= F.col(right_ts) + span)).drop("_on")
