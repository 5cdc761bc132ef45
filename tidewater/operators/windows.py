"""Event-time and arrival-time windows: tumbling and sliding aggregates,
per-window winners and per-window top-k.

Windows are half-open ``[start, end)`` and aligned to the Unix epoch; empty
windows give no row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600,
          "hours": 3600, "day": 86400, "days": 86400, "millisecond": 0.001,
          "milliseconds": 0.001}


def duration_seconds(text: str) -> float:
    """Seconds in a duration written like ``10 seconds`` or ``1 day``."""
    amount, unit = text.split()
    return float(amount) * _UNITS[unit.lower()]


def floor_div(micros: Column, step: int) -> Column:
    """Exact floor of ``micros / step``.  A plain double quotient can round a
    value just below a boundary up into the next step; here the remainder is
    taken off first, so the quotient is an exact whole number (timestamps
    stay below 2^53 microseconds)."""
    return ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("long")


def window_rows(df: DataFrame, ts: str, size: str, slide: str | None = None,
                start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Assign each row to every window containing ``ts``: one output row per
    (window, row), with the bounds as two columns."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.select(w.alias("_w"), "*")
            .select(F.col("_w.start").alias(start), F.col("_w.end").alias(end), "*")
            .drop("_w"))


def window_aggregate(df: DataFrame, ts: str, size: str, slide: str | None,
                     keys: Sequence[str], aggs: Sequence[Column],
                     start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Aggregate per window and key with ``F.window`` (streams and batches)."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.groupBy(w.alias("_w"), *keys).agg(*aggs)
    return out.select(F.col("_w.start").alias(start), F.col("_w.end").alias(end),
                      *[c for c in out.columns if c != "_w"])


def sliding_sums(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str],
                 values: dict, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Sums of several columns per sliding window and key, pre-aggregated per
    slide.  ``values`` maps output names to columns (use ``F.lit(1)`` for a
    row count).

    Each row is summed once into its slide-sized bucket; only the bucket
    totals are copied into the ``size / slide`` windows that contain them.
    This keeps the fan-out proportional to buckets rather than rows (24
    copies per bucket for a day sliding by an hour).  Sums stay null when all
    summed values are null.
    """
    size_s, slide_s = duration_seconds(size), duration_seconds(slide)
    ratio = size_s / slide_s
    if ratio != int(ratio):
        # Windows that are not a whole number of slides: Spark's own expansion.
        return window_aggregate(df, ts, size, slide, keys,
                                [F.sum(c).cast("bigint").alias(n) for n, c in values.items()], start, end)
    slide_us = int(slide_s * 1_000_000)
    buckets = (df.where(F.col(ts).isNotNull())
               .groupBy(floor_div(F.unix_micros(ts), slide_us).alias("_b"), *keys)
               .agg(*[F.sum(c).cast("bigint").alias(n) for n, c in values.items()]))
    starts = F.sequence(F.col("_b") - F.lit(int(ratio) - 1), F.col("_b"))
    spread = buckets.select(F.explode(starts).alias("_start_b"), *keys, *values)
    size_us = int(size_s * 1_000_000)
    return (spread.groupBy("_start_b", *keys).agg(*[F.sum(n).cast("bigint").alias(n) for n in values])
            .select(F.timestamp_micros(F.col("_start_b") * slide_us).alias(start),
                    F.timestamp_micros(F.col("_start_b") * slide_us + size_us).alias(end),
                    *keys, *values))


def sliding_sum(df: DataFrame, ts: str, size: str, slide: str, keys: Sequence[str],
                value: str, name: str, start: str = "window_start",
                end: str = "window_end") -> DataFrame:
    """Sum of one column per sliding window and key (see :func:`sliding_sums`)."""
    return sliding_sums(df, ts, size, slide, keys, {name: F.col(value)}, start, end)


def winner_per_window(totals: DataFrame, window_cols: Sequence[str], item: str,
                      qty: str) -> DataFrame:
    """Per window, the item with the largest non-null ``qty``; ties go to the
    smallest item.  A hash aggregate, so no window partition is sorted."""
    best = F.min(F.struct((-F.col(qty)).alias("_neg"), F.col(item).alias("_item")))
    return (totals.where(F.col(qty).isNotNull())
            .groupBy(*window_cols).agg(best.alias("_best"))
            .select(*window_cols, F.col("_best._item").alias(item),
                    (-F.col("_best._neg")).alias(qty)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group.  Spark plans this with a group
    limit before the shuffle, so only k candidates per task move."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def busiest_span(df: DataFrame, key: str, ts: str, seconds: int, block: int = 3600) -> DataFrame:
    """Per key, the most rows within any ``seconds`` (``peak``) and the first row's
    time at which such a span starts (``start``).  Times are whole seconds.

    Rows are counted per second first.  The seconds are cut into blocks, each with
    the span's length of the next one, so that a busy key is spread over tasks.
    """
    block = max(block, seconds)
    second = F.unix_seconds(ts)
    counts = df.groupBy(key, second.alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    own = F.floor(F.col("_s") / block)
    earlier = F.floor((F.col("_s") - (seconds - 1)) / block)
    dealt = counts.withColumn("_own", own).withColumn("_block", F.explode(F.array_distinct(F.array(own, earlier))))
    ahead = Window.partitionBy(key, "_block").orderBy("_s").rangeBetween(0, seconds - 1)
    spans = dealt.withColumn("_sum", F.sum("_n").over(ahead)).where(F.col("_own") == F.col("_block"))
    best = F.max(F.struct(F.col("_sum").alias("n"), (-F.col("_s")).alias("s"))).alias("_best")
    return spans.groupBy(key).agg(best).select(
        key, F.col("_best.n").alias("peak"), F.timestamp_seconds(-F.col("_best.s")).alias("start"))
