"""Gap-based sessions per key (gaps and islands) that stay parallel when one
key is hot.

Rows of a key that lie in one time slot no wider than the gap belong to one
session, so a plain aggregate, which combines map-side, first reduces every
slot to a row.  What is left of a key is bounded by the time span over the gap,
however many rows the key has, and a window finds the session starts in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(rows: DataFrame, key: str, ts: str, gap_us: int, sums: dict[str, Column]) -> DataFrame:
    """One row per session of each ``key``: ``session`` (its number within the
    key, from 1), ``session_start``, ``session_end`` and the ``sums``.

    A session ends where the next row comes more than ``gap_us`` later.  Rows
    whose key is null form a key of their own; ``ts`` must not be null.
    """
    time = F.unix_micros(ts)
    slots = rows.groupBy(key, (time - F.pmod(time, F.lit(gap_us + 1))).alias("_slot")).agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), *[F.sum(c).alias(name) for name, c in sums.items()])
    in_order = Window.partitionBy(key).orderBy("_slot")
    pause = F.unix_micros("_start") - F.unix_micros(F.lag("_end").over(in_order))
    numbered = slots.withColumn("_new", F.when(pause <= gap_us, 0).otherwise(1)).withColumn(
        "session", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        *[F.sum(name).alias(name) for name in sums])
