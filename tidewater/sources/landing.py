"""Landed files: replaying a stored table through a streaming job.

A backfill streams a stored table in arrival order.  The table is cut into
``batches`` consecutive ranges of its order column (equal-width cuts between
its minimum and maximum, so rows with equal order values always land
together), and each range is appended to the landing folder, as several
files, before the stream consumes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.layout import spread


def cut_points(df: DataFrame, order: str, batches: int) -> list:
    """``batches - 1`` equal-width boundaries between the smallest and largest
    value of ``order`` (one aggregate pass)."""
    if batches <= 1:
        return []
    key = F.unix_micros(order) if _is_timestamp(df, order) else F.col(order).cast("double")
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None or low == high:
        return []
    step = (high - low) / batches
    return [low + step * i for i in range(1, batches)]


def _is_timestamp(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName().startswith("timestamp")


def range_filters(df: DataFrame, order: str, batches: int) -> list:
    """Filters selecting consecutive ranges of ``order`` (nulls go first)."""
    cuts = cut_points(df, order, batches)
    key = F.unix_micros(order) if _is_timestamp(df, order) else F.col(order).cast("double")
    bounds = [None, *cuts, None]
    filters = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key > F.lit(lo))
        if hi is not None:
            cond = cond & (key <= F.lit(hi))
        if lo is None:
            cond = cond | key.isNull()
        filters.append(cond)
    return filters


def replay(df: DataFrame, landing: str, order: str, batches: int,
           consume: Callable[[int], None], fmt: str = "parquet") -> None:
    """Append ``df`` to ``landing`` range by range in ``order``, calling
    ``consume(i)`` after each range so a stream can drain it.  Each call is
    a separate run of the stream, restarted from its checkpoint."""
    for i, cond in enumerate(range_filters(df, order, batches)):
        spread(df.where(cond)).write.mode("append").format(fmt).save(landing)
        consume(i)


def replay_split(df: DataFrame, landing: str, batches: int, consume: Callable[[int], None],
                 fmt: str = "parquet") -> None:
    """Like :func:`replay` for tables without an arrival order: rows are cut
    into ``batches`` groups by a hash of the whole row (equal rows land
    together), appended one group at a time."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(batches))
    for i in range(batches):
        spread(df.where(bucket == i)).write.mode("append").format(fmt).save(landing)
        consume(i)
