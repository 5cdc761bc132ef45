"""Deduplication and latest-version selection.

All of these are hash aggregations (``max_by``/``min_by``), which combine
map-side before the shuffle, so a key holding a large share of the rows is
reduced to one partial row per task instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key when rows equal on ``keys`` are known copies."""
    return df.dropDuplicates(list(keys))


def pick_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                largest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order``.

    ``order`` is compared as a struct, field by field, nulls lowest.  Ties on
    the whole order keep one of the tied rows.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if largest else F.min_by
    picked = df.groupBy(*keys).agg(pick(F.struct(*rest), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def latest_with_versions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         versions: str = "versions") -> DataFrame:
    """Latest row per key plus the number of distinct rows the key had."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    distinct_rows = df.distinct()
    picked = distinct_rows.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_row"),
        F.count(F.lit(1)).alias(versions))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest], versions)
