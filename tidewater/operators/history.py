"""Histories: successive values of a key as versions with periods of validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(rows: DataFrame, key: str, at: str, values: Sequence[str]) -> DataFrame:
    """``key``, ``version`` (from 1), ``values``, ``valid_from`` and ``valid_to``.

    A version begins with each row that differs from the key's row before it in
    any of ``values`` (null equals null) and ends where the next one begins; the
    latest has no end.  No two rows of a key share their time ``at``.

    Rows that repeat the one before them are dropped within each day first, so
    that a key which is reported all the time meets in one task only with its
    changes.
    """
    state = F.struct(*values)

    def changes(df: DataFrame, *within: str) -> DataFrame:
        before = F.lag(state).over(Window.partitionBy(*within).orderBy(at))
        return df.withColumn("_new", before.isNull() | ~before.eqNullSafe(state)).where("_new").drop("_new")

    thinned = changes(rows.select(key, at, *values, F.to_date(at).alias("_day")), key, "_day").drop("_day")
    order = Window.partitionBy(key).orderBy(at)
    return changes(thinned, key).select(
        key, F.row_number().over(order).alias("version"), *values, F.col(at).alias("valid_from"),
        F.lead(at).over(order).alias("valid_to"))
