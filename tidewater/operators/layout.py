"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (regex parsing, text splitting) at least one
    task per core.

    Large inputs arrive in many file splits and are left alone; an input read
    as fewer splits than the cluster has cores (one small file, one row
    group) is dealt round-robin over the cores first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
