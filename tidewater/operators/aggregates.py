"""Keyed and global aggregates; ranking of whole results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Sum ``value`` per key (nulls ignored, null when all are null)."""
    return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(name))


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def agg_by_key(df: DataFrame, keys: Sequence[str], value: str,
               fn: Callable[[Column], Column] = F.avg, name: str = "value") -> DataFrame:
    """Apply a caller-chosen aggregate of one column per key."""
    return df.groupBy(*keys).agg(fn(F.col(value)).alias(name))


def agg_global(df: DataFrame, *aggs: Column) -> DataFrame:
    """Aggregates over the whole input, with no key: always exactly one row."""
    return df.agg(*aggs)


def ratio_of_sums(df: DataFrame, keys: Sequence[str], num: str, den: str, name: str) -> DataFrame:
    """sum(num) / sum(den) per key, summed as 64-bit integers; null when the
    denominator sums to zero or is null."""
    return df.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col(num).cast("bigint")), F.sum(F.col(den).cast("bigint")))
        .cast("double").alias(name))


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows 1..n in ``order`` for results bounded by construction
    (a few thousand rows, such as one row per age or per window)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def rank_global(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order`` without moving them to one task.

    The rows are range-partitioned on the order (a total order, so ranges
    split evenly), the partition index is pinned by a reliable checkpoint,
    and each row's number is its partition's starting offset plus its
    position inside the partition.  Only the per-partition counts, one row
    per partition, are combined in a single place.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    # offsets holds one row per partition: its size is bounded by ``n``.
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + within)
            .drop("_part", "_offset"))
