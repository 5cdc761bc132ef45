"""SQL over named views and ordering helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_views(spark: SparkSession, views: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register each table under its name and run ``sql`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def sort_desc_nulls_last(df: DataFrame, column: str) -> DataFrame:
    """Order from high to low with nulls last (a range-partitioned sort)."""
    return df.orderBy(F.desc_nulls_last(column))


def sorted_windows(aggregate: DataFrame, descending: bool = True, start: str = "window_start") -> DataFrame:
    """Order a windowed aggregate by window; on streams only in complete mode."""
    return aggregate.orderBy(F.desc(start) if descending else F.asc(start))
