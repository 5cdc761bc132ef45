"""User functions on columns, vectorised through Arrow."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pandas_transform(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a Series-to-Series function as a pandas UDF (Arrow batches, not
    one row at a time)."""
    return F.pandas_udf(fn, return_type)


def transform_column(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series],
                     return_type: str, name: str | None = None) -> DataFrame:
    """Apply a user function to one column.  Prefer a built-in expression when
    one exists (an identity on text is just ``cast("string")``)."""
    return df.withColumn(name or column, pandas_transform(fn, return_type)(F.col(column)))
