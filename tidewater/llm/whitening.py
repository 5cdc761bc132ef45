"""Whitening of embeddings: decorrelated components of unit variance.

The components are the leading eigenvectors of the vectors' covariance, found
without ever forming it: tasks multiply their centred rows with a narrow block
of directions, and only the small products are added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import prepare, saved
from tidewater.llm.spectrum import leading_eigenvectors
from tidewater.tables import read_table

#: Rows per Arrow batch: a batch of vectors is a few megabytes.
VECTORS_PER_BATCH = "10000"

#: Components with less than this share of the first one's variance are rounding.
LEAST_VARIANCE = 1e-12


def rows_of(column: pa.Array) -> np.ndarray:
    """An Arrow array of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``part`` of every batch of vectors, summed over all of them (flat)."""
    column = vectors.columns[0]
    arrow = pa.list_(pa.int64() if kind == "bigint" else pa.float64())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(rows_of(batch.column(0))).ravel() for batch in batches if batch.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([sum(parts)], arrow)], ["part"])

    sums = (vectors.select(column).mapInArrow(task, f"part array<{kind}>")
            .select(F.posexplode("part")).groupBy("pos").agg(F.sum("col")).collect())
    return np.array([value for _, value in sorted(sums)])


@dataclass
class Whitening:
    """``rows`` vectors with sums ``sums`` per dimension; component j has the
    direction ``directions[:, j]`` and the variance ``variances[j]``, out of
    ``variance`` in all.  ``identity_error`` is the largest difference between
    the whitened vectors' covariance and the identity."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    variance: float
    identity_error: float

    @property
    def projection(self) -> np.ndarray:
        return self.directions / np.sqrt(self.variances)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has neither null nor non-finite entries, nor is
    null or empty, or of another length than most of these."""
    entry = F.col(column)
    whole = vectors.where((F.size(entry) > 0) & F.forall(entry, lambda c: F.coalesce(
        ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")), F.lit(False))))
    lengths = whole.groupBy(F.size(entry).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.where(F.size(entry) == (lengths.n if lengths else 0))


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """The whitening of all vectors (integers, all of one length); None without any.

    Every product with the covariance is a pass over the table: rows are centred
    in double precision, then multiplied.  Sums of the entries are exact.
    """
    vectors = vectors.select(column)
    counted = total(vectors, lambda x: np.append(len(x), x.sum(axis=0)), "bigint")
    if not len(counted):
        return None
    rows, sums = int(counted[0]), counted[1:]
    mean = sums / rows

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return total(vectors, part, "double").reshape(block.shape) / rows

    values, directions = leading_eigenvectors(product, len(sums), components)
    seen = values > LEAST_VARIANCE * max(values[0], 1e-300)
    values, directions = values[seen], directions[:, seen]
    projection = directions / np.sqrt(values)

    def check(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ projection
        return np.concatenate([[((x - mean) ** 2).sum()], white.sum(axis=0), (white.T @ white).ravel()])

    k = len(values)
    checked = total(vectors, check, "double") / rows
    centre, squares = checked[1:k + 1], checked[k + 1:].reshape(k, k)
    error = np.abs(squares - np.outer(centre, centre) - np.eye(k)).max(initial=0.0)
    return Whitening(rows, sums, directions, values, float(checked[0]), float(error))


def whiten(vectors: DataFrame, fit: Whitening, column: str) -> DataFrame:
    """``vectors`` with ``whitened`` (array of doubles, one per component) and
    ``deviation``, the exact sum of (rows * entry - sum)^2 over the dimensions;
    it is null where it exceeds a long.  Input columns of these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    mean, projection = fit.sums / fit.rows, fit.projection
    place = vectors.columns.index(column)

    def squares(x: np.ndarray) -> list[int | None]:
        largest = max(abs(int(x.max())), abs(int(x.min()))) * fit.rows + int(np.abs(fit.sums).max())
        if largest < 2**62:
            off = fit.rows * x - fit.sums
            if int(np.abs(off).max()) ** 2 * x.shape[1] < 2**63:
                return (off * off).sum(axis=1).tolist()
        exact = ((fit.rows * x.astype(object) - fit.sums.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 2**63 else None for v in exact]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = rows_of(batch.column(place))
                white = pa.array(list((x - mean) @ projection), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, white, pa.array(squares(x), pa.int64())],
                                                 [*batch.schema.names, "whitened", "deviation"])

    schema = vectors.select("*", F.lit(None).cast("array<double>").alias("whitened"),
                            F.lit(None).cast("long").alias("deviation")).schema
    return vectors.mapInArrow(task, schema)


def on_grid(entry: Column) -> Column:
    """An embedding entry as a positive whole number of 64ths."""
    return F.try_add(F.floor(entry.cast("double") * 64), F.lit(1_000_000))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Every embedding's leading whitened components, one row each, with the
    share of the variance that a component explains.

    Entries are rounded down to 64ths first.  Embeddings that are null or hold
    null or non-finite entries are left out.
    """
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", VECTORS_PER_BATCH)
    table = usable(read_table(spark, tables_dir, "embeddings"), "embedding")
    vectors = saved(table.select("vec_id", F.transform("embedding", on_grid).alias("x"))
                    .where(F.forall("x", lambda v: v.isNotNull())), "vectors-on-grid")
    fit = fit_whitening(vectors, "x", components)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(v / fit.variance)) for v in fit.variances])
    return (whiten(vectors, fit, "x").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(fit.identity_error).alias("identity_error")))
