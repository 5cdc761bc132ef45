"""External stores: relational (JDBC), wide-column, document, search and
message-topic sinks and readers behind one small spec.

``StoreSpec.format`` is the Spark data source name of the connector; hosts,
credentials and table names come from the caller through ``options``.  A
spec whose format is a file format (``parquet``/``json``) is a file-backed
stand-in used where no connector is installed.  It never deletes or rewrites
anything: every write lands in a new ``batch=<id>/attempt=<time-ordered id>``
folder, and reads take one attempt per batch and resolve keyed upserts (last
write per key wins).  A retried micro-batch therefore counts once, and
re-running a batch job on the same input leaves the content unchanged.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import pick_by_key

CASSANDRA = "org.apache.spark.sql.cassandra"
ELASTICSEARCH = "org.elasticsearch.spark.sql"
MONGODB = "mongodb"
KAFKA = "kafka"
JDBC = "jdbc"
FILE_FORMATS = ("parquet", "json", "orc")


@dataclass
class StoreSpec:
    """Where and how a table is stored.

    ``key`` names the primary-key columns of stores that upsert (wide-column
    tables, search indexes with a document id); ``None`` means append only.
    ``path`` and ``partition`` (columns that the files are laid out by) are
    used by file-backed stand-ins.
    """

    format: str
    options: dict = field(default_factory=dict)
    key: Sequence[str] | None = None
    path: str | None = None
    partition: Sequence[str] = ()

    @property
    def is_file(self) -> bool:
        return self.format in FILE_FORMATS


def cassandra(keyspace: str, table: str, cluster: str | None = None, key=None, **options) -> StoreSpec:
    opts = {"keyspace": keyspace, "table": table, **options}
    if cluster:
        opts["cluster"] = cluster
    return StoreSpec(CASSANDRA, opts, key)


def elasticsearch(index: str, id_col: str | None = None, **options) -> StoreSpec:
    opts = {"path": index, **options}
    if id_col:
        opts["es.mapping.id"] = id_col
    return StoreSpec(ELASTICSEARCH, opts, [id_col] if id_col else None)


def mongodb(uri: str, database: str, collection: str, **options) -> StoreSpec:
    return StoreSpec(MONGODB, {"connection.uri": uri, "database": database,
                               "collection": collection, **options})


def jdbc(url: str, table: str, **options) -> StoreSpec:
    return StoreSpec(JDBC, {"url": url, "dbtable": table, **options})


def file_stand_in(path: str, key: Sequence[str] | None = None, fmt: str = "parquet",
                  partition: Sequence[str] = ()) -> StoreSpec:
    return StoreSpec(fmt, {}, key, path, partition)


def _attempt() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write(df: DataFrame, spec: StoreSpec, batch_id: int | None = None) -> None:
    """Append (or, for keyed stores, upsert) ``df`` into the store.

    File stand-ins write a new attempt folder under the batch id (0 for a
    batch job), never touching earlier files.
    """
    if spec.is_file:
        tag = 0 if batch_id is None else batch_id
        df.write.mode("errorifexists").format(spec.format).partitionBy(*spec.partition).save(f"{spec.path}/batch={tag}/attempt={_attempt()}")
        return
    writer = df.write.format(spec.format).mode("append")
    for k, v in spec.options.items():
        writer = writer.option(k, v)
    writer.save()


def _load_files(spark: SparkSession, spec: StoreSpec, schema: str | None) -> DataFrame:
    reader = spark.read.format(spec.format).option("basePath", spec.path)
    if schema:
        reader = reader.schema(schema + ", batch BIGINT, attempt STRING")
    return reader.load(spec.path)


def _one_attempt_per_batch(df: DataFrame) -> DataFrame:
    """Rows of the latest attempt of every batch (attempts of one batch hold
    the same rows).  The table of chosen attempts has one row per batch and is
    sent to all tasks: dealt by batch, a large batch would meet in one of them."""
    chosen = df.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return df.join(F.broadcast(chosen), ["batch", "attempt"], "left_semi")


def read(spark: SparkSession, spec: StoreSpec, schema: str | None = None,
         order: Sequence[Column] = ()) -> DataFrame:
    """Read the store back.  Keyed file stand-ins resolve upserts: per key,
    the row of the largest ``order`` (its own version) wins, then that of the
    latest batch."""
    if spec.is_file:
        df = _load_files(spark, spec, schema)
        if spec.key:
            df = pick_by_key(df, spec.key, [*order, F.col("batch"), F.col("attempt")])
        else:
            df = _one_attempt_per_batch(df)
        return df.drop("batch", "attempt")
    reader = spark.read.format(spec.format)
    if schema:
        reader = reader.schema(schema)
    for k, v in spec.options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_latest_batch(spark: SparkSession, spec: StoreSpec, schema: str | None = None) -> DataFrame:
    """The rows of the last batch written to a file stand-in (the current
    result of a complete-mode stream)."""
    df = _one_attempt_per_batch(_load_files(spark, spec, schema))
    last = df.agg(F.max("batch")).scalar()
    return df.where(F.col("batch") == last).drop("batch", "attempt")


def read_batches(spark: SparkSession, spec: StoreSpec, schema: str | None = None) -> DataFrame:
    """All batches of a file stand-in, one attempt each, with the ``batch`` id."""
    return _one_attempt_per_batch(_load_files(spark, spec, schema)).drop("attempt")
