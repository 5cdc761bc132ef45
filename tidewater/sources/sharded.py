"""A user-defined streaming source reading a sharded line feed in parallel.

The feed folder holds one sub-folder per shard, each with Parquet files
``(seq, line)``.  Files may be added at any time and are never changed.  An offset
names the files read so far, so a file that comes late, or sorts before others,
shifts nothing; Spark records offsets in the query's checkpoint, and a restart
goes on with the files it has not read.  Each row group is one input partition,
read in batches on an executor, so a busy shard is read by many tasks and no
file is held in memory as a whole.  Copies of a line (equal ``seq``) are left to
the query, which sees all shards.

The driver only lists files and reads their footers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidewater.session import ship_to_workers

SOURCE_NAME = "sharded_feed"
SCHEMA = "seq BIGINT, value STRING"


def _visible(name: str) -> bool:
    return not name.startswith((".", "_"))


def _files(path: str) -> dict[str, list[str]]:
    """The files of every shard, named from the shard's folder on."""
    out = {}
    for shard in filter(_visible, sorted(os.listdir(path))):
        top = os.path.join(path, shard)
        if os.path.isdir(top):
            out[shard] = sorted(os.path.relpath(os.path.join(folder, name), top) for folder, _, names in os.walk(top)
                                for name in names if _visible(name) and name.endswith(".parquet"))
    return out


class RowGroup(InputPartition):
    """One row group of a file."""

    def __init__(self, file: str, group: int):
        self.file, self.group = file, group


class ShardedFeedReader(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return _files(self.path)

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        import pyarrow.parquet as pq
        out = []
        for shard, files in end.items():
            for name in sorted(set(files) - set(start.get(shard, []))):
                file = os.path.join(self.path, shard, name)
                out += [RowGroup(file, n) for n in range(pq.ParquetFile(file).metadata.num_row_groups)]
        return out

    def read(self, partition: RowGroup):
        """Yield the row group as Arrow record batches."""
        import pyarrow as pa
        import pyarrow.parquet as pq
        rows = pq.ParquetFile(partition.file).iter_batches(row_groups=[partition.group], columns=["seq", "line"])
        for batch in rows:
            yield pa.RecordBatch.from_arrays([batch.column("seq"), batch.column("line")], ["seq", "value"])

    def commit(self, end: dict) -> None:
        pass


class ShardedFeed(DataSource):
    """``spark.readStream.format("sharded_feed").load(path)``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> ShardedFeedReader:
        return ShardedFeedReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Register the source with the session.  The module is shipped to the
    Python workers by value, so executors need not have the package."""
    import sys
    ship_to_workers(sys.modules[__name__])
    spark.dataSource.register(ShardedFeed)


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    register(spark)
    return spark.readStream.format(SOURCE_NAME).option("path", path).load()
