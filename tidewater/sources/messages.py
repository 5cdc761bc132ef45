"""Message-log records (Kafka source schema): reading, partition selection
and payload decoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import utf8_text

RECORD_KEY = ("topic", "partition", "offset")


def read_kafka_stream(spark: SparkSession, servers: str, assign: Mapping[str, Sequence[int]] | None = None,
                      subscribe: Sequence[str] | None = None, **options: str) -> DataFrame:
    """Stream records from Kafka, either assigned topic partitions or
    subscribed topics (exactly one of the two)."""
    import json
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    if assign is not None:
        reader = reader.option("assign", json.dumps({t: list(p) for t, p in assign.items()}))
    elif subscribe is not None:
        reader = reader.option("subscribe", ",".join(subscribe))
    else:
        raise ValueError("give assign or subscribe")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def select_partitions(records: DataFrame, assign: Mapping[str, Sequence[int]] | None = None,
                      subscribe: Sequence[str] | None = None) -> DataFrame:
    """Keep the records of assigned topic partitions or subscribed topics,
    as a Kafka reader given the same options would deliver."""
    if assign is not None:
        cond = F.lit(False)
        for topic, parts in assign.items():
            cond = cond | ((F.col("topic") == topic) & F.col("partition").isin(*parts))
        return records.where(cond)
    if subscribe is not None:
        return records.where(F.col("topic").isin(*subscribe))
    return records


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): re-read records are copies."""
    return records.dropDuplicates(list(RECORD_KEY))


def payload_text(records: DataFrame, name: str = "value_text") -> DataFrame:
    """Position of each record and its payload decoded as UTF-8 text."""
    return records.select(*RECORD_KEY, utf8_text("value").alias(name))
