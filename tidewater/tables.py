"""Declared schemas of the event tables and their loader.

Tables are read with a declared schema rather than an inferred one, so a
changed upstream file fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Message-log records as a Kafka reader delivers them.
LOG_MESSAGES = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
#: Online purchase events in arrival order.
PURCHASES = "id STRING, time TIMESTAMP, item STRING, quantity INT, received_at TIMESTAMP"
#: Author snapshot nested in a post.
STATUS_USER = "STRUCT<id: BIGINT, name: STRING, screen_name: STRING, followers: INT>"
#: Social posts as the posting service delivers them.
STATUSES = (
    "id BIGINT, text STRING, created_at TIMESTAMP, lang STRING, is_retweet BOOLEAN, "
    f"is_favorited BOOLEAN, favorite_count INT, user {STATUS_USER}, received_at TIMESTAMP"
)
#: Account profiles.
PEOPLE = "id BIGINT, name STRING, screen_name STRING, age INT, friends INT, followers INT"
#: Follow edges.
FOLLOWS = "follower_id BIGINT, followee_id BIGINT, fetched_at TIMESTAMP"
#: The car record type.
CARS = (
    "Name STRING, Miles_per_Gallon DOUBLE, Cylinders BIGINT, Displacement DOUBLE, "
    "Horsepower BIGINT, Weight_in_lbs BIGINT, Acceleration DOUBLE, Year STRING, Origin STRING"
)
#: Raw lines received on the line feeds.
FEED_LINES = "seq BIGINT, channel STRING, line STRING, received_at TIMESTAMP"

SCHEMAS = {
    "log_messages": LOG_MESSAGES,
    "purchases": PURCHASES,
    "statuses": STATUSES,
    "people": PEOPLE,
    "follows": FOLLOWS,
    "cars": CARS,
    "feed_lines": FEED_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
