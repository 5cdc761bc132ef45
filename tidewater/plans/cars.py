"""The car catalogue: SQL over a named view, message encodings, and moving
records between streams and relational, wide-column, document and message
stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import to_json_object
from tidewater.operators.relational import sql_over_views
from tidewater.session import job_folder, prepare
from tidewater.sources import landing, stores
from tidewater.streaming import runner, sinks
from tidewater.tables import CARS, read_table

CAR_COLUMNS = ["Name", "Miles_per_Gallon", "Cylinders", "Displacement", "Horsepower",
               "Weight_in_lbs", "Acceleration", "Year", "Origin"]

#: Cars of at least 100 horsepower per origin, over the view ``cars``.
POWERFUL_BY_ORIGIN_SQL = """
SELECT Origin, count(*) AS cnt
FROM cars
WHERE Horsepower >= 100
GROUP BY Origin
"""


def cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "cars")


def cars_powerful_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars with at least 100 horsepower per origin, through SQL over a view."""
    return sql_over_views(spark, {"cars": cars(spark, tables_dir)}, POWERFUL_BY_ORIGIN_SQL)


def name_messages(df: DataFrame) -> DataFrame:
    """Messages keyed by the upper-cased name, with the name as value."""
    return df.select(F.upper("Name").alias("key"), F.col("Name").alias("value"))


def cars_name_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car records as messages keyed by upper-cased name."""
    return name_messages(cars(spark, tables_dir))


def json_messages(df: DataFrame) -> DataFrame:
    """Messages keyed by name with the whole record (non-null fields) as JSON."""
    return df.select(F.col("Name").alias("key"), to_json_object(CAR_COLUMNS).alias("value"))


def _stream_cars(spark: SparkSession, tables_dir: str, job: str, sink_for, batches: int = 2,
                 transform=None) -> str:
    """Land the catalogue in ``batches`` groups and stream each through a
    ``foreachBatch`` sink, restarting from the checkpoint between groups."""
    base = job_folder(spark, job)
    land, ckpt = f"{base}/landing", f"{base}/checkpoint"
    table = cars(spark, tables_dir)

    def consume(_: int) -> None:
        stream = spark.readStream.schema(CARS).parquet(land)
        if transform is not None:
            stream = transform(stream)
        runner.run(stream, ckpt, sink_for, idle_batches=False)

    landing.replay_split(table, land, batches, consume)
    return base


def cars_to_message_topic(spark: SparkSession, tables_dir: str, topic: stores.StoreSpec | None = None
                          ) -> DataFrame:
    """Publish every car record to a message topic, keyed by name with the
    record as JSON; each micro-batch is published once per batch id."""
    prepare(spark)
    topic = topic or stores.file_stand_in(job_folder(spark, "cars_to_message_topic") + "/topic")
    _stream_cars(spark, tables_dir, "cars_to_message_topic", sinks.store_batches(topic),
                 transform=json_messages)
    return stores.read(spark, topic, "key STRING, value STRING")


def cars_stream_to_relational(spark: SparkSession, tables_dir: str, table: stores.StoreSpec | None = None
                              ) -> DataFrame:
    """Append each micro-batch of landed car records to a relational table,
    exactly once per batch id; returns the rows this job added."""
    prepare(spark)
    table = table or stores.file_stand_in(job_folder(spark, "cars_stream_to_relational") + "/cars")
    _stream_cars(spark, tables_dir, "cars_stream_to_relational", sinks.store_batches(table))
    return stores.read(spark, table, CARS)


def cars_stream_to_documents(spark: SparkSession, tables_dir: str, collection: stores.StoreSpec | None = None
                             ) -> DataFrame:
    """Append each micro-batch of car records to a document collection (null
    fields left out of the documents) and read the documents back."""
    prepare(spark)
    collection = collection or stores.file_stand_in(
        job_folder(spark, "cars_stream_to_documents") + "/collection", fmt="json")
    _stream_cars(spark, tables_dir, "cars_stream_to_documents", sinks.store_batches(collection))
    return stores.read(spark, collection, CARS).select(*CAR_COLUMNS)


def cars_stream_to_wide_column(spark: SparkSession, tables_dir: str, table: stores.StoreSpec | None = None
                               ) -> DataFrame:
    """Upsert name and horsepower (32-bit) of streamed car records into a
    wide-column table keyed by name, then read the table back."""
    prepare(spark)
    table = table or stores.file_stand_in(job_folder(spark, "cars_stream_to_wide_column") + "/cars",
                                          key=["Name"])

    def narrow(stream: DataFrame) -> DataFrame:
        return stream.select("Name", F.col("Horsepower").try_cast("int").alias("Horsepower"))

    def one_per_name(batch: DataFrame) -> DataFrame:
        return batch.dropDuplicates(["Name"])

    _stream_cars(spark, tables_dir, "cars_stream_to_wide_column", sinks.store_batches(table, one_per_name),
                 transform=narrow)
    return stores.read(spark, table, "Name STRING, Horsepower INT")


def cars_relational_round_trip(spark: SparkSession, tables_dir: str, table: stores.StoreSpec | None = None,
                               n: int = 10) -> DataFrame:
    """Append the catalogue to a relational table, read it back and return
    ``n`` of its rows."""
    table = table or stores.file_stand_in(job_folder(spark, "cars_relational_round_trip") + "/cars")
    stores.write(cars(spark, tables_dir), table)
    return stores.read(spark, table, CARS).select(*CAR_COLUMNS).limit(n)


def cars_store_sample(spark: SparkSession, tables_dir: str, store: stores.StoreSpec | None = None,
                      n: int = 5) -> DataFrame:
    """Name and horsepower of ``n`` rows of the stored car table.  ``store``
    carries the connector, keyspace and cluster options; without one, the
    catalogue table stands for the store."""
    table = stores.read(spark, store, CARS) if store is not None else cars(spark, tables_dir)
    return table.select("Name", "Horsepower").limit(n)


# -- reference SQL (DuckDB) ---------------------------------------------------

NAME_MESSAGES_SQL = "SELECT upper(Name) AS key, Name AS value FROM cars"
