"""File and generated sources, batch and streaming, always with a declared
schema (inference only when no schema is given)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans.social import language_sample
from tidewater.tables import STATUSES


def scan_csv(spark: SparkSession, path: str, schema: str | None = None, sep: str = ",",
             header: bool = False, mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless (by default) CSV with a declared schema; unreadable fields
    become null in PERMISSIVE mode, or fail the job in FAILFAST mode."""
    reader = spark.read.option("header", header).option("sep", sep).option("mode", mode)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_delimited_text(spark: SparkSession, path: str, sep: str, schema: str,
                        mode: str = "FAILFAST") -> DataFrame:
    """Delimited text (for example pipe-separated) with no quote handling."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("mode", mode).csv(path))


def stream_json_files(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
                      ) -> DataFrame:
    """New JSON-lines files of a folder as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(folder)


def stream_csv_files(spark: SparkSession, folder: str, schema: str, date_format: str = "MMM d yyyy",
                     files_per_batch: int | None = None) -> DataFrame:
    """New headerless CSV files as a stream, dates read with ``date_format``
    (one- or two-digit days by default)."""
    reader = spark.readStream.schema(schema).option("dateFormat", date_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def stream_lines(spark: SparkSession, folder: str | None = None, fmt: str = "text", **options: str
                 ) -> DataFrame:
    """Text lines as a stream of ``value``: new files of a folder, or any line
    source by format name (``socket`` with host and port, for instance)."""
    reader = spark.readStream.format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder) if folder else reader.load()


def stream_rate(spark: SparkSession, rows_per_second: int = 1, ramp_up_seconds: int = 0,
                per_batch: int | None = None) -> DataFrame:
    """Spark's ``(timestamp, value)`` counter stream.  With ``per_batch`` the
    repeatable ``rate-micro-batch`` source is used (a fixed number of rows
    per micro-batch, timestamps advancing one second per batch)."""
    if per_batch:
        return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", per_batch)
                .option("advanceMillisPerBatch", 1000).load())
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
            .option("rampUpTime", f"{ramp_up_seconds}s").load())


def stream_status_feed(spark: SparkSession, folder: str, language: str = "en", fraction: float = 1.0
                       ) -> DataFrame:
    """Landed posts (JSON lines) in one language, sampled by post id."""
    return language_sample(stream_json_files(spark, folder, STATUSES), language, fraction)
