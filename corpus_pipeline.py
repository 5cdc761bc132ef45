"""From raw documents to subword ids for training, in five steps.

Each step takes all that the one before it kept, and is written as Parquet in
the shared folder, so that a lost executor costs no more than a part of a step.
All steps but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import benchmark_leaks, line_dedup, near_duplicates, pieces, quality
from tidewater.llm.common import prepare, saved
from tidewater.tables import read_table


def drop_unfit(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier finds of no quality or toxic go."""
    judged = quality.judged_documents(docs, read_table(spark, tables_dir, "labels"))
    return judged.where(F.col("p_unfit") < quality.UNFIT).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that ten or more documents have go from all of them."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts become SentencePiece ids with their byte spans."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    return pieces.encode_pieces(docs, model).drop("text", "decoded")


STAGES = [
    ("quality", drop_unfit),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps over the table ``documents``."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
