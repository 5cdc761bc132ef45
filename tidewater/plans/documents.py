"""Free-text documents: splitting received texts into their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import line_pieces
from tidewater.operators.layout import spread
from tidewater.session import prepare
from tidewater.tables import read_table


def document_line_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text's non-empty newline-separated lines, numbered from 1."""
    prepare(spark)
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    pieces = docs.select("doc_id", F.posexplode(line_pieces("text")).alias("_pos", "line"))
    return pieces.select("doc_id", (F.col("_pos") + 1).cast("int").alias("piece_no"), "line")
