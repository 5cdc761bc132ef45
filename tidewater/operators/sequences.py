"""Per-key sequence statistics that stay parallel when one key is hot.

A window over all rows of a key would run in one task.  Here each key's
sequence is cut into blocks of bounded size, and windows run per block.  Only
the first rows of a block need values from before it; these rows are computed
in a second window, over nothing but the ends of the key's blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sequence numbers that a block spans.
BLOCK = 1_000_000


def last_n_stats(rows: DataFrame, key: str, value: str, seq: str, n: int = 3, block: int = BLOCK) -> DataFrame:
    """Per row that is its key's ``n``-th or later by ``seq``: ``seq``, key (as
    ``session``), mean and maximum of the last ``n`` values.  ``seq`` is a whole
    number that no two rows of a key share."""
    cut = rows.select(F.col(seq).alias("seq"), F.col(key).cast("string").alias("session"),
                      F.col(value).alias("_value"), (F.col(seq) - F.pmod(seq, F.lit(block))).alias("_block"))

    def last_n(window: Window) -> list:
        frame = window.orderBy("seq").rowsBetween(1 - n, 0)
        return [F.avg("_value").over(frame).alias("avg"), F.max("_value").over(frame).cast("bigint").alias("max"),
                F.count(F.lit(1)).over(frame).alias("_seen")]

    of_block = Window.partitionBy("session", "_block")
    placed = cut.select("seq", "session", "_value", *last_n(of_block),
                        F.row_number().over(of_block.orderBy("seq")).alias("_place"),
                        F.count(F.lit(1)).over(of_block).alias("_size"))
    # a block's first rows look back at the last rows of the blocks before it
    ends = placed.where((F.col("_place") < n) | (F.col("_size") - F.col("_place") < n - 1))
    first = ends.select("seq", "session", "_place", *last_n(Window.partitionBy("session"))).where(
        (F.col("_place") < n) & (F.col("_seen") == n))
    out = ["seq", "session", "avg", "max"]
    return placed.where(F.col("_place") >= n).select(*out).unionByName(first.select(*out))
