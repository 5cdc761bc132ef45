"""Uniform shuffling of a table into shards of exact size.

The number of rows each input partition sends to each shard is drawn first,
from the multivariate hypergeometric distribution that a uniform shuffle of
all rows would give.  Each partition then permutes its own rows, deals them
out by those counts, and every shard permutes what it receives.  Rows cross
the network once, and no step sorts the whole table.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import prepare, saved, spare_names
from tidewater.tables import read_table

#: Position bits of ``monotonically_increasing_id``.
POSITION_BITS = (1 << 33) - 1

#: The matrix of counts is broadcast up to this many entries (8 bytes each)
#: and joined by a shuffle beyond.
BROADCAST_ENTRIES = 1_000_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``good + bad`` are good ones.

    Inverts the distribution over its support around the mode; what lies more
    than ten standard deviations (and 40 rows) out has no weight in doubles.
    Unlike numpy's own sampler it takes tables of any size.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    share = good / total
    spread = math.sqrt(draws * share * (1 - share) * (total - draws) / max(1, total - 1))
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    reach = int(10 * spread) + 40
    up = np.arange(mode, min(high, mode + reach), dtype=float)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=float)
    above = np.cumprod((good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1)))
    below = np.cumprod(down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1)))
    weights = np.concatenate([below[::-1], [1.0], above])
    steps = np.cumsum(weights)
    return mode - len(below) + int(np.searchsorted(steps, rng.random() * steps[-1], side="right"))


def communication_matrix(rows: list[int], sizes: list[int], seed: int) -> list[list[int]]:
    """Row counts from each partition (``rows``) to each shard (``sizes``)."""
    rng = np.random.default_rng(seed)
    room = list(sizes)
    matrix = []
    for have in rows:
        left, others, sent = have, sum(room), []
        for shard, free in enumerate(room):
            others -= free
            n = hypergeometric(rng, free, others, left)
            sent.append(n)
            left -= n
            room[shard] -= n
        matrix.append(sent)
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0, rows_per_block: int = 10_000) -> DataFrame:
    """``df`` with ``shard`` (int, from 0) and ``slot`` (long, from 0 without gaps).

    Every assignment of rows to places is equally likely; shard sizes differ by
    one row at most, the first shards being the larger ones.  Input columns
    named ``shard`` or ``slot`` are replaced.  Repeated rows and rows of nulls
    are ordinary rows; an empty table gives an empty result.

    The permuted partitions are written to the shared folder first, so that a
    retried task finds every row in the place it was counted in.  A shard is
    permuted in blocks of about ``rows_per_block`` rows: a row's block and its
    order there are random, so the order of the whole shard is too.
    """
    spark = df.sparkSession
    df = df.drop("shard", "slot")
    part, place, key, upto, block, before = spare_names(
        df, "_part", "_place", "_key", "_upto", "_block", "_before")
    permuted = saved(
        df.withColumn(part, F.spark_partition_id()).withColumn(key, F.rand(seed))
        .sortWithinPartitions(key).drop(key)
        .withColumn(place, F.monotonically_increasing_id().bitwiseAND(F.lit(POSITION_BITS))), "permuted")

    held = sorted((r[0], r[1]) for r in permuted.groupBy(part).count().collect())
    total = sum(n for _, n in held)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([n for _, n in held], sizes, seed)
    bounds = [{"p": p, "u": np.cumsum(sent).tolist()} for (p, _), sent in zip(held, matrix, strict=True)]
    table = (spark.range(1).select(F.explode(F.from_json(
        F.lit(json.dumps(bounds)), "array<struct<p: int, u: array<bigint>>>")).alias("m"))
        .select(F.col("m.p").alias(part), F.col("m.u").alias(upto)))
    if len(held) * shards <= BROADCAST_ENTRIES:
        table = F.broadcast(table)

    blocks = max(1, math.ceil(total / shards / rows_per_block))
    dealt = (permuted.join(table, part)
             .withColumn("shard", F.size(F.filter(upto, lambda u: u <= F.col(place)))).drop(upto)
             .withColumn(block, F.pmod(F.xxhash64(F.lit(seed), part, place), F.lit(blocks))))
    earlier = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", block).count()
               .select("shard", block, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before)))
    order = Window.partitionBy("shard", block).orderBy(F.xxhash64(F.lit(seed + 1), part, place), part, place)
    return (dealt.join(offsets, ["shard", block])
            .withColumn("slot", F.col(before) + F.row_number().over(order) - 1)
            .select(*df.columns, "shard", "slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by one
    at most, with each text's size and checksum."""
    prepare(spark)
    placed = shuffle_into_shards(read_table(spark, tables_dir, "documents"), 8)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
