"""Jobs over the follow graph: influence, timelines, suggestions and audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import rank_global
from tidewater.operators.dedup import pick_by_key
from tidewater.operators.graph import common_followees, influence
from tidewater.operators.windows import top_k_per_group
from tidewater.session import prepare
from tidewater.tables import read_table


def follow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who follows whom, each pair once."""
    prepare(spark)
    return read_table(spark, tables_dir, "follows").select(
        F.col("follower_id").alias("follower"), F.col("followee_id").alias("followee")).distinct()


def account_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's influence, where a follower counts for more the more
    influential it is; all together sum to 1.  Following oneself does not count."""
    edges = follow_edges(spark, tables_dir)
    nodes = edges.select(F.explode(F.array("follower", "followee")).alias("node")).distinct()
    scores = influence(nodes, edges.where("follower <> followee"))
    return scores.select(F.col("node").alias("account_id"), "influence")


def home_timelines(spark: SparkSession, tables_dir: str, length: int = 20) -> DataFrame:
    """The newest posts written by the accounts that each account follows.

    No author's posts beyond the newest ``length`` can be in any timeline, so the
    others go before posts meet followers.
    """
    edges = follow_edges(spark, tables_dir)
    rows = read_table(spark, tables_dir, "statuses").select(
        F.col("id").alias("post_id"), F.col("user.id").alias("author_id"), "created_at", "received_at")
    order = [F.col("received_at").alias("r"), F.col("created_at").alias("c"), F.col("author_id").alias("a")]
    posts = pick_by_key(rows, ["post_id"], order).where("author_id is not null").drop("received_at")
    newest_first = [F.desc("created_at"), F.desc("post_id")]
    recent = top_k_per_group(posts, ["author_id"], newest_first, length).drop("rank")
    timelines = recent.join(edges, recent.author_id == edges.followee)
    return top_k_per_group(timelines, ["follower"], newest_first, length, "position").select(
        F.col("follower").alias("reader_id"), F.col("position").cast("int").alias("position"),
        "post_id", "author_id", "created_at")


def follow_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every account, the ``k`` further accounts that most of those it
    follows follow, among accounts with a profile."""
    edges = follow_edges(spark, tables_dir).where("follower <> followee")
    people = read_table(spark, tables_dir, "people").select(F.col("id").alias("candidate"))
    pairs = common_followees(edges).join(people, "candidate", "left_semi")
    best = top_k_per_group(pairs, ["account"], [F.desc("common"), F.asc("candidate")], k, "position")
    return best.select(F.col("account").alias("account_id"), F.col("position").cast("int").alias("position"),
                       F.col("candidate").alias("suggested_id"), "common")


def status_reach_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each day, how many distinct accounts follow an author of one of its posts.

    Followers are numbered without gaps.  Each task marks the numbers that a day
    reaches in bitmaps, and only these are shuffled and merged, not a row for every
    day and reader.
    """
    edges = follow_edges(spark, tables_dir)
    numbers = rank_global(edges.select("follower").distinct(), [F.asc("follower")], "number")
    numbered = edges.join(numbers, "follower").select("followee", "number")
    posts = read_table(spark, tables_dir, "statuses").select(
        F.to_date("created_at").alias("day"), F.col("user.id").alias("followee")).distinct()
    number = F.col("number")
    marked = (posts.join(numbered, "followee").groupBy("day", F.bitmap_bucket_number(number).alias("part"))
              .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(number))).alias("n")))
    reached = marked.groupBy("day").agg(F.sum("n").alias("n"))
    return (posts.select("day").distinct().join(reached, "day", "left")
            .select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("accounts_reached")))


# -- reference SQL (DuckDB) ---------------------------------------------------

HOME_TIMELINES_SQL = """
WITH posts AS (
  SELECT id, "user".id AS author_id, created_at,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC, created_at DESC,
                            "user".id DESC NULLS LAST) AS copy
  FROM statuses),
timelines AS (
  SELECT follower_id AS reader_id, id AS post_id, author_id, created_at,
         row_number() OVER (PARTITION BY follower_id ORDER BY created_at DESC, id DESC) AS position
  FROM posts JOIN (SELECT DISTINCT follower_id, followee_id FROM follows) ON followee_id = author_id
  WHERE copy = 1)
SELECT reader_id, position::INT AS position, post_id, author_id, created_at FROM timelines WHERE position <= 20
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH edges AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id),
pairs AS (
  SELECT x.a, y.b AS c, count(*) AS common FROM edges x JOIN edges y ON x.b = y.a
  WHERE x.a <> y.b AND y.b IN (SELECT id FROM people) GROUP BY ALL),
ranked AS (
  SELECT pairs.*, row_number() OVER (PARTITION BY pairs.a ORDER BY common DESC, c) AS position
  FROM pairs ANTI JOIN edges ON pairs.a = edges.a AND pairs.c = edges.b)
SELECT a AS account_id, position::INT AS position, c AS suggested_id, common FROM ranked WHERE position <= 10
"""

STATUS_REACH_DAILY_SQL = """
SELECT created_at::DATE AS day, count(DISTINCT follower_id) AS accounts_reached
FROM statuses LEFT JOIN follows ON followee_id = "user".id GROUP BY ALL
"""
