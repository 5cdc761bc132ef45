"""Social posts and follow graph: projections, rendered summaries, hashtags,
followed feeds, audiences and arrival-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import code_points, null_word, space_tokens
from tidewater.operators.aggregates import rank_global
from tidewater.operators.dedup import pick_by_key
from tidewater.operators.windows import sliding_sums, top_k_per_group
from tidewater.session import job_folder, prepare
from tidewater.sources import landing, stores
from tidewater.sources.replay import replay
from tidewater.streaming import runner, sinks
from tidewater.tables import STATUSES, read_table

FLAT_STATUS = ["id", "text", "created_at", "lang", "is_retweet", "is_favorited", "favorite_count",
               "user_id", "user_name", "screen_name", "followers", "received_at"]


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "statuses")


def flatten_author(df: DataFrame) -> DataFrame:
    """Lift the nested author into user_id, user_name, screen_name, followers."""
    return df.select(
        "id", "text", "created_at", "lang", "is_retweet", "is_favorited", "favorite_count",
        F.col("user.id").alias("user_id"), F.col("user.name").alias("user_name"),
        F.col("user.screen_name").alias("screen_name"), F.col("user.followers").alias("followers"),
        "received_at")


def latest_posts(df: DataFrame) -> DataFrame:
    """One row per post id: the copy with the greatest received_at (ties: the
    smallest text)."""
    order = [(-F.unix_micros("received_at")).alias("_r"), F.col("text").alias("_t")]
    return pick_by_key(df.select("id", "text", "lang", "received_at"), ["id"], order, largest=False)


def hashtags(posts: DataFrame) -> DataFrame:
    """Every token (between single spaces) starting with '#', with its 1-based
    position among all tokens of the text."""
    tokens = posts.select("id", F.posexplode(space_tokens("text")).alias("_pos", "tag"), *[
        c for c in posts.columns if c not in ("id", "text")])
    return (tokens.where(F.col("tag").startswith("#"))
            .withColumn("position", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def statuses_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag occurrence of every post, kept exactly as written."""
    posts = latest_posts(statuses(spark, tables_dir)).select("id", "text")
    return hashtags(posts).select("id", "position", "tag")


def normalised_tag(tag: Column) -> Column:
    """A tag without trailing characters other than Unicode letters, digits and
    underscore, lower-cased."""
    body = F.regexp_replace(F.substring(tag, 2, 1 << 30), r"[^\p{L}\p{Nd}_]+$", "")
    return F.lower(F.concat(F.lit("#"), body))


def hashtag_counts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per language and normalised hashtag."""
    posts = latest_posts(statuses(spark, tables_dir)).select(
        "id", "text", F.lower(F.trim("lang")).alias("lang"))
    tags = hashtags(posts).select("id", "lang", normalised_tag(F.col("tag")).alias("tag"))
    tags = tags.where(F.col("tag") != "#")
    return tags.groupBy("lang", "tag").agg(F.count_distinct("id").alias("posts"))


def status_unfavorited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine post and author fields of the posts the reader has not favorited."""
    rows = statuses(spark, tables_dir).where(F.col("is_favorited") == F.lit(False))
    return rows.select(F.col("user.name").alias("user_name"), "id", F.col("user.id").alias("user_id"),
                       F.col("user.followers").alias("followers"),
                       F.col("user.screen_name").alias("screen_name"),
                       "is_retweet", "is_favorited", "favorite_count", "text")


def status_summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post rendered as one line: author, handle, followers, retweet flag
    and text; nulls are written as the word null."""
    rows = statuses(spark, tables_dir)
    summary = F.concat(
        F.lit("User: "), null_word("user.name"), F.lit(" UserScreenName: "), null_word("user.screen_name"),
        F.lit(" ("), null_word("user.followers"), F.lit(" followers) retweet: "), null_word("is_retweet"),
        F.lit(" tweets: "), null_word("text"))
    return rows.select("id", summary.alias("summary"))


def status_length_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post rendered with author, handle, followers, text length in code
    points and creation time (UTC)."""
    rows = statuses(spark, tables_dir)
    summary = F.concat(
        F.lit("User "), null_word("user.name"), F.lit(" "), null_word("user.screen_name"),
        F.lit(" ("), null_word("user.followers"), F.lit(" followers) tweets: "),
        null_word(code_points("text")), F.lit(" Time: "),
        null_word(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")))
    return rows.select("id", summary.alias("summary"))


#: How the text of a retweet starts: the handle of the account it repeats.
RETWEET_TEXT = r"^RT @([A-Za-z0-9_]+):"


def retweeted_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account handle (lower case), how many posts repeat one of its posts,
    and how many accounts wrote them."""
    handle = F.lower(F.regexp_extract("text", RETWEET_TEXT, 1)).alias("handle")
    rows = statuses(spark, tables_dir).where(F.col("is_retweet") & F.col("text").rlike(RETWEET_TEXT))
    return rows.select(handle, "id", F.col("user.id").alias("author")).groupBy("handle").agg(
        F.count_distinct("id").alias("retweets"), F.count_distinct("author").alias("retweeters"))


def language_sample(rows: DataFrame, language: str = "en", fraction: float = 1.0) -> DataFrame:
    """Posts in one language, optionally sampled.  The sample is decided by a
    hash of the post id, so every copy of a post shares the decision."""
    out = rows.where(F.lower(F.trim("lang")) == language.lower())
    if fraction < 1.0:
        bucket = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
        out = out.where(bucket < int(fraction * 1_000_000))
    return out


def status_language_sample(spark: SparkSession, tables_dir: str, language: str = "en",
                           fraction: float = 1.0) -> DataFrame:
    """The stream of posts in one language, optionally sampled by post id."""
    rows = language_sample(statuses(spark, tables_dir), language, fraction)
    return rows.select("id", "created_at", "lang", "text", "received_at")


def busiest_reader(follows: DataFrame) -> Column:
    """The follower with the most distinct followees (ties: smallest id), as a
    scalar subquery."""
    per = follows.groupBy("follower_id").agg(F.count_distinct("followee_id").alias("_n"))
    return per.orderBy(F.desc("_n"), F.asc("follower_id")).limit(1).select("follower_id").scalar()


def followed_feed(spark: SparkSession, tables_dir: str, reader: int | None = None) -> DataFrame:
    """Posts written by the accounts one reader follows (a semi join against
    the reader's distinct followees)."""
    prepare(spark)
    follows = read_table(spark, tables_dir, "follows")
    who = F.lit(reader) if reader is not None else busiest_reader(follows)
    followed = follows.where(F.col("follower_id") == who).select("followee_id").distinct()
    posts = statuses(spark, tables_dir).select(
        "id", F.col("user.id").alias("author_id"), "text", "created_at", "received_at")
    return posts.join(followed, posts.author_id == followed.followee_id, "left_semi")


def followee_handles(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every account, its first ``n`` followed ids (ascending) with handles."""
    prepare(spark)
    edges = read_table(spark, tables_dir, "follows").select("follower_id", "followee_id").distinct()
    first = top_k_per_group(edges, ["follower_id"], [F.asc("followee_id")], n, "position")
    people = read_table(spark, tables_dir, "people").select(F.col("id").alias("followee_id"), "screen_name")
    return (first.join(people, "followee_id", "left")
            .select("follower_id", F.col("position").cast("int").alias("position"), "followee_id", "screen_name"))


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct followers of every followed account, whether it has a profile,
    and its rank by audience."""
    prepare(spark)
    edges = read_table(spark, tables_dir, "follows").select("follower_id", "followee_id").distinct()
    counts = edges.groupBy("followee_id").agg(F.count(F.lit(1)).alias("followers"))
    people = read_table(spark, tables_dir, "people").select(F.col("id").alias("followee_id"),
                                                            F.lit(True).alias("has_profile"))
    joined = counts.join(people, "followee_id", "left").withColumn(
        "has_profile", F.coalesce("has_profile", F.lit(False)))
    ranked = rank_global(joined, [F.desc("followers"), F.asc("followee_id")], "rank")
    return ranked.select("followee_id", "followers", "has_profile", F.col("rank").cast("bigint"))


def status_window_avg_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean post length of the last five seconds of arrival, every second."""
    rows = statuses(spark, tables_dir).where(F.col("text").isNotNull())
    sums = sliding_sums(rows, "received_at", "5 seconds", "1 second", [],
                        {"_len": code_points("text"), "_n": F.lit(1)})
    return sums.select("window_start", "window_end",
                       (F.col("_len") / F.col("_n")).cast("bigint").alias("avg_length"))


def tag_counts(rows: DataFrame, size: str = "60 seconds", slide: str = "10 seconds") -> DataFrame:
    """Hashtag occurrences per sliding arrival window, pre-counted per slide."""
    tags = hashtags(rows.select("id", "text", "received_at"))
    return sliding_sums(tags, "received_at", size, slide, ["tag"], {"count": F.lit(1)})


def hashtag_trending(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent hashtags of every minute-long arrival window,
    every ten seconds.  Over stored posts every window is complete."""
    counts = tag_counts(statuses(spark, tables_dir))
    top = top_k_per_group(counts, ["window_start"], [F.desc("count"), F.asc("tag")], k)
    return top.select("window_start", "window_end", F.col("rank").cast("int"), "tag", "count")


def statuses_ingest(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """Stream posts into a current post table keyed by post id, quarantining
    posts without an author id.

    Within a micro-batch the row with the greatest received_at (then
    favorite_count) of each id is upserted; across batches the last write
    wins, and arrivals are replayed in order.  Returns the current table.
    """
    prepare(spark)
    base = job_folder(spark, "statuses_ingest")
    current = stores.file_stand_in(f"{base}/current", key=["id"])
    rejected = stores.file_stand_in(f"{base}/quarantine")
    accept = F.col("user").isNotNull() & F.col("user.id").isNotNull()

    def latest(batch: DataFrame) -> DataFrame:
        return pick_by_key(flatten_author(batch), ["id"], [F.col("received_at"), F.col("favorite_count")])

    replay(statuses(spark, tables_dir), "received_at", base, sinks.split_batches(accept, current, rejected, latest),
           batches)
    return stores.read(spark, current, order=[F.col("received_at"), F.col("favorite_count")]).select(*FLAT_STATUS)


# -- reference SQL (DuckDB) ---------------------------------------------------

RETWEETED_ACCOUNTS_SQL = """
SELECT lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS handle,
       count(DISTINCT id) AS retweets, count(DISTINCT "user".id) AS retweeters
FROM statuses WHERE is_retweet AND regexp_matches(text, '^RT @[A-Za-z0-9_]+:') GROUP BY 1
"""

_LATEST = ("(SELECT * FROM statuses QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, "
           "text ASC NULLS LAST) = 1)")
_TOKENS = (f"(SELECT id, lang, i AS position, p[i] AS tag FROM (SELECT id, lang, string_split(text, ' ') AS p "
           f"FROM {_LATEST} WHERE text IS NOT NULL), range(1, len(p) + 1) r(i))")


def _word(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), 'null')"


UNFAVORITED_SQL = """
SELECT "user".name AS user_name, id, "user".id AS user_id, "user".followers AS followers,
       "user".screen_name AS screen_name, is_retweet, is_favorited, favorite_count, text
FROM statuses WHERE is_favorited = false
"""
SUMMARY_LINES_SQL = f"""
SELECT id, 'User: ' || {_word('"user".name')} || ' UserScreenName: ' || {_word('"user".screen_name')} || ' ('
       || {_word('"user".followers')} || ' followers) retweet: ' || {_word('is_retweet')} || ' tweets: '
       || {_word('text')} AS summary
FROM statuses
"""
LENGTH_SUMMARY_SQL = f"""
SELECT id, 'User ' || {_word('"user".name')} || ' ' || {_word('"user".screen_name')} || ' ('
       || {_word('"user".followers')} || ' followers) tweets: ' || {_word('length(text)')} || ' Time: '
       || {_word("strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')")} AS summary
FROM statuses
"""
LANGUAGE_SAMPLE_SQL = """
SELECT id, created_at AT TIME ZONE 'UTC' AS created_at, lang, text, received_at AT TIME ZONE 'UTC' AS received_at
FROM statuses WHERE lower(trim(lang)) = 'en'
"""
FOLLOWED_FEED_SQL = """
WITH reader AS (SELECT follower_id FROM follows GROUP BY follower_id
                ORDER BY count(DISTINCT followee_id) DESC, follower_id LIMIT 1)
SELECT id, "user".id AS author_id, text, created_at AT TIME ZONE 'UTC' AS created_at,
       received_at AT TIME ZONE 'UTC' AS received_at
FROM statuses
WHERE "user".id IN (SELECT followee_id FROM follows WHERE follower_id = (SELECT follower_id FROM reader))
"""
FOLLOWEE_HANDLES_SQL = """
SELECT e.follower_id, CAST(e.position AS INTEGER) AS position, e.followee_id, p.screen_name
FROM (SELECT follower_id, followee_id,
             row_number() OVER (PARTITION BY follower_id ORDER BY followee_id) AS position
      FROM (SELECT DISTINCT follower_id, followee_id FROM follows)
      QUALIFY position <= 10) e
LEFT JOIN people p ON p.id = e.followee_id
"""
FOLLOWER_COUNTS_SQL = """
SELECT followee_id, followers, followee_id IN (SELECT id FROM people) AS has_profile,
       row_number() OVER (ORDER BY followers DESC, followee_id) AS rank
FROM (SELECT followee_id, count(DISTINCT follower_id) AS followers FROM follows GROUP BY followee_id)
"""
HASHTAGS_SQL = f"SELECT id, CAST(position AS INTEGER) AS position, tag FROM {_TOKENS} WHERE starts_with(tag, '#')"
HASHTAGS_BY_LANGUAGE_SQL = f"""
SELECT lower(trim(lang)) AS lang, t AS tag, count(DISTINCT id) AS posts
FROM (SELECT id, lang, lower('#' || regexp_replace(substr(tag, 2), '[^\\pL\\p{{Nd}}_]+$', '')) AS t
      FROM {_TOKENS} WHERE starts_with(tag, '#'))
WHERE t <> '#' GROUP BY 1, 2
"""
WINDOW_AVG_LENGTH_SQL = """
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 5) * 1000000) AS window_end,
       CAST(sum(length(text)) // count(*) AS BIGINT) AS avg_length
FROM (SELECT epoch_us(received_at) // 1000000 - i AS s, text FROM statuses, range(5) r(i) WHERE text IS NOT NULL)
GROUP BY s
"""
TRENDING_SQL = """
SELECT make_timestamp(s * 10000000) AS window_start, make_timestamp((s + 6) * 10000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY s ORDER BY count(*) DESC, tag) AS INTEGER) AS rank, tag,
       count(*) AS count
FROM (SELECT epoch_us(received_at) // 10000000 - i AS s, tag
      FROM (SELECT received_at, unnest(string_split(text, ' ')) AS tag FROM statuses WHERE text IS NOT NULL),
           range(6) r(i)
      WHERE starts_with(tag, '#'))
GROUP BY s, tag
QUALIFY rank <= 10
"""


def status_author_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose author snapshot (name or handle at posting time) differs
    from the author's current profile, with both versions.  Authors without
    a profile are not reported.  The profile side is joined on its unique id;
    adaptive execution splits the popular authors' posts if they skew it."""
    prepare(spark)
    posts = statuses(spark, tables_dir).where(F.col("user.id").isNotNull()).select(
        "id", F.col("user.id").alias("author_id"), F.col("user.name").alias("posted_name"),
        F.col("user.screen_name").alias("posted_screen_name"))
    people = read_table(spark, tables_dir, "people").select(
        F.col("id").alias("author_id"), F.col("name").alias("profile_name"),
        F.col("screen_name").alias("profile_screen_name"))
    joined = posts.join(people, "author_id")
    drift = ~(F.col("posted_name").eqNullSafe(F.col("profile_name"))
              & F.col("posted_screen_name").eqNullSafe(F.col("profile_screen_name")))
    return joined.where(drift).select("id", "author_id", "posted_name", "profile_name",
                                      "posted_screen_name", "profile_screen_name")


AUTHOR_DRIFT_SQL = """
SELECT s.id, s."user".id AS author_id, s."user".name AS posted_name, p.name AS profile_name,
       s."user".screen_name AS posted_screen_name, p.screen_name AS profile_screen_name
FROM statuses s JOIN people p ON p.id = s."user".id
WHERE s."user".name IS DISTINCT FROM p.name OR s."user".screen_name IS DISTINCT FROM p.screen_name
"""


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that follow each other: per account, the number of distinct
    accounts it follows and is followed back by (self follows excluded).

    The edge table is joined with itself reversed on the whole pair, so a
    popular account's many edges spread over the pair keys instead of
    gathering on the account.
    """
    prepare(spark)
    edges = (read_table(spark, tables_dir, "follows")
             .where(F.col("follower_id") != F.col("followee_id"))
             .select(F.col("follower_id").alias("a"), F.col("followee_id").alias("b")).distinct())
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    mutual = edges.join(back, ["a", "b"], "left_semi")
    return mutual.groupBy(F.col("a").alias("account_id")).agg(F.count(F.lit(1)).alias("mutuals"))


MUTUAL_FOLLOWS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id)
SELECT e.a AS account_id, count(*) AS mutuals
FROM e JOIN e r ON r.a = e.b AND r.b = e.a
GROUP BY e.a
"""


def trending_counts_stream(stream: DataFrame, delay: str = "0 seconds", size: str = "60 seconds",
                           slide: str = "10 seconds") -> DataFrame:
    """Tag counts per sliding arrival window behind a watermark on arrival
    time; in append mode each (window, tag) is emitted once, when its window
    can no longer change."""
    tags = hashtags(stream.select("id", "text", "received_at")).withWatermark("received_at", delay)
    counts = tags.groupBy(F.window("received_at", size, slide).alias("_w"), "tag").agg(
        F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                         "tag", "count")


def rank_closed_windows(spec: stores.StoreSpec, k: int = 10):
    """``foreachBatch`` step: every window in the batch is closed and complete,
    so its tags are ranked here and the top ``k`` are written."""
    def write(batch: DataFrame, batch_id: int) -> None:
        top = top_k_per_group(batch, ["window_start"], [F.desc("count"), F.asc("tag")], k)
        stores.write(top.select("window_start", "window_end", F.col("rank").cast("int"), "tag", "count"),
                     spec, batch_id)
    return write


def hashtag_trending_stream(spark: SparkSession, tables_dir: str, k: int = 10, batches: int = 3,
                            delay: str = "0 seconds") -> DataFrame:
    """Trending hashtags as a stream: posts replayed in arrival order, tag
    counts per minute-long window every ten seconds, and each window ranked
    once it has closed.  Windows still open when the input ends (the last
    minute) are not emitted."""
    prepare(spark)
    base = job_folder(spark, "hashtag_trending_stream")
    land, ckpt = f"{base}/landing", f"{base}/checkpoint"
    out = stores.file_stand_in(f"{base}/trending")

    def consume(_: int) -> None:
        stream = spark.readStream.schema(STATUSES).parquet(land)
        runner.run(trending_counts_stream(stream, delay), ckpt, rank_closed_windows(out, k))

    landing.replay(statuses(spark, tables_dir), land, "received_at", batches, consume)
    return stores.read(spark, out, "window_start TIMESTAMP, window_end TIMESTAMP, rank INT, tag STRING, "
                                   "count BIGINT")
