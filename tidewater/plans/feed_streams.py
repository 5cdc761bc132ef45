"""Streaming forms of the line-feed jobs.

The feed is replayed in arrival order into a landing folder over several runs
of one streaming query, each resuming from its checkpoint, and the result is
read back from the query's sink.  Replays of a line (equal ``seq``) are dropped.
Fed by arrival time, a query remembers the lines of the last minutes for that;
jobs whose results follow ``seq`` are fed by it and remember every ``seq``.
The batch forms in :mod:`tidewater.plans.feeds` compute the same final results
over stored lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import split_record
from tidewater.functions.text import field, parse_integer, split_fields, word_tokens
from tidewater.functions.times import from_epoch_millis
from tidewater.operators.aggregates import agg_by_key, agg_global, count_by_key, ratio_of_sums, sum_by_key
from tidewater.plans.feeds import FRIEND_NAMES, FRIENDS, IDS, POSTS, SECOND_US, SESSIONS, TICKS
from tidewater.session import job_folder, prepare
from tidewater.sources import landing, stores
from tidewater.streaming import jobs, runner, sinks, state
from tidewater.streaming.watermark import WindowSums
from tidewater.tables import FEED_LINES, read_table


#: How far behind the newest line a replayed feed may deliver others.
FEED_DELAY = "10 minutes"


def replay_feed(spark: SparkSession, tables_dir: str, job: str, channels: list[str],
                run: Callable[[DataFrame, str], None], batches: int = 2, order: str = "received_at") -> str:
    """Replay the given channels of the feed through ``run(stream, checkpoint)``
    in ``batches`` landings, cut by ``order`` (``received_at`` or ``seq``);
    returns the job folder."""
    prepare(spark)
    base = job_folder(spark, job)
    land, ckpt = f"{base}/landing", f"{base}/checkpoint"
    feed = read_table(spark, tables_dir, "feed_lines").where(F.col("channel").isin(*channels))

    def consume(_: int) -> None:
        stream = spark.readStream.schema(FEED_LINES).parquet(land)
        run(jobs.dedup_forever(stream, ["seq"]) if order == "seq"
            else jobs.drop_replays(stream, ["seq"], "received_at", FEED_DELAY), ckpt)

    landing.replay(feed, land, order, batches, consume)
    return base


def decode(stream: DataFrame, channel: str, layout, sep: str = ",") -> DataFrame:
    return stream.where(F.col("channel") == channel).select(
        "seq", "received_at", *split_record("line", sep, layout))


def _complete(spark: SparkSession, tables_dir: str, job: str, channel: str, layout,
              aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a complete-mode aggregate; each micro-batch carries the whole
    result, and the last one is read back."""
    results = stores.file_stand_in(job_folder(spark, job) + "/results")

    def run(stream: DataFrame, ckpt: str) -> None:
        runner.run(aggregate(decode(stream, channel, layout)), ckpt, sinks.complete_results(results),
                   mode="complete", idle_batches=False)

    replay_feed(spark, tables_dir, job, [channel], run)
    return stores.read_latest_batch(spark, results)


def friends_stream_sum_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of friends per age; the complete result after every micro-batch."""
    return _complete(spark, tables_dir, "friends_stream_sum_by_age", "friends", FRIENDS,
                     lambda d: sum_by_key(d, ["age"], "friends", "num_Friends"))


def friends_stream_count_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of friend lines per name."""
    return _complete(spark, tables_dir, "friends_stream_count_by_name", "friends", FRIENDS,
                     lambda d: count_by_key(d, ["name"], "count"))


def friends_stream_agg_generic(spark: SparkSession, tables_dir: str,
                               fn: Callable[[Column], Column] = F.avg) -> DataFrame:
    """A caller-chosen aggregate of friends per age (the mean by default)."""
    return _complete(spark, tables_dir, "friends_stream_agg_generic", "friends", FRIENDS,
                     lambda d: agg_by_key(d, ["age"], "friends", fn, "num_Friends"))


def friends_stream_global_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total friends and number of lines over the whole stream."""
    return _complete(spark, tables_dir, "friends_stream_global_agg", "friends", FRIENDS,
                     lambda d: agg_global(d, F.sum("friends").cast("bigint").alias("total"),
                                          F.count(F.lit(1)).alias("lines")))


def _update(spark: SparkSession, tables_dir: str, job: str, channels: list[str], keys: list[str],
            build: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """Run an update-mode aggregate into a change log and return, per key,
    the value of the last micro-batch that changed it."""
    log = stores.file_stand_in(job_folder(spark, job) + "/changes")

    def run(stream: DataFrame, ckpt: str) -> None:
        runner.run(build(stream), ckpt, sinks.change_log(log), mode="update", idle_batches=False)

    replay_feed(spark, tables_dir, job, channels, run)
    return sinks.latest_of_change_log(spark, log, keys, schema)


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts; each micro-batch emits every word it changed."""
    def build(stream: DataFrame) -> DataFrame:
        words = stream.where(F.col("channel") == "text").select(F.explode(word_tokens("line")).alias("word"))
        return count_by_key(words, ["word"], "count")
    return _update(spark, tables_dir, "word_count_running", ["text"], ["word"], build,
                   "word STRING, count BIGINT")


def posts_running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running average storage per post type; each micro-batch emits the new
    average of every type it touched, the sums kept in the state store."""
    def build(stream: DataFrame) -> DataFrame:
        posts = decode(stream, "posts", POSTS).where(F.col("count").isNotNull() & F.col("storageUsed").isNotNull())
        return ratio_of_sums(posts, ["postType"], "storageUsed", "count", "averageStorage")
    return _update(spark, tables_dir, "posts_running_average", ["posts"], ["postType"], build,
                   "postType STRING, averageStorage DOUBLE")


def _append(spark: SparkSession, tables_dir: str, job: str, channels: list[str],
            build: Callable[[DataFrame], DataFrame], batches: int = 2, order: str = "received_at") -> DataFrame:
    out = stores.file_stand_in(job_folder(spark, job) + "/out")

    def run(stream: DataFrame, ckpt: str) -> None:
        runner.run(build(stream), ckpt, sinks.store_batches(out), idle_batches=False)

    replay_feed(spark, tables_dir, job, channels, run, batches, order)
    return stores.read(spark, out)


def sessions_last3_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and maximum of each session's last three values, per new value,
    with the last values kept as keyed state across micro-batches."""
    def build(stream: DataFrame) -> DataFrame:
        rows = decode(stream, "sessions", SESSIONS).where(F.col("value").isNotNull())
        return state.last_n_stats(rows, "session", "value", "seq", 3)
    return _append(spark, tables_dir, "sessions_last3_stats", ["sessions"], build, order="seq").select(
        "seq", "session", "avg", "max")


def ids_dedup_forever(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first row of every id, emitted once; a restart re-emits no id."""
    def build(stream: DataFrame) -> DataFrame:
        rows = decode(stream, "ids", IDS).where(F.col("time").isNotNull() & F.col("id").isNotNull())
        rows = rows.select("id", F.timestamp_seconds("time").alias("time"), "seq")
        return state.first_per_key(rows, "id", "seq")
    return _append(spark, tables_dir, "ids_dedup_forever", ["ids"], build, order="seq").select("id", "time", "seq")


def friends_stream_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-age and friend-name streams joined on id with no time bound
    (both sides are kept as join state)."""
    def build(stream: DataFrame) -> DataFrame:
        ages = decode(stream, "friend_ages", [("id", "int"), ("age", "int"), ("numFriends", "int")])
        names = decode(stream, "friend_names", FRIEND_NAMES)
        left = ages.where(F.col("id").isNotNull()).select(F.col("seq").alias("age_seq"), "id", "age", "numFriends")
        right = names.where(F.col("id").isNotNull()).select(F.col("seq").alias("name_seq"), "id", "name")
        return left.join(right, "id").select("age_seq", "name_seq", "id", "age", "numFriends", "name")
    return _append(spark, tables_dir, "friends_stream_join", ["friend_ages", "friend_names"], build)


def friend_pairs_within(ages: DataFrame, names: DataFrame, bound: str) -> DataFrame:
    """Pairs of a friend-age and a friend-name line with equal id that arrived
    within ``bound`` of each other; both streams have a watermark on ``received_at``."""
    ages = decode(ages, "friend_ages", [("id", "bigint"), ("age", "int"), ("numFriends", "int")])
    names = decode(names, "friend_names", [("id", "bigint"), ("name", "string")])
    return jobs.join_within(
        ages.select(F.col("seq").alias("age_seq"), F.col("received_at").alias("age_at"), "id", "age", "numFriends"),
        names.select(F.col("seq").alias("name_seq"), F.col("received_at").alias("name_at"), "id", "name"),
        "id", "age_at", "name_at", bound).select("age_seq", "name_seq", "id", "age", "numFriends", "name")


def friends_join_within_hour(spark: SparkSession, tables_dir: str, bound: str = "1 hour",
                             batches: int = 3) -> DataFrame:
    """Friend-age and friend-name lines joined on id where they arrived within an
    hour of each other; older lines leave the join's state."""
    return _append(spark, tables_dir, "friends_join_within_hour", ["friend_ages", "friend_names"],
                   lambda stream: friend_pairs_within(stream, stream, bound), batches)


#: The first and last millisecond of the years 1 to 9999.
YEARS_1_TO_9999_MS = (-62_135_596_800_000, 253_402_300_799_999)

#: A price: an optional sign, digits, and digits after a point if there is one.
PRICE_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def ticks_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening, highest, lowest and closing price of each symbol and UTC hour.

    A late tick changes the candle of its own hour, which is then delivered again.
    Candles are combined in every task before the shuffle, those of a busy symbol
    too.
    """
    def build(stream: DataFrame) -> DataFrame:
        fields = split_fields("line", ",")
        price = F.trim(field(fields, 2))
        ticks = stream.select("seq", parse_integer(field(fields, 0), "bigint").alias("ms"),
                              field(fields, 1).alias("symbol"),
                              F.when(price.rlike(PRICE_TEXT), price.try_cast("double")).alias("price"))
        ticks = ticks.where(F.col("ms").between(*YEARS_1_TO_9999_MS) & F.col("price").isNotNull())
        order = F.struct("ms", "seq")
        return ticks.groupBy(F.date_trunc("hour", F.timestamp_millis("ms")).alias("hour_start"), "symbol").agg(
            F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
            F.max_by("price", order).alias("close"), F.count(F.lit(1)).alias("ticks"))

    return _update(spark, tables_dir, "ticks_candles", ["ticks"], ["hour_start", "symbol"], build,
                   "hour_start TIMESTAMP, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                   "ticks BIGINT")


def _windows(spark: SparkSession, tables_dir: str, job: str, channel: str, rows: Callable[[DataFrame], DataFrame],
             sums: Callable[[stores.StoreSpec], WindowSums], emit: str) -> stores.StoreSpec:
    """Sum ``rows`` (``time``, ``received_at``, ``value``) of a channel over
    windows; after each micro-batch those that ``emit`` names are delivered."""
    base = job_folder(spark, job)
    out, windows = stores.file_stand_in(base + "/out"), sums(stores.file_stand_in(base + "/windows"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        found = windows.advance(batch, batch_id)
        stores.write(found.where(emit).select("window_start", "window_end", "total"), out, batch_id)

    replay_feed(spark, tables_dir, job, [channel], lambda stream, ckpt: runner.run(
        rows(stream), ckpt, deliver, idle_batches=False))
    return out


def ids_watermark_window_sum(spark: SparkSession, tables_dir: str, delay_us: int = SECOND_US) -> DataFrame:
    """Ids summed per two-second window after a one-second watermark; each
    window is delivered once, when it closes.  Bounds are epoch seconds."""
    def rows(stream: DataFrame) -> DataFrame:
        return decode(stream, "ids", IDS).where(F.col("time").isNotNull() & F.col("id").isNotNull()).select(
            F.timestamp_seconds("time").alias("time"), "received_at", F.col("id").alias("value"))

    out = _windows(spark, tables_dir, "ids_watermark_window_sum", "ids", rows,
                   lambda state: WindowSums(state, "2 seconds", delay_us, "bigint"), "closed")
    return stores.read(spark, out).select(F.unix_seconds("window_start").alias("window_start"),
                                          F.unix_seconds("window_end").alias("window_end"), "total")


def ticks_watermark_window_update(spark: SparkSession, tables_dir: str, delay_us: int = 500_000) -> DataFrame:
    """Tick values summed per ten-second window after a 500 ms watermark; each
    micro-batch delivers the windows that it changed, the last one counts."""
    def rows(stream: DataFrame) -> DataFrame:
        return decode(stream, "ticks", TICKS).where(F.col("time").isNotNull() & F.col("value").isNotNull()).select(
            from_epoch_millis("time").alias("time"), "received_at", F.col("value").cast("decimal(28,10)").alias("value"))

    out = _windows(spark, tables_dir, "ticks_watermark_window_update", "ticks", rows,
                   lambda state: WindowSums(state, "10 seconds", delay_us, "decimal(38,10)"), "changed")
    return sinks.latest_of_change_log(spark, out, ["window_start"]).select(
        "window_start", "window_end", F.col("total").cast("double").alias("total"))
