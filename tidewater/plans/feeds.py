"""Jobs over the raw line feeds: decoding per channel, arrival-time windows,
running aggregates, keyed state and event-time watermarks."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tidewater.functions import times
from tidewater.functions.records import decode_json_objects, split_record
from tidewater.functions.text import (
    field, parse_decimal, parse_integer, space_words, split_fields, word_tokens,
)
from tidewater.operators import arrival
from tidewater.operators.aggregates import (
    agg_by_key, agg_global, count_by_key, rank_global, rank_small, ratio_of_sums, sum_by_key,
)
from tidewater.operators.dedup import pick_by_key
from tidewater.operators.history import versions
from tidewater.operators.sequences import last_n_stats
from tidewater.operators.windows import sliding_sum, sliding_sums, window_aggregate, window_rows
from tidewater.plans.duck import decimal as _dec, integer as _int, lines as _lines, micros_ts as _ts
from tidewater.plans.duck import prefix_watermark
from tidewater.session import job_folder, prepare
from tidewater.sources import stores
from tidewater.sources.feeds import channel_lines
from tidewater.sources.replay import replay
from tidewater.streaming import runner, sinks
from tidewater.tables import CARS, FEED_LINES, read_table

LOG = logging.getLogger("tidewater")

#: Field layouts of the comma-separated channels.
FRIENDS = [("id", "int"), ("name", "string"), ("age", "int"), ("friends", "int")]
FRIEND_AGES = [("id", "int"), ("age", "int"), ("friends", "int")]
FRIEND_NAMES = [("id", "int"), ("name", "string")]
POSTS = [("postType", "string"), ("count", "int"), ("storageUsed", "int")]
SESSIONS = [("session", "string"), ("value", "bigint")]
IDS = [("time", "int"), ("id", "int")]
TICKS = [("time", "bigint"), ("symbol", "string"), ("value", "double")]
ACTIVITY = [("UserId", "string"), ("UUID", "string"), ("timestamp", "string"), ("qty", "int")]
USERS = [("userid", "int"), ("age", "int"), ("gender", "string"), ("occupation", "string"),
         ("zip", "string")]


def lines(spark: SparkSession, tables_dir: str, *channels: str) -> DataFrame:
    """One row per line of the given channels."""
    prepare(spark)
    return channel_lines(read_table(spark, tables_dir, "feed_lines"), *channels)


def decoded(spark: SparkSession, tables_dir: str, channel: str, layout, sep: str = ",") -> DataFrame:
    """Lines of one channel split by position into typed columns, keeping
    ``seq`` and ``received_at``."""
    return lines(spark, tables_dir, channel).select(
        "seq", "received_at", *split_record("line", sep, layout))


# -- decoding ---------------------------------------------------------------

def friends_decode_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend lines split by position; unreadable or missing fields are null."""
    return decoded(spark, tables_dir, "friends", FRIENDS).select("seq", "id", "name", "age", "friends")


def strict_posts(rows: DataFrame) -> DataFrame:
    """Post lines decoded strictly: the first line that is short or has more than
    sign and digits for a number (spaces included) fails the job with an error naming the line (no partial output is returned)."""
    parts = split_fields("line", ",")
    count, storage = [F.when(~F.contains(field(parts, n), F.lit(" ")), parse_integer(field(parts, n))) for n in (1, 2)]
    bad = (F.size(parts) < 3) | count.isNull() | storage.isNull()
    error = F.raise_error(F.concat(F.lit("bad post line (seq "), F.col("seq").cast("string"), F.lit("): "), F.col("line")))
    # a filter is checked whichever columns are read
    return rows.where(F.when(bad, error.cast("boolean")).otherwise(True)).select(
        "seq", field(parts, 0).alias("postType"), count.alias("count"), storage.alias("storageUsed"))


def posts_decode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post lines decoded strictly; any bad line fails the whole job."""
    return strict_posts(lines(spark, tables_dir, "posts"))


def users_profile_history(spark: SparkSession, tables_dir: str, table: stores.StoreSpec | None = None) -> DataFrame:
    """Every version of every user profile with its period of validity, written
    to a table and read back.

    Of lines received at the same instant the last one counts.  The history
    follows from all lines so far, however late they came, so a repeated run
    writes the same rows.
    """
    layout = [("userid", "bigint"), ("age", "int"), ("gender", "string"), ("occupation", "string"), ("zip", "string")]
    rows = decoded(spark, tables_dir, "users", layout, "|").where(F.col("userid").isNotNull())
    rows = pick_by_key(rows, ["userid", "received_at"], [F.col("seq")])
    history = versions(rows, "userid", "received_at", ["age", "gender", "occupation", "zip"])
    table = table or stores.file_stand_in(job_folder(spark, "users_profile_history"), key=["userid", "version"])
    stores.write(history, table)
    return stores.read(spark, table)


def cars_feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Car JSON objects on the line feed bound to the car record type."""
    rows = lines(spark, tables_dir, "cars")
    return decode_json_objects(rows, "line", _parse_datatype_string(CARS), ["seq"])


def lines_to_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each free-text line as its array of space-separated words."""
    return lines(spark, tables_dir, "text").select("seq", space_words("line").alias("words"))


def feed_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event times of the ids (epoch seconds), ticks (epoch milliseconds) and
    activity (date-time text) feeds as instants and epoch milliseconds."""
    rows = lines(spark, tables_dir, "ids", "ticks", "activity")
    parts = split_fields("line", ",")
    ch = F.col("channel")
    event = (F.when(ch == "ids", times.epoch_seconds_text(field(parts, 0)))
             .when(ch == "ticks", times.epoch_millis_text(field(parts, 0)))
             .otherwise(times.datetime_text(field(parts, 2))))
    return (rows.select("seq", "channel", event.alias("event_time"))
            .withColumn("epoch_ms", F.unix_millis("event_time")))


def stocks_csv_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headerless stock lines with month-name dates as typed rows."""
    rows = lines(spark, tables_dir, "stocks")
    parts = split_fields("line", ",")
    return rows.select("seq", field(parts, 0).alias("company"),
                       times.month_day_year(field(parts, 1)).alias("date"),
                       parse_decimal(field(parts, 2)).alias("value"))


# -- arrival-time windows ---------------------------------------------------

def friend_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir, "friend_ages", FRIEND_AGES)


def arrivals_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw friend lines of the last ten seconds of arrival, every second."""
    rows = friend_ages(spark, tables_dir)
    return window_rows(rows, "received_at", "10 seconds", "1 second").select(
        "window_start", "window_end", "seq", "id", "age", "friends")


def arrivals_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines received in the last ten seconds, every five seconds."""
    rows = lines(spark, tables_dir, "friend_ages")
    return sliding_sums(rows, "received_at", "10 seconds", "5 seconds", [], {"count": F.lit(1)})


def arrivals_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends summed over the last ten seconds of arrival, every five seconds."""
    return sliding_sum(friend_ages(spark, tables_dir), "received_at", "10 seconds", "5 seconds",
                       [], "friends", "total")


def arrivals_window_sum_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends summed per age over four-second tumbling arrival windows."""
    return window_aggregate(friend_ages(spark, tables_dir), "received_at", "4 seconds", None, ["age"],
                            [F.sum("friends").cast("bigint").alias("total")])


def arrivals_batch_sum_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends summed per age within each one-second arrival interval."""
    rows = friend_ages(spark, tables_dir).withColumn(
        "interval_start", F.date_trunc("second", "received_at"))
    return sum_by_key(rows, ["interval_start", "age"], "friends", "total")


# -- running aggregates -----------------------------------------------------

def friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir, "friends", FRIENDS)


def friends_stream_sum_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of friends per age (the complete result after the last batch)."""
    return sum_by_key(friends(spark, tables_dir), ["age"], "friends", "num_Friends")


def friends_stream_count_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of friend lines per name."""
    return count_by_key(friends(spark, tables_dir), ["name"], "count")


def friends_stream_agg_generic(spark: SparkSession, tables_dir: str,
                               fn: Callable[[Column], Column] = F.avg) -> DataFrame:
    """A caller-chosen aggregate of friends per age; the mean by default."""
    return agg_by_key(friends(spark, tables_dir), ["age"], "friends", fn, "num_Friends")


def friends_stream_global_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total friends and number of lines over the whole friends feed."""
    return agg_global(friends(spark, tables_dir),
                      F.sum("friends").cast("bigint").alias("total"),
                      F.count(F.lit(1)).alias("lines"))


def friends_stream_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-age lines joined with friend-name lines on id, with no time
    bound; a single id column and both lines' seq."""
    ages = decoded(spark, tables_dir, "friend_ages", [("id", "int"), ("age", "int"), ("numFriends", "int")])
    names = decoded(spark, tables_dir, "friend_names", FRIEND_NAMES)
    left = ages.where(F.col("id").isNotNull()).select(F.col("seq").alias("age_seq"), "id", "age", "numFriends")
    right = names.where(F.col("id").isNotNull()).select(F.col("seq").alias("name_seq"), "id", "name")
    return left.join(right, "id").select("age_seq", "name_seq", "id", "age", "numFriends", "name")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post lines whose count and storage are readable integers."""
    return decoded(spark, tables_dir, "posts", POSTS).where(
        F.col("count").isNotNull() & F.col("storageUsed").isNotNull())


def posts_running_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final running average storage per post type: total storage over total count."""
    return ratio_of_sums(posts(spark, tables_dir), ["postType"], "storageUsed", "count", "averageStorage")


def sessions_last3_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and maximum of each session's last three measurements, per new one."""
    rows = decoded(spark, tables_dir, "sessions", SESSIONS).where(F.col("value").isNotNull())
    return last_n_stats(rows, "session", "value", "seq", 3)


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each lower-cased ASCII word over the free-text feed."""
    words = lines(spark, tables_dir, "text").select(F.explode(word_tokens("line")).alias("word"))
    return count_by_key(words, ["word"], "count")


# -- event-time watermarks --------------------------------------------------

SECOND_US = 1_000_000


def ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ids lines: time (epoch seconds) and id, both valid INT."""
    rows = decoded(spark, tables_dir, "ids", IDS).where(F.col("time").isNotNull() & F.col("id").isNotNull())
    return rows.withColumn("time", F.timestamp_seconds("time"))


def ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed tick lines: time (epoch milliseconds), symbol and value."""
    rows = decoded(spark, tables_dir, "ticks", TICKS).where(F.col("time").isNotNull() & F.col("value").isNotNull())
    return rows.withColumn("time", times.from_epoch_millis("time"))


def exact_sum(value: str) -> Column:
    """Sum of decimal prices without floating-point drift: summed as exact
    decimals (ten fractional digits), rounded to a double once, so the total
    does not depend on the order rows are added in."""
    return F.sum(F.col(value).cast("decimal(28,10)")).cast("double")


def ids_dedup_forever(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first received row of every id, whatever its lateness."""
    first = pick_by_key(ids(spark, tables_dir).select("id", "time", "seq"), ["id"], [F.col("seq")],
                        largest=False)
    return first.select("id", "time", "seq")


def ids_dedup_within_watermark(spark: SparkSession, tables_dir: str, delay_us: int = 2 * SECOND_US) -> DataFrame:
    """Ids deduplicated only while the first copy is within the watermark."""
    rows = ids(spark, tables_dir).select("seq", "id", "time", "received_at")
    kept = arrival.dedup_within_watermark(rows, "id", "time", "received_at", "seq", delay_us)
    return kept.select("seq", "id", "time")


def ids_late_rows(spark: SparkSession, tables_dir: str, delay_us: int = SECOND_US,
                  side: stores.StoreSpec | None = None) -> DataFrame:
    """Rows of the ids feed a one-second watermark discards, with the watermark
    and how far behind it they were; written to a side table."""
    marked = arrival.with_arrival_watermark(ids(spark, tables_dir), "time", "received_at", delay_us)
    late = arrival.late(marked, "time").select(
        "seq", "id", "time", "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("time")) / SECOND_US).cast("bigint").alias("lag_seconds"))
    side = side or stores.file_stand_in(job_folder(spark, "ids_late_rows"))
    stores.write(late, side)
    return stores.read(spark, side)


def ids_watermark_window_sum(spark: SparkSession, tables_dir: str, delay_us: int = SECOND_US) -> DataFrame:
    """Ids summed per closed two-second window after a one-second watermark;
    bounds as epoch seconds."""
    rows = ids(spark, tables_dir)
    kept = arrival.on_time(arrival.with_arrival_watermark(rows, "time", "received_at", delay_us), "time")
    sums = window_aggregate(kept, "time", "2 seconds", None, [], [F.sum("id").cast("bigint").alias("total")])
    closed = arrival.closed_before(sums, "window_end", rows, "time", delay_us)
    return closed.select(F.unix_seconds("window_start").alias("window_start"),
                         F.unix_seconds("window_end").alias("window_end"), "total")


def ticks_watermark_window_update(spark: SparkSession, tables_dir: str, delay_us: int = 500_000) -> DataFrame:
    """Final tick value sums per ten-second window after a 500 ms watermark."""
    rows = ticks(spark, tables_dir)
    kept = arrival.on_time(arrival.with_arrival_watermark(rows, "time", "received_at", delay_us), "time")
    return window_aggregate(kept, "time", "10 seconds", None, [], [exact_sum("value").alias("total")])


def ticks_symbol_window_totals(spark: SparkSession, tables_dir: str, delay_us: int = 500_000) -> DataFrame:
    """Tick sums and counts per symbol and closed ten-second window."""
    rows = ticks(spark, tables_dir)
    kept = arrival.on_time(arrival.with_arrival_watermark(rows, "time", "received_at", delay_us), "time")
    sums = window_aggregate(kept, "time", "10 seconds", None, ["symbol"],
                            [exact_sum("value").alias("total"), F.count(F.lit(1)).alias("ticks")])
    return arrival.closed_before(sums, "window_end", rows, "time", delay_us)


def activity_sliding_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity quantity over 20-minute windows sliding by 10 minutes, numbered
    from the latest window down."""
    rows = decoded(spark, tables_dir, "activity", ACTIVITY).withColumn(
        "ts", times.datetime_text("timestamp")).where(F.col("ts").isNotNull())
    totals = sliding_sum(rows, "ts", "20 minutes", "10 minutes", [], "qty", "totalQty", "start", "end")
    # One row per window: bounded by the covered time span, not the data size.
    return rank_small(totals, [F.desc("start")], "position")


def sliding_watermark_sum(counter: DataFrame, delay_us: int = 10 * SECOND_US) -> DataFrame:
    """Counter values summed over one-minute windows sliding by ten seconds,
    keeping the windows a ten-second watermark has closed."""
    sums = sliding_sum(counter, "timestamp", "1 minute", "10 seconds", [], "value", "totalValue", "Start", "End")
    return arrival.closed_before(sums, "End", counter, "timestamp", delay_us)


# -- stores -----------------------------------------------------------------

def users_feed_to_wide_column(spark: SparkSession, tables_dir: str, table: stores.StoreSpec | None = None,
                              rejected: stores.StoreSpec | None = None) -> DataFrame:
    """Load pipe-separated user lines into a user table keyed by userid (the
    line with the highest seq wins), quarantine lines without a readable
    userid, and read the table back."""
    rows = decoded(spark, tables_dir, "users", USERS, sep="|")
    base = job_folder(spark, "users_feed_to_wide_column")
    table = table or stores.file_stand_in(f"{base}/users", key=["userid"])
    rejected = rejected or stores.file_stand_in(f"{base}/rejected")
    latest = pick_by_key(rows.where(F.col("userid").isNotNull()), ["userid"], [F.col("seq")])
    stores.write(latest.select(*[n for n, _ in USERS]), table)
    stores.write(rows.where(F.col("userid").isNull()), rejected)
    LOG.info("users feed: %d lines rejected (no readable userid)", stores.read(spark, rejected).count())
    return stores.read(spark, table)


def feed_lines_landing(spark: SparkSession, tables_dir: str, batches: int = 2,
                       trigger: dict | None = None) -> DataFrame:
    """Land every feed line once into a table partitioned by channel.

    The feed is replayed in ``seq`` order in ``batches`` micro-batches.  ``seq`` is
    the table's key: a replay of a line writes the same row again, however late it is.
    """
    prepare(spark)
    base = job_folder(spark, "feed_lines_landing")
    table = stores.file_stand_in(f"{base}/table", key=["seq"], partition=["channel"])

    replay(read_table(spark, tables_dir, "feed_lines"), "seq", base, sinks.store_batches(table), batches, trigger)
    return stores.read(spark, table, FEED_LINES).select("seq", "channel", "line", "received_at")


def friends_total_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total friends per age over the account profiles (read with their
    declared schema), ranked from the highest total down, null totals last,
    ties to the smaller age, null age last."""
    prepare(spark)
    people = read_table(spark, tables_dir, "people")
    totals = sum_by_key(people, ["age"], "friends", "total_friends")
    ranked = rank_global(totals, [F.desc_nulls_last("total_friends"), F.asc_nulls_last("age")], "rank")
    return ranked.select("age", "total_friends", F.col("rank").cast("int").alias("rank"))


# -- reference SQL (DuckDB) ---------------------------------------------------

_FRIENDS = (f"(SELECT seq, received_at, {_int('p[1]')} AS id, p[2] AS name, {_int('p[3]')} AS age, "
            f"{_int('p[4]')} AS friends FROM {_lines('friends')})")
_AGES = (f"(SELECT seq, received_at, {_int('p[1]')} AS id, {_int('p[2]')} AS age, {_int('p[3]')} AS friends "
         f"FROM {_lines('friend_ages')})")
_SECOND = "(epoch_us(received_at) // 1000000)"

FRIENDS_DECODE_SQL = f"SELECT seq, id, name, age, friends FROM {_FRIENDS}"
FRIENDS_SUM_BY_AGE_SQL = f"SELECT age, CAST(sum(friends) AS BIGINT) AS num_Friends FROM {_FRIENDS} GROUP BY age"
FRIENDS_COUNT_BY_NAME_SQL = f"SELECT name, count(*) AS count FROM {_FRIENDS} GROUP BY name"
FRIENDS_MEAN_BY_AGE_SQL = f"SELECT age, avg(friends) AS num_Friends FROM {_FRIENDS} GROUP BY age"
FRIENDS_GLOBAL_SQL = f"SELECT CAST(sum(friends) AS BIGINT) AS total, count(*) AS lines FROM {_FRIENDS}"
FRIENDS_JOIN_SQL = f"""
SELECT a.seq AS age_seq, n.seq AS name_seq, a.id, a.age, a.friends AS numFriends, n.name
FROM {_AGES} a JOIN (SELECT seq, {_int('p[1]')} AS id, p[2] AS name FROM {_lines('friend_names')}) n
  ON a.id = n.id
"""
POSTS_RUNNING_AVERAGE_SQL = f"""
SELECT postType, CAST(sum(s) AS DOUBLE) / CAST(NULLIF(sum(c), 0) AS DOUBLE) AS averageStorage
FROM (SELECT p[1] AS postType, CAST({_int('p[2]')} AS BIGINT) AS c, CAST({_int('p[3]')} AS BIGINT) AS s
      FROM {_lines('posts')}) WHERE c IS NOT NULL AND s IS NOT NULL GROUP BY postType
"""
SESSIONS_LAST3_SQL = f"""
SELECT seq, session, avg, max FROM (
  SELECT seq, session,
         avg(v) OVER w AS avg, max(v) OVER w AS max,
         row_number() OVER (PARTITION BY session ORDER BY seq) AS n
  FROM (SELECT seq, p[1] AS session, {_int('p[2]', 'BIGINT')} AS v FROM {_lines('sessions')}) WHERE v IS NOT NULL
  WINDOW w AS (PARTITION BY session ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
WHERE n >= 3
"""
ARRIVALS_WINDOW_ROWS_SQL = f"""
SELECT {_ts(f'({_SECOND} - i) * 1000000')} AS window_start, {_ts(f'({_SECOND} - i + 10) * 1000000')} AS window_end,
       seq, id, age, friends
FROM {_AGES}, range(10) r(i)
"""
ARRIVALS_WINDOW_COUNT_SQL = f"""
SELECT {_ts('s * 1000000')} AS window_start, {_ts('(s + 10) * 1000000')} AS window_end, count(*) AS count
FROM (SELECT (epoch_us(received_at) // 5000000 - i) * 5 AS s FROM {_lines('friend_ages')}, range(2) r(i))
GROUP BY s
"""
ARRIVALS_WINDOW_SUM_SQL = f"""
SELECT {_ts('s * 1000000')} AS window_start, {_ts('(s + 10) * 1000000')} AS window_end,
       CAST(sum(friends) AS BIGINT) AS total
FROM (SELECT (epoch_us(received_at) // 5000000 - i) * 5 AS s, friends FROM {_AGES}, range(2) r(i))
GROUP BY s
"""
ARRIVALS_SUM_BY_AGE_SQL = f"""
SELECT {_ts('s * 4000000')} AS window_start, {_ts('(s + 1) * 4000000')} AS window_end, age,
       CAST(sum(friends) AS BIGINT) AS total
FROM (SELECT epoch_us(received_at) // 4000000 AS s, age, friends FROM {_AGES}) GROUP BY s, age
"""
ARRIVALS_BATCH_SUM_SQL = f"""
SELECT {_ts(f'{_SECOND} * 1000000')} AS interval_start, age, CAST(sum(friends) AS BIGINT) AS total
FROM {_AGES} GROUP BY 1, 2
"""
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM {_lines('text')})
WHERE word <> '' GROUP BY word
"""
LINES_TO_WORDS_SQL = f"SELECT seq, list_filter(string_split(line, ' '), lambda x: x <> '') AS words FROM {_lines('text')}"
FRIENDS_TOTAL_BY_AGE_SQL = """
SELECT age, total_friends,
       CAST(row_number() OVER (ORDER BY total_friends DESC NULLS LAST, age ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT age, CAST(sum(friends) AS BIGINT) AS total_friends FROM people GROUP BY age)
"""
_IDS = (f"(SELECT seq, received_at, {_ts('CAST(' + _int('p[1]') + ' AS BIGINT) * 1000000')} AS time, {_int('p[2]')} AS id "
        f"FROM {_lines('ids')} WHERE {_int('p[1]')} IS NOT NULL AND {_int('p[2]')} IS NOT NULL)")
_TICKS = (f"(SELECT seq, received_at, {_ts(_int('p[1]', 'BIGINT') + ' * 1000')} AS time, p[2] AS symbol, "
          f"{_dec('p[3]')} AS value FROM {_lines('ticks')} "
          f"WHERE {_int('p[1]', 'BIGINT')} IS NOT NULL AND {_dec('p[3]')} IS NOT NULL)")
IDS_DEDUP_FOREVER_SQL = f"SELECT id, time, seq FROM {_IDS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1"


def _marked(rows: str, delay: str) -> str:
    return prefix_watermark(rows, "time", delay)


IDS_LATE_ROWS_SQL = f"""
SELECT seq, id, time, wm AS watermark, CAST(epoch(wm) - epoch(time) AS BIGINT) AS lag_seconds
FROM {_marked(_IDS, 'INTERVAL 1 SECOND')} WHERE time <= wm
"""
IDS_WINDOW_SUM_SQL = f"""
SELECT s AS window_start, s + 2 AS window_end, CAST(sum(id) AS BIGINT) AS total
FROM (SELECT (epoch_us(time) // 2000000) * 2 AS s, id FROM {_marked(_IDS, 'INTERVAL 1 SECOND')}
      WHERE wm IS NULL OR time > wm)
GROUP BY s HAVING make_timestamp((s + 2) * 1000000) <= (SELECT max(time) FROM {_IDS}) - INTERVAL 1 SECOND
"""
TICKS_WINDOW_UPDATE_SQL = f"""
SELECT {_ts('s * 10000000')} AS window_start, {_ts('(s + 1) * 10000000')} AS window_end,
       CAST(sum(CAST(value AS DECIMAL(28, 10))) AS DOUBLE) AS total
FROM (SELECT epoch_us(time) // 10000000 AS s, value FROM {_marked(_TICKS, 'INTERVAL 500 MILLISECOND')}
      WHERE wm IS NULL OR time > wm)
GROUP BY s
"""
TICKS_SYMBOL_TOTALS_SQL = f"""
SELECT {_ts('s * 10000000')} AS window_start, {_ts('(s + 1) * 10000000')} AS window_end, symbol,
       CAST(sum(CAST(value AS DECIMAL(28, 10))) AS DOUBLE) AS total, count(*) AS ticks
FROM (SELECT epoch_us(time) // 10000000 AS s, symbol, value FROM {_marked(_TICKS, 'INTERVAL 500 MILLISECOND')}
      WHERE wm IS NULL OR time > wm)
GROUP BY s, symbol
HAVING {_ts('(s + 1) * 10000000')} <= (SELECT max(time) FROM {_TICKS}) - INTERVAL 500 MILLISECOND
"""
_ACTIVITY_TS = "(CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') " \
               "THEN try_strptime(p[3], '%Y-%m-%d %H:%M:%S') END)"
ACTIVITY_SLIDING_SQL = f"""
SELECT {_ts('s * 600000000')} AS start, {_ts('(s + 2) * 600000000')} AS "end", CAST(sum(qty) AS BIGINT) AS totalQty,
       CAST(row_number() OVER (ORDER BY s DESC) AS INTEGER) AS position
FROM (SELECT epoch_us({_ACTIVITY_TS}) // 600000000 - i AS s, {_int('p[4]')} AS qty
      FROM {_lines('activity')}, range(2) r(i) WHERE {_ACTIVITY_TS} IS NOT NULL)
GROUP BY s
"""
FEED_EVENT_TIMES_SQL = f"""
SELECT seq, channel, event_time, epoch_ms(event_time) AS epoch_ms FROM (
  SELECT seq, channel,
         CASE channel WHEN 'ids' THEN {_ts(_int('p[1]', 'BIGINT') + ' * 1000000')}
                      WHEN 'ticks' THEN {_ts(_int('p[1]', 'BIGINT') + ' * 1000')}
                      ELSE {_ACTIVITY_TS} END AS event_time
  FROM (SELECT DISTINCT seq, channel, line, string_split(line, ',') AS p FROM feed_lines
        WHERE channel IN ('ids', 'ticks', 'activity')))
"""


def ingest_sharded_feed(spark: SparkSession, shards: str, out: str, checkpoint: str,
                        trigger: dict | None = None) -> DataFrame:
    """Drain a sharded line feed (see :mod:`tidewater.sources.sharded`) into a
    Parquet table of ``(seq, value)``; call again after more files land to
    resume from the checkpoint.  Returns the table."""
    from tidewater.sources import sharded
    with runner.idle_micro_batches(spark, False):
        query = (runner.writer(sharded.read_stream(spark, shards), checkpoint, "append", trigger)
                 .format("parquet").option("path", out).start())
    runner.drain(query, trigger)
    # a line that was sent again lies in several places
    return spark.read.schema(sharded.SCHEMA).parquet(out).dropDuplicates(["seq"])
