"""Online purchases: ingestion, current versions, daily and sliding totals,
best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.dedup import latest_with_versions, pick_by_key
from tidewater.operators.windows import sliding_sum, window_aggregate, winner_per_window
from tidewater.session import job_folder, prepare
from tidewater.sources import landing, stores
from tidewater.sources.replay import replay
from tidewater.streaming import runner, sinks
from tidewater.streaming.watermark import WindowSums
from tidewater.tables import PURCHASES, read_table

HOUR_US = 3_600_000_000

#: Version order of a purchase id: latest arrival, then larger quantity, later
#: time and larger item name (nulls lowest).
VERSION_ORDER = ["received_at", "quantity", "time", "item"]


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "purchases")


def daily_item_totals(rows: DataFrame) -> DataFrame:
    """Quantity per UTC day and item (works on streams and tables)."""
    return window_aggregate(rows.where(F.col("time").isNotNull()), "time", "1 day", None, ["item"],
                            [F.sum("quantity").cast("bigint").alias("qty")], "start", "end")


def purchases_item_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity purchased per calendar day and item."""
    return daily_item_totals(purchases(spark, tables_dir))


def purchases_daily_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity per UTC day over all received purchases."""
    rows = purchases(spark, tables_dir).where(F.col("time").isNotNull())
    return window_aggregate(rows, "time", "1 day", None, [],
                            [F.sum("quantity").cast("bigint").alias("totalQuantity")], "start", "end")


def purchases_sliding_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total quantity over every 24-hour window starting on a whole hour."""
    rows = purchases(spark, tables_dir)
    return sliding_sum(rows, "time", "24 hours", "1 hour", [], "quantity", "totalQuantity",
                       "start", "end")


def purchases_daily_best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item with the largest quantity of every UTC day."""
    rows = purchases(spark, tables_dir).where(F.col("item").isNotNull())
    return winner_per_window(daily_item_totals(rows), ["start", "end"], "item", "qty")


def purchases_sliding_best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item with the largest quantity of every 24-hour window, hourly."""
    rows = purchases(spark, tables_dir).where(F.col("item").isNotNull())
    totals = sliding_sum(rows, "time", "24 hours", "1 hour", ["item"], "quantity", "qty", "start", "end")
    return winner_per_window(totals, ["start", "end"], "item", "qty")


def purchases_latest_by_id(spark: SparkSession, tables_dir: str, current: stores.StoreSpec | None = None
                           ) -> DataFrame:
    """Current table: the latest version of every purchase id.

    Each run appends the latest rows as a new write; reads resolve the
    latest version per id, so re-running on the same input leaves the
    table's content unchanged.  The table is read back as the result.
    """
    rows = purchases(spark, tables_dir)
    latest = latest_with_versions(rows, ["id"], [F.col(c) for c in VERSION_ORDER])
    current = current or stores.file_stand_in(job_folder(spark, "purchases_latest_by_id"), key=["id"])
    stores.write(latest, current)
    return stores.read(spark, current)


def normalised_item(item: str = "item"):
    """Item names compared loosely: surrounding white space trimmed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(item), r"(?U)^\s+|\s+$", ""))


def purchases_clean_daily_best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily best seller over the latest version of each purchase, with item
    names matched regardless of case and surrounding spaces."""
    rows = purchases(spark, tables_dir)
    latest = pick_by_key(rows, ["id"], [F.col(c) for c in VERSION_ORDER])
    clean = (latest.where(F.col("time").isNotNull() & F.col("item").isNotNull()
                          & F.col("quantity").isNotNull())
             .withColumn("item", normalised_item()))
    return winner_per_window(daily_item_totals(clean), ["start", "end"], "item", "qty")


def purchases_best_seller_stream(spark: SparkSession, tables_dir: str, delay_us: int = HOUR_US,
                                 table: stores.StoreSpec | None = None, batches: int = 3) -> DataFrame:
    """The best-selling item of each day, delivered once, when purchases more than
    ``delay_us`` behind the newest one can no longer reach the day.

    Purchases are replayed in arrival order; the items' totals of open days pass
    from one micro-batch to the next.  Returns the table that the days are
    written to.
    """
    base = job_folder(spark, "purchases_best_seller_stream")
    table = table or stores.file_stand_in(f"{base}/best-sellers", key=["start"])
    days = WindowSums(stores.file_stand_in(f"{base}/open-days"), "1 day", delay_us, "bigint", ("item",))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        sold = F.when(F.col("item").isNotNull(), F.col("quantity"))
        totals = days.advance(batch.withColumn("value", sold), batch_id).where("closed").select(
            F.col("window_start").alias("start"), F.col("window_end").alias("end"), "item", F.col("total").alias("qty"))
        stores.write(winner_per_window(totals, ["start", "end"], "item", "qty"), table, batch_id)

    replay(purchases(spark, tables_dir), "received_at", base, deliver, batches)
    return stores.read(spark, table, "start TIMESTAMP, end TIMESTAMP, item STRING, qty BIGINT")


def purchases_ingest(spark: SparkSession, tables_dir: str, batches: int = 2) -> DataFrame:
    """Stream landed purchases into a purchase table, quarantining rows that
    lack time, item or quantity.

    The whole row is the table's key, so that an exact resend writes the same row
    again, however late it is.  Arrivals are replayed in order in ``batches``
    micro-batches.  Returns the stored purchase table.
    """
    prepare(spark)
    base = job_folder(spark, "purchases_ingest")
    whole_row = ["id", "time", "item", "quantity", "received_at"]
    good = stores.file_stand_in(f"{base}/purchases", key=whole_row)
    rejected = stores.file_stand_in(f"{base}/quarantine", key=whole_row)
    accept = F.col("time").isNotNull() & F.col("item").isNotNull() & F.col("quantity").isNotNull()

    replay(purchases(spark, tables_dir), "received_at", base, sinks.split_batches(accept, good, rejected), batches)
    return stores.read(spark, good, PURCHASES)


def purchases_to_search_index(spark: SparkSession, tables_dir: str, index: stores.StoreSpec | None = None,
                              batches: int = 2) -> DataFrame:
    """Stream purchases into a search index with the purchase id as document
    id, so a later write of an id replaces the earlier document.  Within a
    micro-batch the latest arrival of an id is written."""
    prepare(spark)
    base = job_folder(spark, "purchases_to_search_index")
    index = index or stores.file_stand_in(f"{base}/index", key=["id"])

    def latest_in_batch(batch: DataFrame) -> DataFrame:
        return pick_by_key(batch, ["id"], [F.col("received_at")])

    replay(purchases(spark, tables_dir), "received_at", base, sinks.store_batches(index, latest_in_batch), batches)
    return stores.read(spark, index, PURCHASES, [F.col("received_at")])


# -- reference SQL (DuckDB) ---------------------------------------------------

_DAY = "CAST(date_trunc('day', time AT TIME ZONE 'UTC') AS TIMESTAMP)"
_HOUR_STARTS = ("CAST(date_trunc('hour', time AT TIME ZONE 'UTC') AS TIMESTAMP) - i * INTERVAL 1 HOUR")
_LATEST = ("(SELECT * FROM purchases QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, "
           "quantity DESC NULLS LAST, time DESC NULLS LAST, item DESC NULLS LAST) = 1)")

DAILY_TOTAL_SQL = f"""
SELECT {_DAY} AS start, {_DAY} + INTERVAL 1 DAY AS "end", CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM purchases WHERE time IS NOT NULL GROUP BY 1, 2
"""

SLIDING_TOTAL_SQL = f"""
SELECT {_HOUR_STARTS} AS start, {_HOUR_STARTS} + INTERVAL 24 HOUR AS "end",
       CAST(sum(quantity) AS BIGINT) AS totalQuantity
FROM purchases, range(24) r(i) WHERE time IS NOT NULL GROUP BY 1, 2
"""

ITEM_DAILY_TOTALS_SQL = f"""
SELECT {_DAY} AS start, {_DAY} + INTERVAL 1 DAY AS "end", item, CAST(sum(quantity) AS BIGINT) AS qty
FROM purchases WHERE time IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_BEST_SELLER_SQL = f"""
SELECT * FROM (
  SELECT {_DAY} AS start, {_DAY} + INTERVAL 1 DAY AS "end", item, CAST(sum(quantity) AS BIGINT) AS qty
  FROM purchases WHERE time IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2, 3)
WHERE qty IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY start ORDER BY qty DESC, item) = 1
"""

SLIDING_BEST_SELLER_SQL = f"""
SELECT * FROM (
  SELECT {_HOUR_STARTS} AS start, {_HOUR_STARTS} + INTERVAL 24 HOUR AS "end", item,
         CAST(sum(quantity) AS BIGINT) AS qty
  FROM purchases, range(24) r(i) WHERE time IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2, 3)
WHERE qty IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY start ORDER BY qty DESC, item) = 1
"""

LATEST_BY_ID_SQL = """
SELECT id, time AT TIME ZONE 'UTC' AS time, item, quantity, received_at AT TIME ZONE 'UTC' AS received_at,
       versions
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM (SELECT DISTINCT * FROM purchases))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, quantity DESC NULLS LAST,
                           time DESC NULLS LAST, item DESC NULLS LAST) = 1
"""

CLEAN_DAILY_BEST_SELLER_SQL = f"""
SELECT * FROM (
  SELECT {_DAY} AS start, {_DAY} + INTERVAL 1 DAY AS "end",
         lower(regexp_replace(item, '^\\s+|\\s+$', '', 'g')) AS item, CAST(sum(quantity) AS BIGINT) AS qty
  FROM {_LATEST} WHERE time IS NOT NULL AND item IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY row_number() OVER (PARTITION BY start ORDER BY qty DESC, item) = 1
"""

BEST_SELLER_STREAM_SQL = f"""
WITH r AS (SELECT time AT TIME ZONE 'UTC' AS t, item, quantity, received_at FROM purchases),
m AS (SELECT received_at, max(gmax) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 1 HOUR AS wm
      FROM (SELECT received_at, max(t) AS gmax FROM r GROUP BY 1)),
kept AS (SELECT r.* FROM r JOIN m USING (received_at) WHERE m.wm IS NULL OR r.t > m.wm),
totals AS (SELECT CAST(date_trunc('day', t) AS TIMESTAMP) AS start, item, CAST(sum(quantity) AS BIGINT) AS qty
           FROM kept WHERE t IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2)
SELECT start, start + INTERVAL 1 DAY AS "end", item, qty FROM totals
WHERE qty IS NOT NULL AND start + INTERVAL 1 DAY <= (SELECT max(t) FROM r) - INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY start ORDER BY qty DESC, item) = 1
"""


def best_sellers_stream(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Streaming best seller per UTC day: a watermark on purchase time, daily
    item totals, then the winner per day, in append mode, so each day is
    emitted once, after the watermark has passed its end."""
    rows = stream.where(F.col("time").isNotNull() & F.col("item").isNotNull()).withWatermark("time", delay)
    totals = (rows.groupBy(F.window("time", "1 day").alias("day"), "item")
              .agg(F.sum("quantity").cast("bigint").alias("qty"))
              .where(F.col("qty").isNotNull()))
    best = F.min(F.struct((-F.col("qty")).alias("_neg"), F.col("item").alias("_item")))
    # The window column keeps the event-time watermark, so the second
    # aggregation is also finalised per closed day.
    return (totals.groupBy(F.col("day")).agg(best.alias("_best"))
            .select(F.col("day.start").alias("start"), F.col("day.end").alias("end"),
                    F.col("_best._item").alias("item"), (-F.col("_best._neg")).alias("qty")))


def purchases_best_seller_streaming(spark: SparkSession, tables_dir: str, delay: str = "1 hour",
                                    table: stores.StoreSpec | None = None, batches: int = 3) -> DataFrame:
    """Replay stored purchases through :func:`best_sellers_stream` in arrival
    order, restarting from the checkpoint between landings, into a table keyed
    by day (a day re-emitted after a failure replaces itself)."""
    prepare(spark)
    base = job_folder(spark, "purchases_best_seller_streaming")
    land, ckpt = f"{base}/landing", f"{base}/checkpoint"
    table = table or stores.file_stand_in(f"{base}/days", key=["start"])

    def consume(_: int) -> None:
        stream = spark.readStream.schema(PURCHASES).parquet(land)
        runner.run(best_sellers_stream(stream, delay), ckpt, sinks.store_batches(table))

    landing.replay(purchases(spark, tables_dir), land, "received_at", batches, consume)
    return stores.read(spark, table, "start TIMESTAMP, end TIMESTAMP, item STRING, qty BIGINT")


def purchases_late_arrivals(spark: SparkSession, tables_dir: str, delay_us: int = HOUR_US) -> DataFrame:
    """Lateness profile per UTC day of purchase time: rows, rows arriving
    more than ``delay`` after their time, and the largest lateness in
    seconds.  It shows how long a watermark must wait to keep a day whole."""
    rows = purchases(spark, tables_dir).where(F.col("time").isNotNull())
    lag_us = F.unix_micros("received_at") - F.unix_micros("time")
    return (rows.groupBy(F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(lag_us > delay_us, 1)).alias("late_rows"),
                 F.floor(F.max(lag_us) / 1_000_000).cast("bigint").alias("max_lag_seconds")))


LATE_ARRIVALS_SQL = """
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(time) > 3600000000) AS late_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us(time)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM purchases WHERE time IS NOT NULL GROUP BY 1
"""


def purchases_item_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change of each item's purchased quantity: per item and
    ISO week (Monday start, UTC) the quantity, the previous week's quantity
    (null when the item sold nothing that week) and the difference.

    Weekly totals are aggregated first (map-side partials, so a best-selling
    item costs one partial row per task); the previous week is then found by
    joining the weekly table with itself shifted by seven days, which keeps
    every item's weeks independent of how many weeks it has.
    """
    rows = purchases(spark, tables_dir).where(F.col("time").isNotNull() & F.col("item").isNotNull())
    weekly = (rows.groupBy("item", F.date_trunc("week", "time").alias("week_start"))
              .agg(F.sum("quantity").cast("bigint").alias("qty")))
    previous = weekly.select("item", (F.col("week_start") + F.expr("INTERVAL 7 DAYS")).alias("week_start"),
                             F.col("qty").alias("previous_qty"))
    return (weekly.join(previous, ["item", "week_start"], "left")
            .select("item", "week_start", "qty", "previous_qty",
                    (F.col("qty") - F.col("previous_qty")).alias("change")))


ITEM_TREND_SQL = """
WITH w AS (SELECT item, date_trunc('week', time AT TIME ZONE 'UTC') AS week_start,
                  CAST(sum(quantity) AS BIGINT) AS qty
           FROM purchases WHERE time IS NOT NULL AND item IS NOT NULL GROUP BY 1, 2)
SELECT w.item, CAST(w.week_start AS TIMESTAMP) AS week_start, w.qty, p.qty AS previous_qty,
       w.qty - p.qty AS change
FROM w LEFT JOIN w p ON p.item = w.item AND p.week_start + INTERVAL 7 DAY = w.week_start
"""
