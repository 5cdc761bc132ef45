"""Web access logs carried on a message log: decoding, parsing, indexing and
traffic reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import weblog
from tidewater.functions.text import utf8_text
from tidewater.operators.aggregates import count_by_key
from tidewater.operators.layout import spread
from tidewater.operators.sessions import gap_sessions
from tidewater.operators.windows import busiest_span, top_k_per_group
from tidewater.session import ensure_checkpoint_dir, job_folder, prepare
from tidewater.sources import messages, stores
from tidewater.sources.replay import replay
from tidewater.streaming import sinks
from tidewater.tables import read_table

KEY = list(messages.RECORD_KEY)


def lines(spark: SparkSession, tables_dir: str, assign: Mapping[str, Sequence[int]] | None = None,
          subscribe: Sequence[str] | None = None, spread_rows: bool = True) -> DataFrame:
    """Message-log records with the payload decoded as ``line``.

    Re-read copies of a record (same topic, partition and offset) are still
    present: jobs project what they need first and drop copies afterwards
    with :func:`once`, so the shuffle that removes copies carries a few small
    columns rather than whole log lines.  ``spread_rows`` deals a small input
    over all cores before the parsing (see :func:`spread`).
    """
    prepare(spark)
    raw = messages.select_partitions(read_table(spark, tables_dir, "log_messages"), assign, subscribe)
    decoded = raw.select(*KEY, utf8_text("value").alias("line"))
    return spread(decoded) if spread_rows else decoded


def once(df: DataFrame) -> DataFrame:
    """One row per record position (copies of a record are identical)."""
    return df.dropDuplicates(KEY)


def records(spark: SparkSession, tables_dir: str, assign=None, subscribe=None) -> DataFrame:
    """Distinct records with their decoded line (the copy-removing shuffle
    already spreads the rows over all tasks)."""
    return once(lines(spark, tables_dir, assign, subscribe, spread_rows=False))


def with_parts(recs: DataFrame) -> DataFrame:
    """Add ``_parts``, the combined-format fields of ``line`` (null when the
    line is not well-formed), computed once per record."""
    return recs.withColumn("_parts", weblog.combined_parts("line"))


def parse_documents(recs: DataFrame) -> DataFrame:
    """Index documents of well-formed combined lines: user, request, status
    and the zoned time as an instant; other lines give nulls."""
    parts = F.col("_parts")
    return with_parts(recs).select(
        *KEY,
        weblog.part(parts, "status").try_cast("int").alias("status"),
        weblog.part(parts, "user").alias("user"),
        weblog.part(parts, "request").alias("request"),
        weblog.log_time(weblog.part(parts, "time")).alias("dateTime"),
    )


def messages_payload_text(spark: SparkSession, tables_dir: str, assign=None, subscribe=None) -> DataFrame:
    """Each record's position and its payload as UTF-8 text.

    The message log is replayed in broker-time order in two micro-batches.  ``assign`` names partitions by topic, ``subscribe`` topics.
    """
    prepare(spark)
    base = job_folder(spark, "messages_payload_text")
    texts = stores.file_stand_in(f"{base}/texts", key=KEY)

    records = messages.select_partitions(read_table(spark, tables_dir, "log_messages"), assign, subscribe)
    replay(records, "timestamp", base, sinks.store_batches(texts, messages.payload_text))
    return stores.read(spark, texts).select(*KEY, "value_text")


def log_first_match_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields found by the first match of their own pattern anywhere in the
    line, with 'unknown' where a pattern does not match."""
    fields = weblog.with_first_match_fields(records(spark, tables_dir), "line")
    return fields.select(*KEY, "user", "dateTime", "request", "agent", "status")


def log_combined_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine fields of well-formed combined-format lines."""
    recs = with_parts(records(spark, tables_dir))
    return recs.select(*KEY, *[weblog.part("_parts", n).alias(n) for n in weblog.COMBINED_FIELDS])


def log_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bracketed log time as an instant, epoch milliseconds and UTC date."""
    ts = weblog.log_time(weblog.bracketed_time("line"))
    return (once(lines(spark, tables_dir).select(*KEY, ts.alias("ts")))
            .select(*KEY, "ts", F.unix_millis("ts").alias("millis"), F.to_date("ts").alias("day")))


def access_log_to_search_index(spark: SparkSession, tables_dir: str, index: stores.StoreSpec | None = None,
                               batches: int = 2) -> DataFrame:
    """Stream the message log into a search index of parsed documents.

    The log is replayed in broker-time order in ``batches`` micro-batches.  A document's id is its record's
    position (topic, partition and offset), so that copies and retries write
    the same document again, however late they are.  Returns the documents.
    """
    prepare(spark)
    base = job_folder(spark, "access_log_to_search_index")
    index = index or stores.file_stand_in(f"{base}/index", key=["document_id"])

    def documents(batch: DataFrame) -> DataFrame:
        parsed = parse_documents(spread(batch.withColumn("line", utf8_text("value"))))
        return parsed.withColumn("document_id", F.concat_ws("-", *KEY))

    replay(read_table(spark, tables_dir, "log_messages"), "timestamp", base, sinks.store_batches(index, documents),
           batches)
    return stores.read(spark, index).select(*KEY, "status", "user", "request", "dateTime")


def access_log_dedup_records(spark: SparkSession, tables_dir: str, out: stores.StoreSpec | None = None
                             ) -> DataFrame:
    """Collapse replays and producer retries: records equal in (topic, key,
    value) are one message, represented by its earliest copy.

    Re-read copies of a record collapse first, then each message keeps its
    earliest copy and counts its distinct records.  Both steps combine rows
    before they shuffle, so that a message repeated everywhere does not meet in
    one task.  The result is written to a table and read back.
    """
    prepare(spark)
    message = ["topic", "key", "value"]
    raw = read_table(spark, tables_dir, "log_messages").where(F.col("value").isNotNull())
    records_once = raw.groupBy(*message, "partition", "offset").agg(F.min("timestamp").alias("timestamp"))
    pos = F.struct("timestamp", "partition", "offset")
    grouped = records_once.groupBy(*message).agg(F.min(pos).alias("_first"), F.count(F.lit(1)).alias("copies"))
    result = grouped.select(
        "topic", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
        F.col("_first.timestamp").alias("timestamp"), utf8_text("value").alias("line"), "copies")
    out = out or stores.file_stand_in(job_folder(spark, "access_log_dedup_records"))
    stores.write(result, out)
    return stores.read(spark, out)


def well_formed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record position, status and time of well-formed lines with a readable
    time, one row per record.

    The validity filter comes after the copy-removing aggregate on purpose:
    placed right after the parsing projection, the optimizer would push it
    below and run the line regex once more per row.
    """
    docs = once(parse_documents(lines(spark, tables_dir)).select(*KEY, "status", "dateTime"))
    return docs.where(F.col("status").isNotNull() & F.col("dateTime").isNotNull())


def access_log_status_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC minute of log time and status code."""
    docs = well_formed(spark, tables_dir)
    return (count_by_key(docs.withColumn("minute_start", F.date_trunc("minute", "dateTime")),
                         ["minute_start", "status"], "requests"))


def request_path(request: Column) -> Column:
    """The request's second space-separated token, cut before the first '?'."""
    second = F.get(F.split(request, " ", -1), F.lit(1))
    return F.split(second, r"\?", 2)[0]


def access_log_top_paths_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested paths of each UTC day."""
    docs = parse_documents(lines(spark, tables_dir))
    paths = once(docs.select(*KEY, F.to_date("dateTime").alias("day"),
                             request_path(F.col("request")).alias("path")))
    paths = paths.where(F.col("day").isNotNull() & F.col("path").isNotNull())
    counts = count_by_key(paths, ["day", "path"], "requests")
    ranked = top_k_per_group(counts, ["day"], [F.desc("requests"), F.asc("path")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "path", "requests")


def access_log_client_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes sent and share of all well-formed requests per client
    address.

    The per-address table (one row per address, small next to the log) is
    materialised once with a reliable checkpoint; the total and the shares
    are both read from it, so the log is parsed a single time.
    """
    recs = with_parts(lines(spark, tables_dir))
    fields = recs.select(*KEY, weblog.part("_parts", "ip").alias("ip"), weblog.part("_parts", "bytes").alias("bytes"))
    fields = once(fields).where(F.col("ip").isNotNull())
    sent = F.when(F.col("bytes").rlike("^[0-9]+$"), F.col("bytes").try_cast("bigint")).otherwise(F.lit(0))
    per_ip = fields.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"),
                                      F.sum(F.coalesce(sent, F.lit(0))).cast("bigint").alias("bytes_sent"))
    ensure_checkpoint_dir(spark)
    per_ip = per_ip.checkpoint(eager=True)
    total = per_ip.agg(F.sum("requests")).scalar()
    return per_ip.withColumn("share", F.col("requests") / total)


def access_log_error_rate_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, server errors (5xx) and their ratio per UTC hour."""
    docs = well_formed(spark, tables_dir)
    hourly = docs.groupBy(F.date_trunc("hour", "dateTime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"))
    return hourly.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def distinct_clients_hourly(parsed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct client addresses per hour (HyperLogLog++ with
    relative standard deviation ``rsd``) over rows with both an ``ip`` and a
    time ``ts``; works on streams and tables.  Validity is applied inside the
    aggregate, so the parsing projection is not evaluated twice."""
    valid = F.col("ip").isNotNull() & F.col("ts").isNotNull()
    hourly = (parsed.groupBy(F.date_trunc("hour", "ts").alias("hour_start"))
              .agg(F.approx_count_distinct(F.when(valid, F.col("ip")), rsd).alias("clients"),
                   F.count(F.when(valid, 1)).alias("_lines")))
    return hourly.where(F.col("_lines") > 0).drop("_lines")


def access_log_distinct_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct client addresses per UTC hour of log time.
    A distinct count is insensitive to re-read copies, so none are removed."""
    recs = with_parts(lines(spark, tables_dir))
    parsed = recs.select(weblog.part("_parts", "ip").alias("ip"),
                         weblog.log_time(weblog.bracketed_time("line")).alias("ts"))
    return distinct_clients_hourly(parsed)


def access_log_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits per client address: requests of an address separated by more
    than ``gap_minutes`` of log time start a new session.  One row per
    session with its start and end, request count and bytes sent.

    A hot address (a crawler) is summed map-side, see
    :func:`tidewater.operators.sessions.gap_sessions`.
    """
    parts = F.col("_parts")
    recs = with_parts(lines(spark, tables_dir)).select(
        *KEY, weblog.part(parts, "ip").alias("ip"),
        weblog.log_time(weblog.part(parts, "time")).alias("ts"),
        weblog.part(parts, "bytes").alias("bytes"))
    hits = once(recs).where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    sent = F.when(F.col("bytes").rlike("^[0-9]+$"), F.col("bytes").try_cast("bigint"))
    return gap_sessions(hits, "ip", "ts", gap_minutes * 60 * 1_000_000, {
        "requests": F.lit(1), "bytes_sent": F.coalesce(sent, F.lit(0))})


def access_log_checkout_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, how many clients requested an item page, then the cart, then
    the checkout, in this order.

    Log times are whole seconds, so a client has at most 86,400 cart times a day;
    these, the first item request and the last checkout request are all that has
    to be known of it.  They are combined in every task before the shuffle, a
    crawler's millions of requests included, and repeated records change none of
    them.
    """
    parts = F.col("_parts")
    hits = with_parts(lines(spark, tables_dir)).select(
        weblog.part(parts, "ip").alias("ip"), weblog.log_time(weblog.part(parts, "time")).alias("ts"),
        request_path(weblog.part(parts, "request")).alias("path"))
    path, second = F.col("path"), F.unix_seconds("ts")
    clients = hits.groupBy(F.to_date("ts").alias("day"), "ip").agg(
        F.min(F.when(path.startswith("/item/"), second)).alias("item"),
        F.collect_set(F.when(path == "/cart", second)).alias("carts"),
        F.max(F.when(path == "/checkout", second)).alias("checkout"), F.count("ts").alias("hits"))
    cart = F.array_min(F.filter("carts", lambda at: at >= F.col("item")))
    reached = clients.where("hits > 0").withColumn("cart", cart)
    return reached.groupBy("day").agg(
        F.count("item").alias("item_clients"), F.count("cart").alias("cart_clients"),
        F.count(F.when(F.col("checkout") >= F.col("cart"), 1)).alias("checkout_clients"))


def access_log_peak_rates(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """The most requests each client address sent within any ``seconds`` of log
    time, and when that span first began, for setting rate limits."""
    parts = F.col("_parts")
    recs = with_parts(lines(spark, tables_dir)).select(
        *KEY, weblog.part(parts, "ip").alias("ip"), weblog.log_time(weblog.part(parts, "time")).alias("ts"))
    hits = once(recs).where(F.col("ip").isNotNull() & F.col("ts").isNotNull())
    return busiest_span(hits, "ip", "ts", seconds).select(
        "ip", F.col("peak").alias("peak_requests"), F.col("start").alias("peak_start"))
