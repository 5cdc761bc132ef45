"""Streaming operators over several micro-batches: each batch is landed as a
file and drained by one run of the query, restarted from its checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.streaming import jobs, runner
from tidewater.streaming.state import last_n_stats

T0 = dt.datetime(1970, 1, 1)


def run_batches(spark, scratch, schema, batches, build, mode="append", restart=True):
    """Feed made-up batches to a query and return the rows emitted per
    micro-batch.  With ``restart`` each batch is landed and drained by its own
    run of the query (resuming from the checkpoint); otherwise all batches are
    landed first and one run reads them one file per micro-batch."""
    land, ckpt, emitted = f"{scratch}/land", f"{scratch}/ckpt", []

    def collect(batch, batch_id):
        emitted.append(sorted(tuple(r) for r in batch.collect()))

    def drain():
        stream = build(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land))
        runner.run(stream, ckpt, collect, mode=mode)

    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(land)
        if restart:
            drain()
    if not restart:
        drain()
    return emitted


def secs(n):
    return T0 + dt.timedelta(seconds=n)


W8 = [[(secs(1), 1), (secs(25), 2)], [(secs(2), 4)], [(secs(3), 8), (secs(41), 16)]]


def window_sum(df):
    return jobs.watermarked_window_sum(df, "time", "1 second", "10 seconds", "value").select(
        F.unix_seconds("window_start").alias("s"), "total")


@pytest.mark.parametrize("mode,expected", [
    ("append", [(0, 5), (20, 2)]),
    ("update", [(0, 1), (20, 2), (0, 5), (40, 16)]),
])
def test_watermark_modes_in_one_run(spark, scratch, mode, expected):
    # In one run the watermark set by a batch applies from the batch after next.
    out = run_batches(spark, scratch, "time timestamp, value bigint", W8, window_sum, mode, restart=False)
    assert sorted(r for b in out for r in b) == sorted(expected)


def test_watermark_survives_restart(spark, scratch):
    # A restart resumes the watermark from the checkpoint, so the row at 2 s
    # that arrives after the 25 s row is already late.
    out = run_batches(spark, scratch, "time timestamp, value bigint", W8, window_sum)
    assert sorted(r for b in out for r in b) == [(0, 1), (20, 2)]


def test_watermark_complete_keeps_late_rows(spark, scratch):
    out = run_batches(spark, scratch, "time timestamp, value bigint", W8, window_sum, "complete",
                      restart=False)
    assert out[-1] == [(0, 13), (20, 2), (40, 16)]


def test_window_boundary_needs_watermark_past_end(spark, scratch):
    out = run_batches(spark, scratch, "time timestamp, value bigint", [[(secs(1), 1), (secs(11), 2)]],
                      window_sum)
    assert [r for b in out for r in b] == [(0, 1)]


T1 = [[(secs(1), "a")], [(secs(100), "b")], [(secs(101), "c")], [(secs(102), "a"), (secs(2), "z")]]


def test_dedup_forever(spark, scratch):
    out = run_batches(spark, scratch, "time timestamp, id string", T1,
                      lambda df: jobs.dedup_forever(df, ["id"]).select(F.unix_seconds("time"), "id"))
    assert sorted(r for b in out for r in b) == [(1, "a"), (2, "z"), (100, "b"), (101, "c")]


def test_dedup_within_watermark_lets_key_reappear(spark, scratch):
    out = run_batches(spark, scratch, "time timestamp, id string", T1,
                      lambda df: jobs.dedup_within_watermark(df, ["id"], "time", "2 seconds")
                      .select(F.unix_seconds("time"), "id"))
    assert sorted(r for b in out for r in b) == [(1, "a"), (100, "b"), (101, "c"), (102, "a")]


def test_last_three_stats_state(spark, scratch):
    batches = [[(1, "a", 10), (2, "a", 20), (3, "b", 1)], [(4, "a", 60), (5, "a", 10), (6, "b", 2)]]
    out = run_batches(spark, scratch, "seq bigint, session string, value bigint", batches,
                      lambda df: last_n_stats(df, "session", "value", "seq", 3))
    assert [r for b in out for r in b] == [(4, "a", 30.0, 60), (5, "a", 30.0, 60)]


def test_stream_join_multiplies_and_skips_null_ids(spark, scratch):
    left, right = f"{scratch}/l", f"{scratch}/r"
    seen = []
    for i, (lrows, rrows) in enumerate([([(1,), (1,), (None,)], [(2,), (None,)]), ([(2,)], [(1,)])]):
        spark.createDataFrame(lrows, "id int").write.mode("append").parquet(left)
        spark.createDataFrame(rrows, "id int").write.mode("append").parquet(right)
        joined = jobs.stream_join(spark.readStream.schema("id int").parquet(left),
                                  spark.readStream.schema("id int").parquet(right), "id")
        runner.run(joined, f"{scratch}/ckpt", lambda b, _: seen.extend(r.id for r in b.collect()))
    assert sorted(seen) == [1, 1, 2]


def test_best_seller_stream_emits_each_closed_day_once(spark):
    from tests.conftest import data_dir
    from tidewater.plans import purchases
    streamed = [r.start for r in purchases.purchases_best_seller_streaming(spark, data_dir("sf0.01")).collect()]
    exact = [r.start for r in purchases.purchases_best_seller_stream(spark, data_dir("sf0.01")).collect()]
    assert len(streamed) == len(set(streamed))
    # A micro-batch watermark lags the per-arrival rule, so the days it
    # closes are the same while a few late rows may still be counted.
    assert set(streamed) == set(exact)


def test_trending_stream_ranks_closed_windows_like_the_batch_job(spark):
    from tests.conftest import assert_same_rows, data_dir
    from tidewater.plans import social
    streamed = social.hashtag_trending_stream(spark, data_dir("sf0.01"))
    batch = social.hashtag_trending(spark, data_dir("sf0.01"))
    last = spark.read.parquet(f"{data_dir('sf0.01')}/statuses.parquet").agg(F.max("received_at")).first()[0]
    closed = batch.where(F.col("window_end") <= F.lit(last))
    rows = streamed.collect()
    assert rows
    assert_same_rows(rows, closed.collect())


def test_loads_keep_every_row_however_the_input_is_cut(spark, monkeypatch):
    """One file per micro-batch, in no order of time, gives the same tables."""
    from collections import Counter

    from pyspark.sql.streaming import DataStreamReader

    from tests.conftest import data_dir
    from tidewater.plans import feeds, purchases, weblogs
    jobs = [feeds.feed_lines_landing, purchases.purchases_ingest, weblogs.access_log_to_search_index]
    whole = [Counter(job(spark, data_dir("odd")).collect()) for job in jobs]
    schema = DataStreamReader.schema
    monkeypatch.setattr(DataStreamReader, "schema", lambda self, s: schema(self.option("maxFilesPerTrigger", 1), s))
    for job, rows in zip(jobs, whole, strict=True):
        assert Counter(job(spark, data_dir("odd")).collect()) == rows
    lines = spark.read.parquet(data_dir("odd") + "/feed_lines.parquet")
    assert sum(whole[0].values()) == lines.select("seq").distinct().count()


def test_a_processing_time_trigger_ends_with_its_input(spark):
    from tests.conftest import data_dir
    from tidewater.plans import feeds
    landed = feeds.feed_lines_landing(spark, data_dir("odd"), trigger={"processingTime": "1 second"})
    assert landed.count() == feeds.feed_lines_landing(spark, data_dir("odd")).count()


def test_window_sums_over_micro_batches(spark, scratch):
    import datetime as dt

    from tidewater.sources import stores
    from tidewater.streaming.watermark import WindowSums
    sums = WindowSums(stores.file_stand_in(scratch + "/state"), "10 seconds", 1_000_000, "bigint")

    def advance(batch, rows):
        at = [(dt.datetime(2026, 3, 1, 0, 0, t), dt.datetime(2026, 3, 1, 1, 0, a), v) for t, a, v in rows]
        found = sums.advance(spark.createDataFrame(at, "time timestamp, received_at timestamp, value int"), batch)
        return sorted((r.window_start.second, r.total, r.changed, r.closed) for r in found.collect())

    assert advance(0, [(1, 0, 1), (9, 1, 2), (7, 2, 4)]) == [(0, 3, True, False)]  # 7 is late behind 9
    second = [(8, 3, 8), (9, 3, 16), (12, 4, 32)]  # 8 is at the watermark of the first batch
    assert advance(1, second) == [(0, 19, True, True), (10, 32, True, False)]
    assert advance(1, second) == [(0, 19, True, True), (10, 32, True, False)]  # a retry adds nothing
    assert advance(2, []) == [(10, 32, False, False)]
    assert advance(3, [(9, 5, 64), (21, 6, 128)]) == [(10, 32, False, True), (20, 128, True, False)]
