"""Operators on small made-up tables, including odd rows, checked against
brute force; plus plan checks (pushdown, pruning, no Python evaluation)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tidewater.functions.records import to_json_object
from tidewater.functions.text import word_tokens
from tidewater.operators import arrival, windows
from tidewater.operators.aggregates import rank_global
from tidewater.operators.dedup import pick_by_key
from tidewater.operators.sequences import last_n_stats
from tidewater.operators.sessions import gap_sessions
from tidewater.operators.windows import sliding_sum, winner_per_window
from tidewater.plans import purchases, social

T0 = dt.datetime(2026, 3, 1)


def at(sec):
    return T0 + dt.timedelta(seconds=sec)


def test_winner_ties_go_to_smallest_item(spark):
    rows = spark.createDataFrame([(1, "b", 2), (1, "b", 3), (1, "a", 5), (1, "c", 4), (2, None, 9), (2, "d", None)],
                                 "w int, item string, qty bigint")
    totals = rows.groupBy("w", "item").agg(F.sum("qty").alias("qty"))
    got = {tuple(r) for r in winner_per_window(totals, ["w"], "item", "qty").collect()}
    assert got == {(1, "a", 5), (2, None, 9)}


def test_rank_global_matches_sort(spark):
    vals = [(i, (i * 37) % 11 if i % 7 else None) for i in range(200)]
    df = spark.createDataFrame(vals, "k bigint, v int")
    got = {r.k: r.rank for r in rank_global(df, [F.desc_nulls_last("v"), F.asc("k")], "rank", 5).collect()}
    order = sorted(vals, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(order)}


def test_pick_by_key_nulls_lowest(spark):
    df = spark.createDataFrame([("x", 1, None), ("x", 1, 5), ("x", None, 9), ("y", None, None)],
                               "id string, a int, b int")
    got = {r.id: (r.a, r.b) for r in pick_by_key(df, ["id"], [F.col("a"), F.col("b")]).collect()}
    assert got == {"x": (1, 5), "y": (None, None)}


def brute_sliding(rows, size, slide):
    out = {}
    for t, v in rows:
        if t is None:
            continue
        s = (t // slide) * slide
        while s > t - size:
            cur = out.get(s, ("none",))
            if v is not None:
                out[s] = (v if cur == ("none",) or cur is None else cur + v)
            elif s not in out:
                out[s] = None
            s -= slide
    return {k: (None if v == ("none",) else v) for k, v in out.items()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 400)), st.one_of(st.none(), st.integers(-5, 50))),
                max_size=30))
def test_sliding_sum_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(None if t is None else at(t), v) for t, v in rows], "ts timestamp, v int")
    got = {int((r.window_start - T0).total_seconds()): r.total
           for r in sliding_sum(df, "ts", "60 seconds", "20 seconds", [], "v", "total").collect()}
    base = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    want = {s - base: v for s, v in brute_sliding([(None if t is None else base + t, v) for t, v in rows],
                                                  60, 20).items()}
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 100)), min_size=1, max_size=25))
def test_arrival_watermark_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, at(a), at(e)) for i, (a, e) in enumerate(rows)],
                               "i int, arrived timestamp, event timestamp")
    got = {r.i: r.watermark for r in arrival.with_arrival_watermark(
        df, "event", "arrived", 3_000_000, bucket_us=7_000_000).collect()}
    for i, (a, e) in enumerate(rows):
        earlier = [e2 for a2, e2 in rows if a2 < a]
        assert got[i] == (at(max(earlier) - 3) if earlier else None)


def test_text_golden_cases(spark):
    # Made-up post text and free text.
    df = spark.createDataFrame([(1, "#a #A #a, x#b #"), (2, None)], "id bigint, text string")
    assert [r.tag for r in social.hashtags(df).orderBy("position").collect()] == ["#a", "#A", "#a,", "#"]
    words = spark.createDataFrame([(", To be; to café",)], "line string").select(F.explode(word_tokens("line")))
    assert sorted(r[0] for r in words.collect()) == ["be", "caf", "to", "to"]
    js = spark.createDataFrame([(1, None)], "a int, b string").select(to_json_object(["a", "b"]).alias("j"))
    assert js.first().j == '{"a":1}'


def test_avg_length_truncates(spark):
    df = spark.createDataFrame([(1, "abc", at(0)), (2, "abcd", at(0))],
                               "id bigint, text string, received_at timestamp")
    sums = df.groupBy().agg((F.sum(F.length("text")) / F.count(F.lit(1))).cast("bigint").alias("a"))
    assert sums.first().a == 3


def plan_text(df):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_best_seller_prunes_and_pushes_down(spark):
    plan = plan_text(purchases.purchases_daily_best_seller(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(item), IsNotNull(time)]" in plan
    assert "ReadSchema: struct<time:timestamp,item:string,quantity:int>" in plan
    assert "Python" not in plan


def test_batch_jobs_stay_on_the_jvm(spark):
    for job in (purchases.purchases_sliding_best_seller, social.hashtag_trending, social.follower_counts):
        assert "Python" not in plan_text(job(spark, data_dir("sf0.01")))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "", None]), st.integers(-9, 99)),
                max_size=60), st.integers(1, 4), st.integers(1, 9))
def test_last_n_stats_over_blocks(spark, rows, n, block):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq bigint, session string, value bigint")
    before, want = {}, []
    for i, (k, v) in enumerate(rows):
        last = before[k] = [*before.get(k, []), v][-n:]
        if len(last) == n:
            want.append((i, k, sum(last) / n, max(last)))
    assert_same_rows(last_n_stats(df, "session", "value", "seq", n, block).collect(), want)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.sampled_from([7, 7, 7, 1, 2]), st.integers(-3, 40)),
                min_size=1, max_size=50), st.integers(1, 7))
def test_bounded_dedup_over_range_partitions(spark, rows, parts):
    df = spark.createDataFrame([(i, k, at(a), at(a + lag)) for i, (a, k, lag) in enumerate(rows)],
                               "seq bigint, id int, received_at timestamp, time timestamp")
    want, kept, newest = [], {}, None
    for now in sorted({a for a, _, _ in rows}):
        mark = None if newest is None else newest - 2
        group = [(i, k, a + lag) for i, (a, k, lag) in enumerate(rows) if a == now]
        first = {}
        for i, k, time in group:
            if mark is None or time > mark:
                first.setdefault(k, (i, time))
        for k, (i, time) in first.items():
            if mark is None or k not in kept or kept[k] + 2 < mark:
                want.append(i)
                kept[k] = time
        newest = max([time for _, _, time in group] + ([] if newest is None else [newest]))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        got = arrival.dedup_within_watermark(df, "id", "time", "received_at", "seq", 2_000_000).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(r.seq for r in got) == sorted(want)


def test_sliding_sums_keep_rows_just_before_a_boundary(spark):
    boundary = dt.datetime(2026, 3, 28, 12, 0, 0)
    rows = [(boundary - dt.timedelta(microseconds=1), 1), (boundary, 10)]
    df = spark.createDataFrame(rows, "ts timestamp, v int")
    got = {r.window_start: r.total for r in sliding_sum(df, "ts", "20 seconds", "10 seconds", [], "v", "total")
           .collect()}
    s = dt.timedelta(seconds=10)
    assert got == {boundary - 2 * s: 1, boundary - s: 11, boundary: 10}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", None]), st.integers(0, 5000)), max_size=60),
       st.sampled_from([0, 1, 60, 300]))
def test_gap_sessions(spark, rows, gap):
    df = spark.createDataFrame([(k, at(t)) for k, t in rows], "ip string, ts timestamp")
    want = {}
    for k, t in sorted(rows, key=lambda r: r[1]):
        mine = want.setdefault(k, [])
        if not mine or t - mine[-1][-1] > gap:
            mine.append([])
        mine[-1].append(t)
    assert_same_rows(gap_sessions(df, "ip", "ts", gap * 1_000_000, {"requests": F.lit(1)}).collect(), [
        (k, n, at(s[0]), at(s[-1]), len(s)) for k, mine in want.items() for n, s in enumerate(mine, 1)])


@pytest.mark.parametrize("block", [60, 3600])
def test_busiest_span_equals_trying_every_start(spark, block):
    # Made-up request times, one client being much busier than the others.
    r = random.Random(8)
    hits = [(r.choice("aaaaaab"), r.randrange(-500, 9000)) for _ in range(1500)] + [("c", 59), ("c", 60), ("c", 119)]
    want = {}
    for key in "abc":
        times = [t for k, t in hits if k == key]
        want[key] = max((sum(s <= t < s + 60 for t in times), -s) for s in times)
    df = spark.createDataFrame(hits, "k string, s long").select("k", F.timestamp_seconds("s").alias("at"))
    got = windows.busiest_span(df, "k", "at", 60, block).select("k", "peak", F.unix_seconds("start"))
    assert {k: (n, -s) for k, n, s in got.collect()} == want
