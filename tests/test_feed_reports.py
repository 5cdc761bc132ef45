"""Reports over line feeds against plain Python.  All lines are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import as_bag
from tidewater.plans import feed_streams, feeds, weblogs
from tidewater.streaming import jobs, runner
from tidewater.tables import FEED_LINES

T0 = dt.datetime(2026, 3, 28, 10)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_feed(spark, folder, rows):
    spark.createDataFrame(rows + rows[::5], FEED_LINES).write.parquet(f"{folder}/feed_lines.parquet")


def whole_number(text, bits):
    text = (text or "").strip(" ")
    ok = re.fullmatch("[+-]?[0-9]+", text) and -(1 << bits - 1) <= int(text) < 1 << bits - 1
    return int(text) if ok else None


def test_profile_history(spark, scratch):
    r = random.Random(1)
    rows = [(n, "users", f"{r.randint(1, 4)}|{r.choice(['30', ' 31', 'x', '31\n'])}|{r.choice('MF')}|smith|{r.choice(['1', ''])}",
             at(r.randrange(0, 400_000, 7000))) for n in range(300)]
    rows += [(900, "users", "1|30", at(1)), (901, "users", "|30|M|smith|1", at(2)), (902, "users", "1|30|F|a|b|c", at(1))]
    write_feed(spark, scratch, rows)
    last = {}
    for seq, _, line, received in sorted(rows):
        f = (line.split("|") + [None] * 5)[:5]
        if whole_number(f[0], 64) is not None:
            last[whole_number(f[0], 64), received] = (whole_number(f[1], 32), *f[2:])
    want = []
    for user, lines in itertools.groupby(sorted(last, key=lambda k: k), key=lambda k: k[0]):
        periods = []
        for key in lines:
            if not periods or periods[-1][0] != last[key]:
                periods.append((last[key], key[1]))
        ends = [start for _, start in periods[1:]] + [None]
        want += [(user, n + 1, *state, start, end) for n, ((state, start), end) in enumerate(zip(periods, ends))]
    got = feeds.users_profile_history(spark, scratch)
    assert got.columns == ["userid", "version", "age", "gender", "occupation", "zip", "valid_from", "valid_to"]
    assert as_bag(got.collect()) == as_bag(want)


def test_candles(spark, scratch):
    r = random.Random(2)
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(n, "ticks", f"{start + r.randrange(0, 9_000_000, 60_000)},{r.choice('AAAB')},{r.randint(1, 99)}.{r.randint(0, 9)}",
             at(n * 30)) for n in range(300)]
    rows += [(400, "ticks", f" {start} ,A, 7 ,more", at(9999)), (401, "ticks", f"{start},A,7.", at(9999)),
             (402, "ticks", f"{start},A,8\n", at(9999)), (403, "ticks", "999999999999999999,A,1", at(9999)),
             (404, "ticks", f"{start},A", at(9999)), (405, "ticks", "-1,B,-3.5", at(9999))]
    write_feed(spark, scratch, rows)
    candles = {}
    for seq, _, line, _ in rows:
        f = line.split(",")
        if len(f) > 2 and re.fullmatch("[+-]?[0-9]+", f[0].strip(" ")) and re.fullmatch(
                r"[+-]?[0-9]+(\.[0-9]+)?", f[2].strip(" ")) and int(f[0]) < 253402300800000:
            hour = dt.datetime(1970, 1, 1) + dt.timedelta(hours=int(f[0]) // 3_600_000)
            candles.setdefault((hour, f[1]), []).append((int(f[0]), seq, float(f[2])))
    want = [(*key, min(t)[2], max(p for _, _, p in t), min(p for _, _, p in t), max(t)[2], len(t))
            for key, t in candles.items()]
    assert as_bag(feed_streams.ticks_candles(spark, scratch).collect()) == as_bag(want)


def test_car_objects_may_repeat_a_name(spark, scratch):
    write_feed(spark, scratch, [(1, "cars", '{"Name":"a","Name":"b"}', at(1)), (3, "cars", '{"Name":"e"} {}', at(3)),
                                (2, "cars", '{"Name":"c","more":{"x":1,"x":2},"horsepower":5}', at(2))])
    got = feeds.cars_feed_decode(spark, scratch).select("seq", "Name", "Horsepower").collect()
    assert sorted(map(tuple, got)) == [(1, "b", None), (2, "c", 5)]


def friend_lines(seed: int) -> list[tuple]:
    r = random.Random(seed)
    rows = [(n, "friend_ages", f"{r.randint(1, 9)},{r.randint(9, 90)},{r.randint(0, 99)}", at(r.randrange(0, 20_000, 600)))
            for n in range(80)]
    rows += [(n, "friend_names", f"{r.choice(['1', ' 2 ', '3', '4x', ''])},name {n}", at(r.randrange(0, 20_000, 600)))
             for n in range(100, 180)]
    return rows


def pairs_within(rows, seconds):
    out = []
    for a, b in itertools.product(rows, rows):
        if a[1] == "friend_ages" and b[1] == "friend_names" and abs((a[3] - b[3]).total_seconds()) <= seconds:
            (i, age, n), (j, name) = a[2].split(","), b[2].split(",")
            if whole_number(i, 64) == whole_number(j, 64) is not None:
                out.append((a[0], b[0], int(i), int(age), int(n), name))
    return out


@pytest.mark.parametrize("batches", [1, 4])
def test_friend_pairs_within_an_hour(spark, scratch, batches):
    rows = friend_lines(3)
    write_feed(spark, scratch, rows)
    got = feed_streams.friends_join_within_hour(spark, scratch, batches=batches).collect()
    assert as_bag(got) == as_bag(pairs_within(rows, 3600))


@pytest.mark.parametrize("first", ["friend_ages", "friend_names"])
def test_either_stream_may_be_read_first_and_old_lines_leave_the_state(spark, scratch, first):
    rows, pairs, kept = friend_lines(4), [], []
    late = [(1000 + n, c, "77,1,1" if c == "friend_ages" else "77,late", at(10**6 + n))
            for n in range(2) for c in ("friend_ages", "friend_names")]
    second = {"friend_ages": "friend_names", "friend_names": "friend_ages"}[first]
    landings = [[x for x in rows if x[1] == first], [x for x in rows if x[1] == second], late[:2], late[2:]]

    def read(channel):
        lines = spark.readStream.schema(FEED_LINES).parquet(f"{scratch}/{channel}").where(F.col("channel") == channel)
        return jobs.drop_replays(lines, ["seq"], "received_at", "10 minutes")

    for channel in (first, second):
        spark.createDataFrame([], FEED_LINES).write.parquet(f"{scratch}/{channel}")
    for landed in landings:
        for channel in (first, second):
            some = [x for x in landed if x[1] == channel]
            if some:
                spark.createDataFrame(some + some[:3], FEED_LINES).coalesce(1).write.mode("append").parquet(
                    f"{scratch}/{channel}")
        joined = feed_streams.friend_pairs_within(read("friend_ages"), read("friend_names"), "1 hour")
        query = runner.run(joined, f"{scratch}/checkpoint", lambda batch, _: pairs.extend(map(tuple, batch.collect())))
        kept.append(sum(s["numRowsTotal"] for s in query.recentProgress[-1]["stateOperators"]
                        if "Join" in s["operatorName"]))
    assert as_bag(pairs) == as_bag(pairs_within(rows + late, 3600))
    matchable = [x for x in landings[0] if whole_number(x[2].split(",")[0], 64) is not None]
    assert kept[0] == len(matchable) and kept[-1] <= 4


def test_checkout_funnel(spark, scratch):
    r = random.Random(5)
    rows, hits = [], {}
    paths = ["/item/1?x=1", "/item/2", "/cart", "/cart?a", "/checkout", "/Cart", "/carts", "/"]
    for n in range(2500):
        ip = "10.0.0.9" if r.random() < 0.3 else f"10.0.0.{r.randint(10, 200)}"
        when = dt.datetime(2026, 3, r.randint(1, 3), r.randint(0, 23), r.randint(0, 59), 5)
        path = r.choice(paths)
        line = f'{ip} - - [{when:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" 200 5 "-" "made up"'
        rows.append((None, line.encode(), "web-access", n % 3, n, when, 0))
        hits.setdefault(when.date(), {}).setdefault(ip, []).append((when, path.split("?")[0]))
    rows += rows[:50] + [(None, b"junk", "web-access", 0, 9999, T0, 0), (None, None, "web-access", 0, 9998, T0, 0)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                "timestamp timestamp, timestampType int").write.parquet(f"{scratch}/log_messages.parquet")
    want = []
    for day, clients in hits.items():
        steps = [0, 0, 0]
        for seen in clients.values():
            since = dt.datetime.min
            for n, step in enumerate([lambda p: p.startswith("/item/"), lambda p: p == "/cart", lambda p: p == "/checkout"]):
                times = [t for t, p in seen if step(p) and t >= since]
                if not times:
                    break
                since = min(times)
                steps[n] += 1
        want.append((day, *steps))
    assert as_bag(weblogs.access_log_checkout_funnel(spark, scratch).collect()) == as_bag(want)
