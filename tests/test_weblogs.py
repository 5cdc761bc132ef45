"""Access-log jobs against a plain-Python reading of the same records.

The expectations are computed row by row with Python's own UTF-8 decoder,
``re`` and ``datetime``: a different regex engine and date parser from the
ones the jobs run on.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pandas as pd
import pytest

from tests.conftest import assert_same_rows, data_dir
from tidewater.plans import weblogs

LINE = re.compile(r'([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "(.*?)" ([0-9]{3}) ([^ ]+) "(.*?)" "(.*)"', re.S)
TIME = re.compile(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}")
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
FOLDERS = ["sf0.01", "odd"]


def read_time(text):
    if text is None or not TIME.fullmatch(text):
        return None
    try:
        day, mon, rest = text[:2], text[3:6].lower(), text[7:]
        stamp = dt.datetime.strptime(f"{day}/{MONTHS.index(mon) + 1:02d}/{rest}", "%d/%m/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    return stamp.astimezone(dt.timezone.utc).replace(tzinfo=None)


def combined(line):
    m = LINE.fullmatch(line) if line is not None else None
    return m.groups() if m else (None,) * 9


@pytest.fixture(scope="module", params=FOLDERS)
def logs(request):
    folder = data_dir(request.param)
    raw = pd.read_parquet(f"{folder}/log_messages.parquet")
    raw = raw.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)
    raw["line"] = [None if v is None else bytes(v).decode("utf-8", "replace") for v in raw["value"]]
    return folder, raw


def test_golden_line(spark):
    # A made-up access-log line with digits in the URL.
    line = '10.1.2.3 - bob [10/Oct/2023:23:55:36 -0700] "GET /item/12345 HTTP/1.1" 404 512 "-" "client/1.0"'
    from pyspark.sql import functions as F
    from tidewater.functions import weblog
    df = spark.createDataFrame([(line,), ("junk",), (None,)], "line string")
    first = df.select(*weblog.first_match_fields("line")).collect()
    assert first[0].asDict() == {"user": "10.1.2.3", "dateTime": "10/Oct/2023:23:55:36 -0700",
                                 "request": '"GET /item/12345 HTTP/1.1"',
                                 "agent": '"GET /item/12345 HTTP/1.1" 404 512 "-" "client/1.0"',
                                 "status": "123"}
    assert first[1].asDict() == {"user": "junk", "dateTime": "unknown", "request": "unknown",
                                 "agent": "unknown", "status": "unknown"}
    assert all(v is None for v in first[2].asDict().values())
    parsed = df.select(weblog.combined_field("line", "user").alias("u"),
                       weblog.log_time(weblog.combined_field("line", "time")).alias("t")).collect()
    assert parsed[0].u == "bob" and parsed[0].t == dt.datetime(2023, 10, 11, 6, 55, 36)
    assert parsed[1].u is None and parsed[1].t is None
    assert df.select(F.lit(1)).count() == 3


def test_payload_text(spark, logs):
    folder, raw = logs
    got = weblogs.messages_payload_text(spark, folder)
    want = raw[["topic", "partition", "offset", "line"]].itertuples(index=False)
    assert_same_rows(got.collect(), want)


def test_combined_fields(spark, logs):
    folder, raw = logs
    got = weblogs.log_combined_fields(spark, folder)
    want = [(t, p, o, *combined(line)) for t, p, o, line in
            raw[["topic", "partition", "offset", "line"]].itertuples(index=False)]
    assert_same_rows(got.collect(), want)


def test_first_match_fields(spark, logs):
    folder, raw = logs

    def first(line):
        if line is None:
            return (None,) * 5

        def find(pattern, text, group=0):
            m = re.search(pattern, text, re.S)
            return m.group(group) if m else "unknown"
        agent = find(r'".*"', line)
        status = "unknown" if agent == "unknown" else find(r"[0-9]{3}", agent)
        return (find(r"[^ ]+", line), find(r"\[([^\]]+)\]", line, 1), find(r'"[^"]*"', line), agent, status)

    got = weblogs.log_first_match_fields(spark, folder)
    want = [(t, p, o, *first(line)) for t, p, o, line in
            raw[["topic", "partition", "offset", "line"]].itertuples(index=False)]
    assert_same_rows(got.collect(), want)


def test_time_parse(spark, logs):
    folder, raw = logs

    def parse(line):
        m = re.search(r"\[([^\]]*)\]", line, re.S) if line is not None else None
        ts = read_time(m.group(1)) if m else None
        if ts is None:
            return None, None, None
        millis = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        return ts, millis, ts.date()

    got = weblogs.log_time_parse(spark, folder)
    want = [(t, p, o, *parse(line)) for t, p, o, line in
            raw[["topic", "partition", "offset", "line"]].itertuples(index=False)]
    assert_same_rows(got.collect(), want)


def documents(raw):
    rows = []
    for t, p, o, line in raw[["topic", "partition", "offset", "line"]].itertuples(index=False):
        f = combined(line)
        rows.append((t, p, o, None if f[5] is None else int(f[5]), f[2], f[4], read_time(f[3]), f[0], f[6]))
    return rows


def test_search_index_documents(spark, logs):
    folder, raw = logs
    got = weblogs.access_log_to_search_index(spark, folder)
    assert_same_rows(got.collect(), [r[:7] for r in documents(raw)])


def test_traffic_reports(spark, logs):
    folder, raw = logs
    docs = [r for r in documents(raw) if r[3] is not None and r[6] is not None]
    per_minute = Counter((r[6].replace(second=0, microsecond=0), r[3]) for r in docs)
    assert_same_rows(weblogs.access_log_status_per_minute(spark, folder).collect(),
                     [(k[0], k[1], n) for k, n in per_minute.items()])
    hours = Counter(r[6].replace(minute=0, second=0, microsecond=0) for r in docs)
    errors = Counter(r[6].replace(minute=0, second=0, microsecond=0) for r in docs if 500 <= r[3] <= 599)
    assert_same_rows(weblogs.access_log_error_rate_hourly(spark, folder).collect(),
                     [(h, n, errors[h], errors[h] / n) for h, n in hours.items()])


def test_top_paths(spark, logs):
    folder, raw = logs
    counts = Counter()
    for r in documents(raw):
        if r[6] is None or r[5] is None:
            continue
        tokens = r[5].split(" ")
        if len(tokens) >= 2:
            counts[(r[6].date(), tokens[1].split("?")[0])] += 1
    by_day = {}
    for (day, path), n in counts.items():
        by_day.setdefault(day, []).append((-n, path))
    want = []
    for day, items in by_day.items():
        for rank, (neg, path) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode("utf-8")))[:10], 1):
            want.append((day, rank, path, -neg))
    assert_same_rows(weblogs.access_log_top_paths_daily(spark, folder).collect(), want)


def test_client_share_and_distinct_clients(spark, logs):
    folder, raw = logs
    docs = [r for r in documents(raw) if r[7] is not None]
    reqs, sent = Counter(), Counter()
    for r in docs:
        reqs[r[7]] += 1
        sent[r[7]] += int(r[8]) if r[8].isascii() and r[8].isdigit() else 0
    total = sum(reqs.values())
    assert_same_rows(weblogs.access_log_client_share(spark, folder).collect(),
                     [(ip, n, sent[ip], n / total) for ip, n in reqs.items()])
    exact = {}
    for t, p, o, line in raw[["topic", "partition", "offset", "line"]].itertuples(index=False):
        ip = combined(line)[0]
        m = re.search(r"\[([^\]]*)\]", line, re.S) if line is not None else None
        ts = read_time(m.group(1)) if m else None
        if ip is not None and ts is not None:
            exact.setdefault(ts.replace(minute=0, second=0, microsecond=0), set()).add(ip)
    got = {r.hour_start: r.clients for r in weblogs.access_log_distinct_clients_hourly(spark, folder).collect()}
    assert set(got) == set(exact)
    for hour, ips in exact.items():
        assert abs(got[hour] - len(ips)) <= 0.1 * len(ips)


def test_dedup_records(spark, logs):
    folder, raw = logs
    live = raw[raw["value"].notna()].copy()
    live["k"] = [None if k is None else bytes(k) for k in live["key"]]
    live["v"] = [bytes(v) for v in live["value"]]
    want = []
    for _, g in live.groupby(["topic", "k", "v"], dropna=False):
        first = g.sort_values(["timestamp", "partition", "offset"]).iloc[0]
        want.append((first.topic, first.partition, first.offset, first.timestamp, first.line, len(g)))
    assert_same_rows(weblogs.access_log_dedup_records(spark, folder).collect(), want)


def test_sessions(spark, logs):
    folder, raw = logs
    hits = {}
    for t, p, o, line in raw[["topic", "partition", "offset", "line"]].itertuples(index=False):
        f = combined(line)
        ts = read_time(f[3])
        if f[0] is not None and ts is not None:
            sent = int(f[6]) if f[6].isascii() and f[6].isdigit() else 0
            hits.setdefault(f[0], []).append((ts, sent))
    want = []
    for ip, rows in hits.items():
        rows.sort()
        n, start, last, count, total = 0, None, None, 0, 0
        for ts, sent in rows:
            if last is not None and (ts - last).total_seconds() > 1800:
                want.append((ip, n, start, last, count, total))
                start, count, total = None, 0, 0
            if start is None:
                n, start = n + 1, ts
            last, count, total = ts, count + 1, total + sent
        want.append((ip, n, start, last, count, total))
    assert_same_rows(weblogs.access_log_sessions(spark, folder).collect(), want)


def test_combined_fields_of_odd_lines(spark):
    from pyspark.sql import functions as F

    from tidewater.functions import weblog
    head = '1.2.3.4 - - [10/Oct/2023:23:55:36 -0700] "GET /a{} HTTP/1.1" 200 12 "-" "{}"'
    lines = [head.format("", "x"), head.format("\x01", "x"), head.format("", 'a "b" c'), head.format("", "x") + "\n",
             "\x01", None]
    df = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "n int, line string")
    rows = df.select("n", *weblog.combined_fields("line"), F.lit(0)).orderBy("n").collect()
    assert [r.request for r in rows] == ["GET /a HTTP/1.1", "GET /a\x01 HTTP/1.1", "GET /a HTTP/1.1", None, None, None]
    assert [r.agent for r in rows] == ["x", "x", 'a "b" c', None, None, None]
    assert {r.status for r in rows[:3]} == {"200"}
