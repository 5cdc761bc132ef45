"""Feed decoding, bounded deduplication and store-writing jobs against
brute-force Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from tests.conftest import assert_same_rows, data_dir
from tidewater.plans import cars, documents, feeds, purchases, social

FOLDERS = ["sf0.01", "odd"]
INT = re.compile(r"[+-]?[0-9]+")


def as_int(text, bits=32):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def feed(folder, channel):
    f = pd.read_parquet(f"{data_dir(folder)}/feed_lines.parquet")
    f = f[f.channel == channel].drop_duplicates("seq")
    return f


@pytest.mark.parametrize("folder", FOLDERS)
def test_cars_feed_decode(spark, folder):
    kinds = {"Name": str, "Miles_per_Gallon": float, "Cylinders": int, "Displacement": float,
             "Horsepower": int, "Weight_in_lbs": int, "Acceleration": float, "Year": str, "Origin": str}
    want = []
    for seq, line in feed(folder, "cars")[["seq", "line"]].itertuples(index=False):
        try:
            obj = json.loads(line.strip(" "))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        lower = {k.lower(): v for k, v in obj.items()}
        row = [seq]
        for name, kind in kinds.items():
            v = lower.get(name.lower())
            if isinstance(v, bool) or v is None:
                v = None
            elif kind is float and isinstance(v, (int, float)):
                v = float(v)
            elif not isinstance(v, kind):
                v = None
            row.append(v)
        want.append(tuple(row))
    assert_same_rows(feeds.cars_feed_decode(spark, data_dir(folder)).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stocks(spark, folder):
    months = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

    def date(text):
        m = re.fullmatch(r"([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{4})", text or "")
        if not m or m.group(1).lower() not in months:
            return None
        try:
            return dt.date(int(m.group(3)), months.index(m.group(1).lower()) + 1, int(m.group(2)))
        except ValueError:
            return None

    def value(text):
        t = (text or "").strip(" ")
        return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None

    want = []
    for seq, line in feed(folder, "stocks")[["seq", "line"]].itertuples(index=False):
        p = line.split(",")
        want.append((seq, p[0], date(p[1]) if len(p) > 1 else None, value(p[2]) if len(p) > 2 else None))
    assert_same_rows(feeds.stocks_csv_stream(spark, data_dir(folder)).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ids_dedup_within_watermark(spark, folder):
    rows = []
    for seq, line, rec in feed(folder, "ids")[["seq", "line", "received_at"]].itertuples(index=False):
        p = line.split(",")
        t, i = as_int(p[0]), as_int(p[1]) if len(p) > 1 else None
        if t is not None and i is not None:
            rows.append((rec, seq, i, t * 1_000_000))
    rows.sort()
    delay, kept, kept_times, seen_max = 2_000_000, [], {}, None
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for rec in sorted(groups):
        mark = None if seen_max is None else seen_max - delay
        in_group = set()
        for _, seq, i, t in sorted(groups[rec], key=lambda r: r[1]):
            if mark is not None and t <= mark:
                continue
            earlier = kept_times.get(i)
            if i in in_group or (earlier is not None and mark is not None and earlier + delay >= mark):
                continue
            in_group.add(i)
            kept.append((seq, i, dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t)))
        for _, seq, i, t in groups[rec]:
            seen_max = t if seen_max is None else max(seen_max, t)
        for seq, i, ts in kept:
            if seq in {g[1] for g in groups[rec]}:
                us = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
                kept_times[i] = max(kept_times.get(i, us), us)
    assert_same_rows(feeds.ids_dedup_within_watermark(spark, data_dir(folder)).collect(), kept)


def test_posts_decode_strict_fails_on_bad_line(spark):
    with pytest.raises(PySparkException, match="bad post line"):
        feeds.posts_decode_strict(spark, data_dir("sf0.01")).collect()


def test_posts_decode_strict_on_clean_lines(spark):
    # Made-up post lines, all well formed.
    rows = spark.createDataFrame([(1, "image,4,46186"), (2, " link ,+3,-7,extra")], "seq bigint, line string")
    got = feeds.strict_posts(rows).collect()
    assert [tuple(r) for r in got] == [(1, "image", 4, 46186), (2, " link ", 3, -7)]


@pytest.mark.parametrize("line", ["link, 3,7", "link,3,7 ", "link,3,7\n", "link,3", "link,,7", "link,3,2147483648"])
def test_posts_decode_strict_takes_nothing_but_sign_and_digits(spark, line):
    rows = spark.createDataFrame([(1, line)], "seq bigint, line string")
    with pytest.raises(PySparkException, match="bad post line"):
        feeds.strict_posts(rows).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_users_feed_to_wide_column(spark, folder):
    best = {}
    for seq, line in feed(folder, "users")[["seq", "line"]].itertuples(index=False):
        p = line.split("|") + [None] * 5
        uid = as_int(p[0])
        if uid is not None and (uid not in best or best[uid][0] < seq):
            best[uid] = (seq, (uid, as_int(p[1]), p[2], p[3], p[4]))
    got = feeds.users_feed_to_wide_column(spark, data_dir(folder)).collect()
    assert_same_rows(got, [v[1] for v in best.values()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_document_line_pieces(spark, folder):
    docs = pd.read_parquet(f"{data_dir(folder)}/documents.parquet")
    want = []
    for doc_id, text in docs[["doc_id", "text"]].itertuples(index=False):
        if text is None:
            continue
        for n, piece in enumerate([p for p in text.split("\n") if p], 1):
            want.append((doc_id, n, piece))
    assert_same_rows(documents.document_line_pieces(spark, data_dir(folder)).collect(), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_lines_landing(spark, folder):
    f = pd.read_parquet(f"{data_dir(folder)}/feed_lines.parquet").drop_duplicates("seq")
    got = feeds.feed_lines_landing(spark, data_dir(folder)).collect()
    assert_same_rows(got, f[["seq", "channel", "line", "received_at"]].itertuples(index=False))


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchases_ingest(spark, folder):
    p = pd.read_parquet(f"{data_dir(folder)}/purchases.parquet")
    ok = p[p.time.notna() & p.item.notna() & p.quantity.notna()].drop_duplicates()
    got = purchases.purchases_ingest(spark, data_dir(folder)).collect()
    assert_same_rows(got, ok.astype(object).where(ok.notna(), None).itertuples(index=False))


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchases_to_search_index(spark, folder):
    p = pd.read_parquet(f"{data_dir(folder)}/purchases.parquet")
    latest = p.groupby("id").received_at.max()
    got = purchases.purchases_to_search_index(spark, data_dir(folder)).collect()
    assert len(got) == len(latest)
    rows = {tuple(r) for r in p.astype(object).where(p.notna(), None).itertuples(index=False)}
    for r in got:
        assert pd.Timestamp(r.received_at, tz="UTC") == latest[r.id]
        key = (r.id, None if r.time is None else pd.Timestamp(r.time, tz="UTC"), r.item, r.quantity,
               pd.Timestamp(r.received_at, tz="UTC"))
        assert key in rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_statuses_ingest(spark, folder):
    s = pd.read_parquet(f"{data_dir(folder)}/statuses.parquet")
    s = s[s.user.map(lambda u: u is not None and u.get("id") is not None)]
    s = s.assign(fc=s.favorite_count.fillna(-(1 << 40)))
    best = s.sort_values(["received_at", "fc"]).groupby("id").tail(1)
    got = social.statuses_ingest(spark, data_dir(folder)).collect()
    assert sorted(r.id for r in got) == sorted(best.id.tolist())
    by_id = {r.id: r for r in got}
    for row in best.itertuples(index=False):
        g = by_id[row.id]
        assert pd.Timestamp(g.received_at, tz="UTC") == row.received_at
        assert g.user_id == row.user["id"] and g.text == row.text


@pytest.mark.parametrize("folder", FOLDERS)
def test_car_stores(spark, folder):
    import pyarrow.parquet as pq
    table = pq.read_table(f"{data_dir(folder)}/cars.parquet")
    c = table.to_pandas()
    rows = [tuple(r.values()) for r in table.to_pylist()]
    assert_same_rows(cars.cars_stream_to_relational(spark, data_dir(folder)).collect(), rows)
    assert_same_rows(cars.cars_stream_to_documents(spark, data_dir(folder)).collect(), rows)
    wide = cars.cars_stream_to_wide_column(spark, data_dir(folder)).collect()
    assert sorted(r.Name for r in wide) == sorted(c.Name.unique())
    options = c.groupby("Name").Horsepower.apply(lambda s: {None if pd.isna(v) else int(v) for v in s})
    assert all(r.Horsepower in options[r.Name] for r in wide)
    sample = cars.cars_relational_round_trip(spark, data_dir(folder)).collect()
    assert len(sample) == min(10, len(rows))
    assert not Counter(tuple(r) for r in sample) - Counter(tuple(r) for r in rows)
    topic = cars.cars_to_message_topic(spark, data_dir(folder)).collect()
    want = [(r[0], json.dumps({k: v for k, v in zip(table.column_names, r) if v is not None},
                              separators=(",", ":"))) for r in rows]
    got = [(r.key, json.dumps(json.loads(r.value), separators=(",", ":"))) for r in topic]
    assert Counter(got) == Counter(want)
