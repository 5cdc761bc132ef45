"""Replaying a stored table in ranges.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.plans import purchases
from tidewater.sources import stores
from tidewater.sources.replay import replay
from tidewater.streaming import sinks

T0 = dt.datetime(2026, 3, 1)


def stored(spark, folder, rows):
    """Rows in no order, the hundredth of a second being the last digits of their time."""
    data = [(n, T0 + dt.timedelta(microseconds=n * n * 10_007)) for n in rows] + [(-1, None)]
    spark.createDataFrame(data, "n long, at timestamp").repartition(5).write.mode("append").parquet(folder)
    return spark.read.schema("n long, at timestamp").parquet(folder)


@pytest.mark.parametrize("ranges", [1, 7, 1000])
def test_ranges_give_every_row_once_and_in_order(spark, scratch, ranges):
    table, batches = stored(spark, f"{scratch}/t", range(300 if ranges < 10 else 12)), []
    replay(table, "at", f"{scratch}/job", lambda rows, _: batches.append(sorted(r.n for r in rows.collect())), ranges)
    assert [n for batch in batches for n in batch] == [-1, *range(table.count() - 1)]
    assert len(batches) == min(ranges, table.count() - 1)
    if ranges == 7:
        assert max(map(len, batches)) < 60


def test_a_failed_replay_goes_on_where_it_stopped(spark, scratch):
    table, out = stored(spark, f"{scratch}/t", range(100)), stores.file_stand_in(f"{scratch}/out")
    write = sinks.store_batches(out)

    def failing(rows, batch_id):
        write(rows, batch_id)
        if batch_id == 2:
            raise RuntimeError("made-up failure")

    with pytest.raises(Exception, match="made-up failure"):
        replay(table, "at", f"{scratch}/job", failing, 5)
    seen = []
    replay(table, "at", f"{scratch}/job", lambda rows, n: (seen.append(n), write(rows, n)), 5)
    assert seen == [2, 3, 4]
    assert sorted(r.n for r in stores.read(spark, out).collect()) == [-1, *range(100)]

    grown = stored(spark, f"{scratch}/t", range(100, 120)).where("n >= 0")
    replay(grown, "at", f"{scratch}/job", lambda rows, n: (seen.append(n), write(rows, n)), 2)
    assert seen == [2, 3, 4, 5, 6]
    assert sorted(r.n for r in stores.read(spark, out).collect()) == [-1, *range(120)]


def test_ranges_reach_the_scan_and_an_empty_table_has_none(spark, scratch):
    table, plans = stored(spark, f"{scratch}/t", range(10)), []
    replay(table, "at", f"{scratch}/job", lambda rows, _: plans.append(
        rows._jdf.queryExecution().executedPlan().toString()), 2)
    assert "PushedFilters: [IsNotNull(at), GreaterThan(at," in plans[1]
    replay(table.where(F.lit(False)), "at", f"{scratch}/none", lambda rows, _: plans.append("rows"), 2)
    assert "rows" not in plans


def test_best_sellers_do_not_depend_on_how_the_replay_is_cut(spark):
    days = [sorted(purchases.purchases_best_seller_stream(spark, data_dir("odd"), batches=n).collect()) for n in (1, 6)]
    assert days[0] == days[1] and len(days[0]) > 20
