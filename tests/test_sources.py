"""File sources, text decoders, sinks and the UDF surface on small made-up
rows, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.functions.records import decode_csv, flatten_struct
from tidewater.functions.udf import transform_column
from tidewater.plans.social import language_sample
from tidewater.sources import files
from tidewater.streaming import runner, sinks
from tidewater.tables import STATUSES


def drain_rows(stream, ckpt):
    seen = []
    runner.run(stream, ckpt, lambda b, _: seen.extend(tuple(r) for r in b.collect()))
    return seen


def test_scan_csv_round_trip_with_bad_field(spark, scratch):
    path = f"{scratch}/friends"
    with open(f"{scratch}/friends.csv", "w") as out:
        out.write("1,Ann,30,12\n2,Bob,x,5\n3,Cy\n")
    got = files.scan_csv(spark, f"{scratch}/friends.csv", "id INT, name STRING, age INT, friends INT")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "Ann", 30, 12), (2, "Bob", None, 5), (3, "Cy", None, None)]
    got.write.csv(path)
    again = files.scan_csv(spark, path, "id INT, name STRING, age INT, friends INT")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got.collect())


def test_delimited_text_keeps_leading_zeros(spark, scratch):
    with open(f"{scratch}/users.txt", "w") as out:
        out.write('1|43|M|student|00797\n2|20|F|"quoted"|12345\n')
    got = files.scan_delimited_text(spark, f"{scratch}/users.txt", "|",
                                    "userid INT, age INT, gender STRING, occupation STRING, zip STRING")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 43, "M", "student", "00797"),
                                                      (2, 20, "F", '"quoted"', "12345")]


def test_decode_csv_gives_nulls(spark):
    df = spark.createDataFrame([("1,x",), ("",), ("4,5,6,7",)], "line string")
    got = df.select(decode_csv("line", "a INT, b INT, c INT").alias("r")).select("r.*").collect()
    assert [tuple(r) for r in got] == [(1, None, None), (None, None, None), (4, 5, 6)]


def test_flatten_and_pandas_transform(spark):
    df = spark.createDataFrame([(1, (7, "n")), (2, None)], "id int, user struct<id: bigint, name: string>")
    flat = flatten_struct(df, "user", prefix="user_")
    assert flat.columns == ["id", "user_id", "user_name"]
    assert sorted(tuple(r) for r in flat.collect()) == [(1, 7, "n"), (2, None, None)]
    upper = transform_column(flat, "user_name", lambda s: s.str.upper(), "string")
    assert sorted(tuple(r) for r in upper.collect()) == [(1, 7, "N"), (2, None, None)]


def test_status_feed_stream_matches_batch(spark, scratch):
    statuses = spark.read.schema(STATUSES).parquet(f"{data_dir('sf0.01')}/statuses.parquet")
    statuses.write.json(f"{scratch}/landed")
    got = drain_rows(files.stream_status_feed(spark, f"{scratch}/landed", "en").select("id"), f"{scratch}/c")
    want = [tuple(r) for r in language_sample(statuses, "en").select("id").collect()]
    assert sorted(got) == sorted(want)


def test_stock_csv_stream_reads_month_names(spark, scratch):
    with open(f"{scratch}/s.csv", "w") as out:
        # Made-up stock lines.
        out.write("Acme,Mar 5 2026,1.5\nAcme,mar 15 2026,2\nAcme,Mar x4 2026,3\n")
    stream = files.stream_csv_files(spark, scratch, "company STRING, date DATE, value DOUBLE")
    got = drain_rows(stream.where(F.col("company") == "Acme"), f"{scratch}/c")
    assert sorted(got, key=lambda r: r[2]) == [("Acme", dt.date(2026, 3, 5), 1.5),
                                              ("Acme", dt.date(2026, 3, 15), 2.0),
                                              ("Acme", None, 3.0)]


def test_rate_micro_batch_source(spark, scratch):
    q = runner.writer(files.stream_rate(spark, per_batch=5), f"{scratch}/c", trigger={"once": True}) \
        .foreachBatch(lambda b, _: b.write.parquet(f"{scratch}/out")).start()
    runner.drain(q)
    assert spark.read.parquet(f"{scratch}/out").count() == 5


def test_queryable_table(spark, scratch):
    pd.DataFrame({"id": [1, 2, 3]}).to_parquet(f"{scratch}/in.parquet")
    stream = spark.readStream.schema("id BIGINT").parquet(scratch).where("id > 1")
    spark.sql("DROP TABLE IF EXISTS tidewater_test_table")
    runner.drain(sinks.to_table(stream, "tidewater_test_table", f"{scratch}/c"))
    assert sorted(r.id for r in spark.table("tidewater_test_table").collect()) == [2, 3]


def test_command_line_runs_a_job(spark, scratch, capsys):
    from tidewater.__main__ import main
    main(["purchases.purchases_daily_total", data_dir("sf0.01"), "--out", f"{scratch}/daily"])
    assert spark.read.parquet(f"{scratch}/daily").count() > 0


def test_stand_in_store_counts_a_retried_batch_once(spark, scratch):
    from tidewater.sources import stores
    log = stores.file_stand_in(f"{scratch}/log")
    keyed = stores.file_stand_in(f"{scratch}/keyed", key=["id"])
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    for spec in (log, keyed):
        stores.write(first, spec, 0)
        stores.write(first, spec, 0)  # the same micro-batch, retried
        stores.write(spark.createDataFrame([(2, "c")], "id int, v string"), spec, 1)
    assert sorted(tuple(r) for r in stores.read(spark, log).collect()) == [(1, "a"), (2, "b"), (2, "c")]
    assert sorted(tuple(r) for r in stores.read(spark, keyed).collect()) == [(1, "a"), (2, "c")]
    assert sorted(tuple(r) for r in stores.read_latest_batch(spark, log).collect()) == [(2, "c")]


def test_reading_a_store_leaves_a_large_batch_in_many_tasks(spark, scratch):
    from tidewater.sources import stores
    log = stores.file_stand_in(f"{scratch}/log")
    stores.write(spark.range(0, 4000, 1, 4), log)
    # joins are planned as for tables too large to be sent to every task
    limit, split = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.files.maxPartitionBytes"
    before = {name: spark.conf.get(name) for name in (limit, split)}
    try:
        spark.conf.set(limit, "-1")
        spark.conf.set(split, "4096")
        tasks = stores.read(spark, log).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in tasks) == 4000 and len(tasks) >= 4
