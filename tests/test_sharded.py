"""The sharded feed source: parallel shards, copies delivered once, and a
restart resuming after the last delivered row of every shard."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from tidewater.plans.feeds import ingest_sharded_feed
from tidewater.sources.sharded import ShardedFeedReader


def land(folder, shard, name, rows):
    os.makedirs(f"{folder}/{shard}", exist_ok=True)
    table = pa.table({"seq": pa.array([r[0] for r in rows], pa.int64()), "line": [r[1] for r in rows]})
    pq.write_table(table, f"{folder}/{shard}/{name}.parquet")
    time.sleep(0.01)


def test_two_shards_with_copies_and_restart(spark, scratch):
    shards = f"{scratch}/shards"
    # Made-up feed lines; seq 3 is replayed inside the first file and seq 5
    # is replayed across the file boundary of shard a.
    land(shards, "a", "0", [(1, "x"), (3, "y"), (3, "y"), (5, "z")])
    land(shards, "b", "0", [(2, ""), (4, "  spaced  ")])
    out = ingest_sharded_feed(spark, shards, f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, ""), (3, "y"), (4, "  spaced  "), (5, "z")]
    land(shards, "a", "1", [(5, "z"), (7, "w")])
    land(shards, "b", "1", [(6, "v")])
    out = ingest_sharded_feed(spark, shards, f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(r.seq for r in out.collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_a_busy_shard_is_split_and_a_late_file_shifts_nothing(spark, scratch):
    shards = f"{scratch}/shards"
    os.makedirs(f"{shards}/busy/day=1")
    lines = pa.table({"seq": pa.array(range(1000), pa.int64()), "line": [f"made up {n}" for n in range(1000)]})
    pq.write_table(lines, f"{shards}/busy/day=1/m.parquet", row_group_size=100)
    reader = ShardedFeedReader(shards)
    first = reader.latestOffset()
    parts = reader.partitions(reader.initialOffset(), first)
    assert [len(list(reader.read(p))[0]) for p in parts] == [100] * 10

    out = ingest_sharded_feed(spark, shards, f"{scratch}/out", f"{scratch}/ckpt")
    assert out.count() == 1000
    # a file that sorts before those already read
    land(shards, "busy", "a", [(2000, "late"), (2001, "later")])
    assert len(reader.partitions(first, reader.latestOffset())) == 1
    out = ingest_sharded_feed(spark, shards, f"{scratch}/out", f"{scratch}/ckpt")
    assert sorted(r.seq for r in out.collect()) == [*range(1000), 2000, 2001]
    assert spark.read.parquet(f"{scratch}/out").count() == 1002
