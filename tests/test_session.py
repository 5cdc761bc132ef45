"""Working folders come from the session's checkpoint setting."""

from __future__ import annotations

from tidewater.session import checkpoint_root, job_folder


def test_job_folders_live_under_the_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    first, second = job_folder(spark, "job"), job_folder(spark, "job")
    assert first.startswith(root.rstrip("/") + "/tidewater/job/") and first != second
