"""The streaming forms of the feed jobs (replayed in two landings, restarted
from the checkpoint in between) end with the same result as the batch forms."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir
from tidewater.plans import feed_streams, feeds

JOBS = ["friends_stream_sum_by_age", "friends_stream_count_by_name", "friends_stream_agg_generic",
        "friends_stream_global_agg", "word_count_running", "posts_running_average",
        "sessions_last3_stats", "ids_dedup_forever", "friends_stream_join",
        "ids_watermark_window_sum", "ticks_watermark_window_update"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_stream_equals_batch(spark, name, folder):
    streamed = getattr(feed_streams, name)(spark, data_dir(folder))
    batch = getattr(feeds, name)(spark, data_dir(folder))
    assert streamed.columns == batch.columns
    assert_same_rows(streamed.collect(), batch.collect())
