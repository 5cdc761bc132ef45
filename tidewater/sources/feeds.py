"""Line feeds: raw text lines received per channel, with an arrival sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def channel_lines(feed: DataFrame, *channels: str) -> DataFrame:
    """Lines of the given channels, one row per ``seq``.

    Rows equal in ``seq`` are replays of one line, so any copy stands for it.
    """
    return feed.where(F.col("channel").isin(*channels)).dropDuplicates(["seq"])
