"""Helpers that write DuckDB SQL text for the reference queries of the plans.

The reference SQL states each job's result independently of Spark, over the
same tables registered as DuckDB views under their own names.
"""

from __future__ import annotations


def utc(col: str) -> str:
    """A TIMESTAMPTZ column as a naive UTC timestamp."""
    return f"({col} AT TIME ZONE 'UTC')"


def integer(expr: str, kind: str = "INTEGER") -> str:
    """Space-trimmed sign-and-digits text as an integer in range, else NULL."""
    t = f"trim({expr}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {kind}) END)"


def decimal(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def lines(channel: str) -> str:
    """Distinct lines of one feed channel with their parts split on commas."""
    return (f"(SELECT DISTINCT seq, line, {utc('received_at')} AS received_at, "
            f"string_split(line, ',') AS p FROM feed_lines WHERE channel = '{channel}')")


def micros_ts(expr: str) -> str:
    return f"make_timestamp(CAST({expr} AS BIGINT))"


def prefix_watermark(rows: str, event: str, delay: str) -> str:
    """Rows of ``rows`` with column ``wm``: the largest ``event`` of rows that
    arrived strictly earlier, minus ``delay``."""
    return (f"(SELECT r.*, w.wm FROM {rows} r JOIN ("
            f"SELECT received_at, max(gmax) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING "
            f"AND 1 PRECEDING) - {delay} AS wm FROM (SELECT received_at, max({event}) AS gmax FROM {rows} "
            f"GROUP BY received_at)) w USING (received_at))")
