"""Event-time conversions: epoch numbers and text to instants and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import ColumnOrName, col, parse_integer

#: A date-time written yyyy-MM-dd HH:mm:ss.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
#: An English month abbreviation, a one- or two-digit day and a four-digit year.
MONTH_DAY_YEAR_TEXT = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}\z"


def from_epoch_seconds(c: ColumnOrName) -> Column:
    return F.timestamp_seconds(col(c))


def from_epoch_millis(c: ColumnOrName) -> Column:
    return F.timestamp_millis(col(c))


def epoch_seconds(c: ColumnOrName) -> Column:
    return F.unix_seconds(col(c))


def epoch_millis(c: ColumnOrName) -> Column:
    return F.unix_millis(col(c))


def epoch_seconds_text(c: ColumnOrName) -> Column:
    """Epoch seconds written as text to an instant; null when unreadable."""
    n = parse_integer(c, "bigint")
    # Seconds beyond the microsecond range would overflow; they stay null.
    return F.when(n.between(-9223372036854, 9223372036854), F.timestamp_seconds(n))


def epoch_millis_text(c: ColumnOrName) -> Column:
    """Epoch milliseconds written as text to an instant; null when unreadable."""
    n = parse_integer(c, "bigint")
    return F.when(n.between(-9223372036854775, 9223372036854775), F.timestamp_millis(n))


def datetime_text(c: ColumnOrName) -> Column:
    """Text yyyy-MM-dd HH:mm:ss, read in the session zone (UTC), to an instant."""
    t = col(c)
    return F.when(t.rlike(DATETIME_TEXT), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))


def month_day_year(c: ColumnOrName) -> Column:
    """Text like ``Mar 5 2026`` (month case ignored) to a date; null otherwise."""
    t = col(c)
    return F.when(t.rlike(MONTH_DAY_YEAR_TEXT),
                  F.try_to_timestamp(t, F.lit("MMM d yyyy")).cast("date"))
