"""Access-log parsing in the combined log format, as native regex expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import ColumnOrName, col

#: A whole combined-format line: ip, client and user (runs of non-space),
#: [time], "request" (shortest), status (three digits), bytes, "referer"
#: (shortest) and "agent" reaching the end of the line.
COMBINED_LINE = (
    r'(?s)^([^ ]++) ([^ ]++) ([^ ]++) \[([^\]]*+)\] "(.*?)" ([0-9]{3}) ([^ ]++) "(.*?)" "(.*)"\z'
)
# The possessive runs (``++``, ``*+``) never give characters back; each is
# followed by a character it cannot contain, so they match exactly what the
# plain runs would, without backtracking into them.
COMBINED_FIELDS = ("ip", "client", "user", "time", "request", "status", "bytes", "referer", "agent")

#: Log time: two-digit day, month name, year, clock time and a numeric zone.
LOG_TIME_TEXT = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# First-match extraction, kept for dashboards built on it: each field is the
# first match of its own pattern anywhere in the line.
FIRST_USER = r"[^ ]+"
FIRST_BRACKETED = r"\[([^\]]+)\]"
FIRST_QUOTED = r'"[^"]*"'
FIRST_TO_LAST_QUOTE = r'(?s)".*"'
THREE_DIGITS = r"[0-9]{3}"


#: Joins the fields in :func:`combined_parts` where the line does not hold it.
_JOIN = "\u0001"


def is_combined(line: ColumnOrName) -> Column:
    return col(line).rlike(COMBINED_LINE)


def combined_parts(line: ColumnOrName) -> Column:
    """The nine fields of a well-formed combined line as an array, null for
    other lines.

    One rewrite joins the groups with a control character, which the result
    holds only if the line matched.  Lines that hold it themselves are rare;
    their groups are taken one by one.
    """
    c = col(line)
    groups = range(1, len(COMBINED_FIELDS) + 1)
    joined = F.regexp_replace(c, COMBINED_LINE, _JOIN.join(f"${i}" for i in groups))
    one_by_one = F.when(is_combined(c), F.array(*[F.regexp_extract(c, COMBINED_LINE, i) for i in groups]))
    return F.when(F.contains(c, F.lit(_JOIN)), one_by_one).when(
        F.contains(joined, F.lit(_JOIN)), F.split(joined, _JOIN, -1))


def part(parts: ColumnOrName, name: str) -> Column:
    """One named field of :func:`combined_parts`."""
    return F.get(col(parts), F.lit(COMBINED_FIELDS.index(name)))


def combined_field(line: ColumnOrName, name: str) -> Column:
    """One field of a well-formed combined line; null for other lines."""
    return part(combined_parts(line), name)


def combined_fields(line: ColumnOrName) -> list[Column]:
    """All nine combined-format fields, aliased by name."""
    parts = combined_parts(line)
    return [part(parts, name).alias(name) for name in COMBINED_FIELDS]


def log_time(text: ColumnOrName) -> Column:
    """Zoned log time text (``10/Oct/2023:23:55:36 -0700``) to an instant."""
    t = col(text)
    return F.when(t.rlike(LOG_TIME_TEXT), F.try_to_timestamp(t, F.lit(LOG_TIME_FORMAT)))


def bracketed_time(line: ColumnOrName) -> Column:
    """Text between the first '[' and the next ']', null without such a pair."""
    c = col(line)
    return F.when(c.rlike(r"(?s)\[[^\]]*\]"), F.regexp_extract(c, r"(?s)\[([^\]]*)\]", 1))


def first_match_or_unknown(line: ColumnOrName, pattern: str) -> Column:
    return F.coalesce(F.regexp_substr(col(line), F.lit(pattern)), F.lit("unknown"))


def first_match_fields(line: ColumnOrName) -> list[Column]:
    """user, dateTime, request, agent and status by first match, else 'unknown'.

    status is searched inside the agent text (so digits in a quoted URL can
    win); a null line gives null in all five.
    """
    c = col(line)
    agent = first_match_or_unknown(c, FIRST_TO_LAST_QUOTE)
    return [F.when(c.isNotNull(), v).alias(k) for k, v in _first_match(c, agent).items()]


def _first_match(c: Column, agent: Column) -> dict:
    bracket = F.regexp_extract(c, FIRST_BRACKETED, 1)
    status = F.when(agent == "unknown", F.lit("unknown")).otherwise(
        first_match_or_unknown(agent, THREE_DIGITS))
    return {
        "user": first_match_or_unknown(c, FIRST_USER),
        "dateTime": F.when(bracket == "", F.lit("unknown")).otherwise(bracket),
        "request": first_match_or_unknown(c, FIRST_QUOTED),
        "agent": agent,
        "status": status,
    }


def with_first_match_fields(df: DataFrame, line: str) -> DataFrame:
    """Add the five first-match fields as columns.  The agent is matched in
    its own projection, so the status search reuses it instead of matching
    the line again."""
    c = F.col(line)
    staged = df.withColumn("agent", first_match_or_unknown(c, FIRST_TO_LAST_QUOTE))
    fields = _first_match(c, F.col("agent"))
    return staged.select(*[x for x in df.columns],
                         *[F.when(c.isNotNull(), v).alias(k) for k, v in fields.items()])
