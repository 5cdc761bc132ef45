"""Text decoding, lenient number parsing and splitting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# ``\z`` is the end of the text; ``$`` would also match before a final line break.
#: An optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
#: An optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, each undecodable sequence becoming U+FFFD."""
    return F.make_valid_utf8(col(c).cast("string"))


def parse_integer(c: ColumnOrName, kind: str = "int") -> Column:
    """Space-trimmed text as an integer of ``kind``; null unless it is a sign
    and digits within the type's range."""
    t = F.trim(col(c))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(kind))


def parse_decimal(c: ColumnOrName) -> Column:
    """Space-trimmed text as a double; null unless it is a plain decimal number."""
    t = F.trim(col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def split_fields(c: ColumnOrName, sep: str) -> Column:
    """Split on the literal separator ``sep``, with no quote handling; trailing
    empty fields are kept."""
    return F.split(col(c), re.escape(sep), -1)


def field(parts: Column, i: int) -> Column:
    """Position ``i`` of a split line, null when the line is shorter."""
    return F.get(parts, F.lit(i))


def space_tokens(c: ColumnOrName) -> Column:
    """The pieces between single space characters, empty pieces included."""
    return F.split(col(c), " ", -1)


def space_words(c: ColumnOrName) -> Column:
    """Space-separated words in order, empty pieces removed."""
    return F.array_remove(space_tokens(c), "")


def word_tokens(c: ColumnOrName) -> Column:
    """Lower-cased words: runs of ASCII letters, digits and underscore."""
    return F.array_remove(F.split(F.lower(col(c)), "[^a-z0-9_]+", -1), "")


def line_pieces(c: ColumnOrName) -> Column:
    """Non-empty pieces of a text split at each line feed."""
    return F.array_remove(F.split(col(c), "\n", -1), "")


def code_points(c: ColumnOrName) -> Column:
    """Length in Unicode code points (Spark strings count code points)."""
    return F.length(col(c))


def null_word(c: ColumnOrName) -> Column:
    """Render a value as text, writing the word ``null`` for a null."""
    return F.coalesce(col(c).cast("string"), F.lit("null"))
