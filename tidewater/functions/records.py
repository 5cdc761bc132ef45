"""Record decoding and encoding: JSON objects, CSV lines, schema binding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DoubleType, IntegerType, LongType, StringType, StructType,
)

from tidewater.functions.text import ColumnOrName, col, field, parse_decimal, parse_integer, split_fields


_SENTINEL = "end-of-record-4f1c"


def _member_path(keys: str, name: str) -> Column:
    """Path of the member called ``name``, else of the first one that differs
    in case only; null without one."""
    alike = F.get(F.filter(keys, lambda k: F.lower(k) == name.lower()), F.lit(0))
    key = F.when(F.array_contains(keys, name), F.lit(name)).otherwise(alike)
    return F.concat(F.lit('$["'), key, F.lit('"]'))


def decode_json_objects(df: DataFrame, line: str, schema: StructType, keep: list[str]) -> DataFrame:
    """Decode one JSON object per line into columns bound to ``schema``.

    Member names are matched to field names ignoring case.  Each field takes
    its member's value only when the JSON type fits: strings for text fields,
    integral numbers for integer fields, any number for fractional fields.
    A missing member, a JSON null or a value of another type gives null for
    that field alone.  Lines that are not exactly one JSON object give no row.
    The work happens in three projections so that each stays small enough
    for whole-stage code generation.
    """
    text = F.trim(F.col(line))
    # The line is parsed as the first element of a two-element array whose
    # second element is a sentinel, which rejects trailing text after the
    # object (a JSON parser otherwise stops at the end of the first value).
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "' + _SENTINEL + '"]')))
    parsed = df.select(*keep, wrapped.alias("_w"), F.json_object_keys(text).alias("_n"))
    parsed = parsed.where(
        (F.try_variant_get("_w", "$[1]", "string") == _SENTINEL)
        & F.try_variant_get("_w", "$[2]", "variant").isNull())
    parsed = parsed.select(*keep, "_n", F.try_variant_get("_w", "$[0]", "variant").alias("_v"))
    parsed = parsed.where(F.schema_of_variant("_v").startswith("OBJECT"))
    members = parsed.select(
        *keep,
        *[F.try_variant_get("_v", _member_path("_n", f.name), "variant").alias(f"_m{i}")
          for i, f in enumerate(schema.fields)])
    kinds = members.select(
        *keep,
        *[F.col(f"_m{i}") for i in range(len(schema.fields))],
        *[F.schema_of_variant(f"_m{i}").alias(f"_k{i}") for i in range(len(schema.fields))])
    return kinds.select(
        *keep,
        *[_typed_member(F.col(f"_m{i}"), F.col(f"_k{i}"), f.dataType).alias(f.name)
          for i, f in enumerate(schema.fields)])


def _typed_member(member: Column, kind: Column, dtype: DataType) -> Column:
    integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    fractional = integral | kind.startswith("DECIMAL") | kind.isin("FLOAT", "DOUBLE")
    if isinstance(dtype, StringType):
        ok = kind == "STRING"
    elif isinstance(dtype, (LongType, IntegerType)):
        ok = integral
    elif isinstance(dtype, DoubleType):
        ok = fractional
    else:
        ok = F.lit(True)
    return F.when(ok, F.try_variant_get(member, "$", dtype.simpleString()))


def split_record(line: ColumnOrName, sep: str, layout: list[tuple[str, str]]) -> list[Column]:
    """Split a line on ``sep`` by position into typed columns.

    ``layout`` lists ``(name, kind)`` pairs; kind ``string`` keeps the text as
    written, ``int``/``bigint`` accept a trimmed sign-and-digits value in
    range, ``double`` a trimmed plain decimal.  Missing positions give null.
    """
    parts = split_fields(line, sep)
    out = []
    for i, (name, kind) in enumerate(layout):
        raw = field(parts, i)
        if kind == "string":
            value = raw
        elif kind == "double":
            value = parse_decimal(raw)
        else:
            value = parse_integer(raw, kind)
        out.append(value.alias(name))
    return out


def decode_csv(line: ColumnOrName, schema: str, sep: str = ",") -> Column:
    """Parse a CSV line into a struct of ``schema`` (DDL); missing or
    unreadable fields are null."""
    return F.from_csv(col(line), schema, {"sep": sep, "mode": "PERMISSIVE"})


def flatten_struct(df: DataFrame, struct_col: str, fields: list[str] | None = None,
                   prefix: str = "") -> DataFrame:
    """Lift all (or some) fields of a struct column to top-level columns."""
    names = fields or [f.name for f in df.schema[struct_col].dataType.fields]
    rest = [c for c in df.columns if c != struct_col]
    return df.select(*rest, *[F.col(struct_col).getField(n).alias(prefix + n) for n in names])


def field_count(line: ColumnOrName, sep: str) -> Column:
    return F.size(split_fields(line, sep))


def to_json_object(cols: list[str]) -> Column:
    """Serialise columns as one JSON object, leaving out null fields."""
    return F.to_json(F.struct(*cols))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind columns to a record type by case-insensitive name, keeping nulls.

    Missing columns become typed nulls; present ones are cast leniently.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        c = F.col(src).try_cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)
