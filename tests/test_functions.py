"""Column functions on made-up odd values, against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.functions import times
from tidewater.functions.text import parse_decimal, parse_integer, utf8_text, word_tokens


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_parse_integer(spark):
    values = [" 42 ", "+7", "-0", "2147483647", "2147483648", "x1", "", None, "1 2", "٣", "\t5"]
    got = [r[0] for r in one_column(spark, values).select(parse_integer("v")).collect()]
    assert got == [42, 7, 0, 2147483647, None, None, None, None, None, None, None]


def test_parse_decimal(spark):
    values = ["1.5", ".5", "5.", "-2", "1e3", "NaN", "Infinity", " 3.25 ", "1,5", None]
    got = [r[0] for r in one_column(spark, values).select(parse_decimal("v")).collect()]
    assert got == [1.5, 0.5, 5.0, -2.0, None, None, None, 3.25, None, None]


@pytest.mark.parametrize("raw", [b"plain", b"caf\xc3\xa9", b"bad \xff\xfe end", b"cut \xe2\x82", b"\xc0\xaf",
                                 b"\xed\xa0\x80", b"\xf0\x9f\x98\x80 ok", b""])
def test_utf8_text_replaces_like_python(spark, raw):
    got = one_column(spark, [bytearray(raw)], "binary").select(utf8_text("v")).first()[0]
    assert got == raw.decode("utf-8", "replace")


def test_time_text(spark):
    values = ["1774656033", " 17 ", "x77", "99999999999999999999", None]
    got = [r[0] for r in one_column(spark, values).select(times.epoch_seconds_text("v")).collect()]
    assert got == [dt.datetime(2026, 3, 28, 0, 0, 33), dt.datetime(1970, 1, 1, 0, 0, 17), None, None, None]
    texts = ["2026-03-28 00:03:51", "2026-02-30 00:00:00", "2026-3-28 00:03:51", "yesterday"]
    got = [r[0] for r in one_column(spark, texts).select(times.datetime_text("v")).collect()]
    assert got == [dt.datetime(2026, 3, 28, 0, 3, 51), None, None, None]


def test_word_tokens_are_ascii_words(spark):
    # Made-up free text with accents, Cyrillic and digits.
    got = one_column(spark, ["Café ПРИВЕТ a_b 42x--Y"]).select(word_tokens("v")).first()[0]
    assert got == ["caf", "a_b", "42x", "y"]


def test_json_members_that_differ_in_case_keep_their_row(spark):
    from pyspark.sql.types import _parse_datatype_string

    from tidewater.functions.records import decode_json_objects
    lines = ['{"name":"a","NAME":"b","AGE":3}', '{"Name":"c","name":"d"}', '{}', '[]', '{"name":1}']
    df = spark.createDataFrame([(n, line) for n, line in enumerate(lines)], "n int, line string")
    rows = decode_json_objects(df, "line", _parse_datatype_string("Name STRING, Age BIGINT"), ["n"]).collect()
    assert sorted(map(tuple, rows)) == [(0, "a", 3), (1, "c", None), (2, None, None), (4, None, None)]


def test_strict_decoding_fails_whatever_is_read(spark):
    import pytest

    from tidewater.plans.feeds import strict_posts
    df = spark.createDataFrame([(1, "poll,4,5"), (2, "poll,x,5")], "seq long, line string")
    for read in (lambda d: d.count(), lambda d: d.select("seq").collect()):
        with pytest.raises(Exception, match="bad post line"):
            read(strict_posts(df))
    assert strict_posts(df.where("seq = 1")).collect() == [(1, "poll", 4, 5)]
