"""Finding credentials in texts.

Three patterns find keyed assignments, cloud access ids and hex strings.
Beyond them, a window slides over every long token that could be a key; where
the Shannon entropy of the window's characters is too high for its character
class, the token is reported as random, unless the allow list explains it.
All positions are code points, ends exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import apart_from, let, pattern_spans, prepare, spare_names
from tidewater.tables import read_table

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_ID = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"

#: Kinds of findings, in the order in which those of equal start are listed.
KINDS = ["assign", "access", "hex", "random"]

#: Characters per entropy window.
WINDOW = 20

#: A whole token of at least ``WINDOW`` characters with a digit, or with a
#: capital after a small letter: prose has neither.
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_=-]{%d,}" % WINDOW)

#: Character classes, the narrowest first, and the entropy in bits per character
#: from which a window counts as random: 19 of 20 windows drawn evenly from the
#: class's alphabet (16, 32, 36, 62 and 64 characters) have as much.
CLASS_BITS = [
    ("^[0-9a-fA-F]+$", 3.04),
    ("^([A-Z2-7]+|[a-z2-7]+)=*$", 3.48),
    ("^([A-Z0-9]+|[a-z0-9]+)$", 3.54),
    ("^[A-Za-z0-9]+$", 3.78),
    ("", 3.78),
]

#: Tokens that look random but are not secret: identifiers in UUID form,
#: digits and separators only, placeholders, and alphabets written out.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9+/_=-]+$",
    r"(?i)example|placeholder|changeme|your[_-]",
    r"(?i)abcdefgh|01234567",
]

#: Runs of letters or digits: the words and numbers that paths, addresses and
#: identifiers are put together from, and the characters that these have on average.
#: In random tokens of both cases, letters and digits change after about two.
WORD_RUN, WORD_CHARS = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+", 3

#: c * log2(c) for every count a window can hold.
COUNT_BITS = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern``, leftmost first, as structs of start, kind
    number, end and the matched string."""
    return F.transform(pattern_spans(text, pattern), lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"),
        m["found"].alias("found")))


def peak_entropy(token: Column) -> Column:
    """The highest entropy of any ``WINDOW`` consecutive characters of ``token``.

    The sum of c * log2(c) over the window's character counts is carried along;
    a step changes only the counts of the character that enters and the one
    that leaves.
    """
    bits = F.array(*[F.lit(b) for b in COUNT_BITS])

    def f(count: Column) -> Column:
        return F.element_at(bits, count + 1)

    def count(window: Column, char: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, char, F.lit("")))

    def step(state, at):
        window = F.substring(token, F.greatest(at - WINDOW, F.lit(1)), F.least(at - 1, F.lit(WINDOW)))
        enters = F.substring(token, at, F.lit(1))
        leaves = F.when(at > WINDOW, F.substring(token, at - WINDOW, F.lit(1)))
        out = F.when(leaves.isNull(), 0.0).otherwise(f(count(window, leaves)) - f(count(window, leaves) - 1))
        before = count(window, enters) - F.coalesce((leaves == enters).cast("int"), F.lit(0))
        total = state["sum"] - out + f(before + 1) - f(before)
        entropy = F.when(at >= WINDOW, math.log2(WINDOW) - total / WINDOW).otherwise(0.0)
        return F.struct(total.alias("sum"), F.greatest(state["peak"], entropy).alias("peak"))

    first = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("peak"))
    return F.aggregate(F.sequence(F.lit(1), F.length(token)), first, step, lambda state: state["peak"])


def made_of_words(token: Column) -> Column:
    """Whether a token of both cases, or with separators, is a path or an identifier."""
    runs = F.regexp_count(token, F.lit(WORD_RUN))
    signs = F.length(F.regexp_replace(token, "[+/_=-]", ""))
    return (token.rlike("[a-z][A-Z]|[A-Z][a-z]") | token.rlike("[+/_-]")) & (signs >= runs * WORD_CHARS)


def looks_random(token: Column) -> Column:
    allowed = made_of_words(token)
    for pattern in ALLOWED:
        allowed = allowed | token.rlike(pattern)
    bar = F.coalesce(*[F.when(token.rlike(pattern), bits) for pattern, bits in CLASS_BITS])
    return F.when(allowed, False).otherwise(peak_entropy(token) >= bar)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of structs (start, kind, end, found).

    ``kind`` numbers ``KINDS``.  Spans are ordered by start, then kind.  Random
    tokens are left out where a pattern's span already overlaps them.  A null
    or empty text has none; an input column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    whole, known = spare_names(docs, "_whole", "_known")
    t = F.col(whole)
    assigned = F.filter(matches(t, ASSIGNMENT, "assign"),
                        lambda m: F.length(F.regexp_extract(m["found"], ASSIGNMENT, 2)) >= 12)
    access = F.when(F.contains(t, F.lit("AKIA")), matches(t, ACCESS_ID, "access"))
    empty = F.array().cast("array<struct<start: int, kind: int, end: int, found: string>>")
    patterns = F.concat(assigned, F.coalesce(access, empty), matches(t, HEX, "hex"))
    random = F.filter(matches(t, CANDIDATE, "random"), lambda m: looks_random(m["found"]))
    return (docs.withColumn(whole, F.coalesce(text, F.lit(""))).withColumn(known, patterns)
            .withColumn("secrets", F.array_sort(F.concat(F.col(known), let(
                random, lambda tokens: apart_from(tokens, F.col(known))))))
            .select(*docs.columns, "secrets"))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of findings of each pattern, a checksum of
    their spans, and the spans of all findings."""
    prepare(spark)
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    by_pattern = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                        of("hex").alias("n_hex"), F.sha2(spans_text(by_pattern), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))
