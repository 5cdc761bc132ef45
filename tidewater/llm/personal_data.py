"""Finding personal data in texts.

Four patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  What they find teaches further ones: the words before a find
("card number", "reach me on") are lexical patterns, and a pattern is trusted
as far as what follows it is personal data.  Patterns and instances score each
other in a few rounds over the whole corpus; then every identifier that follows
a trusted pattern is reported too, whatever its format.
All positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import apart_from, digest, pattern_spans, prepare, saved, spare_names
from tidewater.tables import read_table

# A run that cannot start a match at its first character cannot start one later
# either, so matches start at the first or straight after the match before (\G).
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Four numbers of at most 255.
IP_RANGE = r"^0*(\d{1,2}|1\d\d|2[0-4]\d|25[0-5])(\.0*(\d{1,2}|1\d\d|2[0-4]\d|25[0-5])){3}\z"

#: Kinds of finds in the order in which they are listed.
KINDS = ["email", "ip", "card", "phone", "learned"]

#: What may be an identifier of unknown format: up to eight letters, then digits
#: and letters with single separators, six digits or more in all.
CANDIDATE = r"(?<![A-Za-z0-9])[A-Za-z]{0,8}[0-9](?:[./-]?[A-Za-z0-9])++"
LEAST_DIGITS = 6

#: How many characters before an identifier are searched for its two last words.
CONTEXT = 64

#: Rounds of scoring, and the score from which a pattern is trusted.
ROUNDS = 3
TRUSTED = 0.8

#: An identifier that only its patterns speak for counts half at most.
UNSEEN = 0.5

PLACES = "array<struct<kind: int, start: int, end: int>>"


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def seeds(text: Column) -> list[Column]:
    """The matches of the four patterns that are what they look like."""
    card = F.filter(pattern_spans(text, CARD), lambda m: F.length(digits_of(m["found"])).between(16, 19)
                    & F.call_function("luhn_check", digits_of(m["found"])))
    return [
        pattern_spans(text, EMAIL),
        F.filter(pattern_spans(text, IP), lambda m: m["found"].rlike(IP_RANGE)),
        card,
        F.filter(pattern_spans(text, PHONE), lambda m: F.length(digits_of(m["found"])).between(8, 15)),
    ]


def placed(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                 m["end"].alias("end")))


def lexical_patterns(before: Column) -> Column:
    """The last word before an identifier, and the last two together."""
    tail = F.lower(F.right(before, F.lit(CONTEXT)))
    last = F.regexp_extract(tail, r"(\p{L}+)[^\p{L}]*\z", 1)
    both = F.regexp_extract(tail, r"(\p{L}+[^\p{L}]+\p{L}+)[^\p{L}]*\z", 1)
    words = F.array(last, F.regexp_replace(both, r"[^\p{L}]+", " "))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def mentions(docs: DataFrame, text: str) -> DataFrame:
    """Every identifier with its text's identity (``same``), place, patterns, and
    whether one of the four kinds (``seed``); a text's copies count once."""
    rows = docs.select(F.col(text).alias("t")).where(F.col("t").rlike("[0-9@]"))
    for kind, found in enumerate(seeds(F.col("t"))):
        rows = rows.withColumn(KINDS[kind], found)
    known = F.concat(*KINDS[:4])
    others = F.filter(pattern_spans(F.col("t"), CANDIDATE), lambda m: F.length(digits_of(m["found"])) >= LEAST_DIGITS)

    def marked(spans: Column, seed: bool) -> Column:
        return F.transform(spans, lambda m: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.lit(seed).alias("seed"),
            F.xxhash64(F.lower(m["found"])).alias("instance"), lexical_patterns(m["before"]).alias("patterns")))

    rows = rows.select(digest(F.col("t")).alias("same"), known.alias("known"), others.alias("others"))
    rows = rows.where("size(known) + size(others) > 0")
    return (rows.select("same", F.explode(F.concat(
        marked(F.col("known"), True), marked(apart_from(F.col("others"), F.col("known")), False))).alias("m"))
        .select("same", "m.*").distinct())


def trusted_patterns(found: DataFrame) -> DataFrame:
    """The patterns (``pattern``) that nearly always precede personal data.

    A pattern's score is the mean belief in its distinct instances, with one
    more that is not believed.  Seeds are believed in full; another instance as
    far as any of its patterns is, halved.
    """
    edges = saved(found.select(F.explode("patterns").alias("pattern"), "instance", "seed")
                  .groupBy("pattern", "instance").agg(F.max("seed").alias("seed")), "pattern-instances")
    belief = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
    scored = edges.withColumn("belief", F.lit(0.0))
    for last in [False] * (ROUNDS - 1) + [True]:
        scores = saved(scored.groupBy("pattern").agg((F.sum(belief) / (F.count("*") + 1)).alias("score")),
                       "pattern-scores")
        if last:
            return scores.where(F.col("score") >= TRUSTED).select("pattern")
        doubt = F.exp(F.sum(F.log(1 - F.col("score"))))
        beliefs = saved(edges.where("not seed").join(scores, "pattern").groupBy("instance")
                        .agg(((1 - doubt) * UNSEEN).alias("belief")), "instance-beliefs")
        scored = edges.join(beliefs, "instance", "left")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: an array of structs (kind, start, end).

    ``kind`` numbers ``KINDS``; spans are ordered by kind, then start.  Spans of
    the first four kinds may overlap each other, learned ones overlap none.  A
    null or empty text has none; an input column ``personal_data`` is replaced.
    Copies of a text get the same spans and do not make a pattern more credible.
    """
    docs = docs.drop("personal_data")
    same, learned = spare_names(docs, "_same", "_learned")
    found = saved(mentions(docs, text), "identifiers")
    unseen = found.where("not seed").select("same", "start", "end", F.explode("patterns").alias("pattern"))
    spans = saved(unseen.join(trusted_patterns(found), "pattern")
                  .select(F.col("same").alias(same), F.struct(F.lit(4).alias("kind"), "start", "end").alias(learned))
                  .groupBy(same).agg(F.collect_set(learned).alias(learned)), "learned-identifiers")
    base = F.concat(*[placed(m, kind) for kind, m in enumerate(seeds(F.coalesce(text, F.lit(""))))])
    return (docs.withColumn("personal_data", base).withColumn(same, digest(F.col(text)))
            .join(spans, same, "left")
            .withColumn("personal_data", F.array_sort(F.concat(
                "personal_data", F.coalesce(learned, F.array().cast(PLACES)))))
            .select(*docs.columns, "personal_data"))


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of finds of each pattern, a checksum of their
    spans, and the spans of all finds."""
    prepare(spark)
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def of(kind: int) -> Column:
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    by_pattern = F.filter("personal_data", lambda s: s["kind"] < 4)
    return found.select("doc_id", *[of(kind) for kind in range(4)],
                        F.sha2(spans_text(by_pattern), 256).alias("base_sha256"),
                        spans_text(F.col("personal_data")).alias("spans"))
