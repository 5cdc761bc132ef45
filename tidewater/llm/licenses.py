"""Finding licence notices in texts.

Short phrases are looked up word by word.  Whole notices are found by an exact
set-similarity join of text blocks (lines, and overlapping windows of words that
run across line ends) with notice templates: tokens are
ordered from the globally rarest to the most frequent, and a block can only
hold enough of a template's tokens if it holds one of the template's rarest
few.  Blocks are joined on those, pruned by length and by position in that
order (a pair is taken up at the first word that both have), and what is left
is compared in full.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import ascii_lower, digest, prepare, running, saved, spare_names
from tidewater.tables import read_table

#: Everything between words: ASCII characters other than letters and digits,
#: in lower-cased text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that alone mark a licence, with the labels they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence notices by label, in words.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may obtain a copy of the license at http www apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
            "gnu general public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]

#: Share of a template's distinct words that a block must hold.  Across line ends,
#: a notice may be longer than its template by as much.
CONTAINMENT = 0.8


def spaced_words(text: Column) -> Column:
    """The words of lower-cased ``text``, each with one space before it."""
    words = F.btrim(F.regexp_replace(text, BETWEEN_WORDS, " "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words))


def count_words(spaced: Column) -> Column:
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))


def phrase_places(spaced: Column, phrase: str) -> Column:
    """Word numbers, from 0, at which ``phrase`` starts (null if nowhere)."""
    gaps = F.transform(F.split(spaced, rf" {phrase}(?= |\z)", -1), count_words)
    size = len(phrase.split())
    steps = F.transform(F.slice(gaps, 1, F.size(gaps) - 1), lambda gap: gap + size)
    places = F.transform(running(steps, lambda a, b: a + b), lambda end: end - size)
    return F.when(F.contains(spaced, F.lit(f" {phrase}")), places)


def words_in(text: Column) -> Column:
    """The words of lower-cased ``text``, as an array."""
    return F.split(F.ltrim(spaced_words(text)), " ")


def ranked_templates(docs: DataFrame, templates: DataFrame, text: Column) -> DataFrame:
    """Templates with their words ordered from the globally rarest on: ``ranked``.

    The frequency of a word is how often all lower-cased texts of ``docs`` have it.
    """
    words = templates.select("template", "label", "room", F.explode("words").alias("word"))
    seen = (docs.select(F.explode(words_in(text)).alias("word"))
            .join(words.select("word").distinct(), "word").groupBy("word").count())
    ordered = words.join(seen, "word", "left").select(
        "template", "label", "room", F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word").alias("w"))
    return ordered.groupBy("template", "label", "room").agg(
        F.transform(F.array_sort(F.collect_list("w")), lambda w: w["word"]).alias("ranked"))


def text_blocks(text: Column, room: int) -> Column:
    """The blocks of lower-cased ``text``, as arrays of words: its lines, and if
    there are several, windows of which one holds any ``room`` words in a row."""

    def block(run: Column, wrapped: bool) -> Column:
        return F.struct(run.alias("run"), F.lit(wrapped).alias("wrapped"))

    lines = F.transform(F.split(text, "\n", -1), lambda line: block(words_in(line), False))
    # the words are bound to a name, so that they are cut once and not for every window
    windows = F.flatten(F.transform(F.array(words_in(text)), lambda run: F.transform(
        F.sequence(F.lit(1), F.size(run), F.lit(room)), lambda at: block(F.slice(run, at, 2 * room), True))))
    return F.when(F.contains(text, F.lit("\n")), F.concat(lines, windows)).otherwise(lines)


def notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
            threshold: float = CONTAINMENT, text: str = "text") -> DataFrame:
    """The labels whose templates have at least ``threshold`` of their distinct words in
    a block of a text: a line anywhere, a window in a stretch hardly longer than the
    template.

    Returns ``same`` (identity of the text), ``label`` and ``containment`` (the highest),
    once for texts that occur repeatedly.  The templates are a given list of any length.
    """
    spark, lower = docs.sparkSession, ascii_lower(F.col(text))
    rooms = [math.ceil(len(words.split()) / threshold) for _, words in templates]
    given = json.dumps([{"template": n, "label": label, "room": rooms[n], "words": list(dict.fromkeys(words.split()))}
                        for n, (label, words) in enumerate(templates)])
    table = spark.range(1).select(F.inline(F.from_json(
        F.lit(given), "array<struct<template: int, label: string, room: int, words: array<string>>>")))

    need = F.ceil(F.lit(threshold) * F.size("ranked")).cast("int")
    ranked = ranked_templates(docs, table, lower).withColumn("need", need)
    # a block without any of these words lacks too many of the template's
    prefixes = saved(ranked.select("*", F.explode(F.slice(
        "ranked", 1, F.size("ranked") - F.col("need") + 1)).alias("word")), "notice-prefixes")

    # as many words as the templates need, however large the corpus
    rare = F.split(F.lit(" ".join(r["word"] for r in prefixes.select("word").distinct().collect())), " ")
    noted = docs.select(digest(F.col(text)).alias("same"), lower.alias("lower"),
                        F.array_intersect(words_in(lower), rare).alias("rare")).where(F.size("rare") > 0)
    blocks = noted.select("same", "rare", F.explode(text_blocks(F.col("lower"), max(rooms))).alias("b"))
    shared = F.array_intersect("ranked", "run")
    stretches = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("run") - F.col("room") + 1)), lambda at: (
        F.size(F.array_intersect(F.slice("run", at, F.col("room")), F.col("ranked")))))
    return (blocks.select("same", "b.*", F.explode(F.array_intersect("b.run", "rare")).alias("word"))
            .join(prefixes, "word")
            .where(F.size("run") >= F.col("need"))
            # of the shared words, the first in rank order stands for the pair
            .where((F.get(shared, F.lit(0)) == F.col("word")) & (F.size(shared) >= F.col("need")))
            .withColumn("held", F.when(F.col("wrapped"), F.array_max(stretches)).otherwise(F.size(shared)))
            .where(F.col("held") >= F.col("need"))
            .groupBy("same", "label").agg(F.max(F.col("held") / F.size("ranked")).alias("containment")))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licence marks of each text.

    Adds ``n_words``, ``places`` (word numbers of all phrases, in order),
    ``base_labels`` and ``labels`` (distinct and sorted; the second also has
    those of whole notices) and ``score``: the highest containment of a notice,
    1 if only a phrase was found, else 0.  Input columns of these names are
    replaced.  A null or empty text has no words and no marks.
    """
    docs = docs.drop("n_words", "places", "base_labels", "labels", "score")
    same, spaced, noted, best = spare_names(docs, "_same", "_spaced", "_noted", "_best")
    whole = notices(docs, text=text).groupBy(F.col("same").alias(same)).agg(
        F.collect_set("label").alias(noted), F.max("containment").alias(best))

    found = {label: phrase_places(F.col(spaced), phrase) for phrase, label in PHRASES.items()}
    none = F.array().cast("array<int>")
    marked = (docs.withColumn(same, digest(F.col(text)))
              .withColumn(spaced, spaced_words(ascii_lower(F.coalesce(text, F.lit("")))))
              .withColumn("n_words", count_words(F.col(spaced)).cast("long"))
              .withColumn("places", F.array_sort(F.concat(*[F.coalesce(p, none) for p in found.values()])))
              .withColumn("base_labels", F.array_sort(F.filter(F.array(
                  *[F.when(F.size(p) > 0, label) for label, p in found.items()]), lambda x: x.isNotNull())))
              .drop(spaced))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce(noted, F.array().cast("array<string>"))))
    return (marked.join(saved(whole, "noted-texts"), same, "left").withColumn("labels", labels)
            .withColumn("score", F.coalesce(best, F.when(F.size("places") > 0, 1.0).otherwise(0.0)))
            .select(*docs.columns, "n_words", "places", "base_labels", "labels", "score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of words, the places of licence phrases and the
    labels of all licences found."""
    prepare(spark)
    out = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
