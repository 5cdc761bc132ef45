"""Telling documents fit for training from those that are not.

A classifier judges each document by itself.  Its evidence is then weighed with
what is known about where the document comes from: the share of unfit documents
is estimated for all of the corpus, for each host and for each path of a host,
every level shrinking towards the one above as far as its sites are sparse.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import prepare, saved, spare_names
from tidewater.tables import read_table

#: Labelled rows that the classifier is fitted on, at most.
FIT_ROWS = 50_000

#: Files that these rows are dealt over, for as many tasks to read.
FIT_TASKS = 32

#: Marker words kept, at most, and the log-likelihood ratio that a word needs
#: to be one; chance gives none of a million words this much.
MARKERS, LEAST_RATIO = 5_000, 40.0

#: Documents below this probability of being unfit stay.
UNFIT = 0.5

WORD = r"[^\W\d_]+"

#: Letters of the stems that are markers too: ``stem*`` is any longer word that
#: begins with ``stem``, so that inflected and compound words count together.
STEMS = range(4, 9)

#: The code points below 2^16 by kind: 0 other, 1 space, 2 small or caseless
#: letter, 3 capital, 4 digit, 5 the punctuation of prose.
KINDS = np.array([1 if c.isspace() else 3 if c.isupper() else 2 if c.isalpha() else 4 if c.isdigit()
                  else 5 if c in ".,;:?'\"()-’“”" else 0 for c in map(chr, range(1 << 16))], dtype=np.uint8)

FEATURES = ["other", "capitals", "digits", "punctuation", "again", "word_length", "length", "marked", "strongest"]


def describe(text: str, markers: dict[str, float], starts: set[str]) -> list[float]:
    """The ``FEATURES`` of a text: shares of kinds of characters, the share of
    words that repeat one of the two before, word length, the number of
    distinct words, and the sum and the maximum of what marks these.

    ``starts`` are the first letters of all ``markers``, as many as the shortest
    stem has.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kinds = np.bincount(KINDS[np.minimum(codes, len(KINDS) - 1)], minlength=6)
    letters, solid = max(1, kinds[2] + kinds[3]), max(1, len(codes) - kinds[1])
    words = re.findall(WORD, text.lower())
    count = max(1, len(words))
    again = sum(w == before or w == first for first, before, w in zip(words, words[1:], words[2:], strict=False))
    different = set(words)
    marked = [max(markers.get(form, 0.0) for form in (w, *[f"{w[:n]}*" for n in STEMS if len(w) > n]))
              for w in different if w[:STEMS[0]] in starts]
    return [kinds[0] / solid, kinds[3] / letters, kinds[4] / solid, kinds[5] / solid, again / count,
            letters / count / 10, len(different) / 1000, sum(marked) / 10, max(marked, default=0.0) / 10]


def marker_words(labelled: DataFrame) -> dict[str, float]:
    """Words and stems that tell unfit texts from fit ones, with their log odds.

    A word counts once for every pair of neighbours it is seen between, so that
    copies of one document do not make its words markers.  ``labelled`` has
    the ``words`` of each text, and ``unfit``.
    """
    def forms(word: Column) -> Column:
        return F.explode(F.array_compact(F.array(word, *[
            F.when(F.length(word) > n, F.concat(F.left(word, F.lit(n)), F.lit("*"))) for n in STEMS])))

    # first by plain counts, which are the larger ones, to have few words left to look at closely
    plain = labelled.select("unfit", F.explode("words").alias("w")).groupBy("w").agg(
        F.count_if("unfit").alias("bad"), F.count_if(~F.col("unfit")).alias("good"))
    seen = saved(plain.select("bad", "good", forms(F.col("w")).alias("word")).groupBy("word").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")), "words-seen")
    bad, good = plain.agg(F.sum("bad"), F.sum("good")).first()
    if not bad or not good:
        return {}
    likely = saved(telling(seen, bad, good, 20 * MARKERS).select(F.col("word").alias("likely")), "likely-markers")
    placed = labelled.select("unfit", F.explode(F.transform("words", lambda w, n: F.struct(
        w.alias("word"), F.xxhash64(F.get("words", n - 1), F.get("words", n + 1)).alias("between")))).alias("w"))
    close = (placed.select("unfit", "w.between", forms(F.col("w.word")).alias("word"))
             .join(F.broadcast(likely), F.col("word") == F.col("likely")).groupBy("word").agg(
                 F.count_distinct(F.when(F.col("unfit"), F.col("between"))).alias("bad"),
                 F.count_distinct(F.when(~F.col("unfit"), F.col("between"))).alias("good")))
    return {r["word"]: r["odds"] for r in telling(close, bad, good, MARKERS).collect()}


def telling(seen: DataFrame, bad: int, good: int, most: int) -> DataFrame:
    """The ``most`` words that speak most clearly for unfit texts, with ``odds``.

    ``seen`` has how often each ``word`` is in unfit and in fit texts (``bad``
    and ``good``), which have as many words in all as the arguments say.
    """
    share = bad / (bad + good)

    def part(n: str, expected: float) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / ((F.col("bad") + F.col("good")) * expected))).otherwise(0)

    odds = F.log((F.col("bad") + 0.5) / (bad + 1.0)) - F.log((F.col("good") + 0.5) / (good + 1.0))
    return (seen.withColumn("ratio", 2 * (part("bad", share) + part("good", 1 - share))).withColumn("odds", odds)
            .where((F.col("ratio") >= LEAST_RATIO) & (F.col("odds") >= 2))
            .orderBy(F.desc("ratio"), "word").limit(most))


def logistic(features: np.ndarray, unfit: np.ndarray, rounds: int = 25, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, the constant last.
    The penalty holds them finite where the classes do not overlap."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - unfit) + penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def scorer(markers: dict[str, float], weights: list[float] | None) -> Callable:
    """A worker function that turns texts into features, or into log odds of
    being unfit where there are ``weights``."""

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        starts = {m.removesuffix("*")[:STEMS[0]] for m in markers}
        for series in texts:
            rows = [describe(t or "", markers, starts) for t in series]
            if weights is None:
                yield pd.Series(rows)
            else:
                yield pd.Series(np.array(rows).reshape(-1, len(FEATURES)) @ weights[:-1] + weights[-1])

    return score


class Classifier:
    """Judges documents by their text.

    Fitted on ``labelled`` (``text``, boolean ``unfit``), of which the
    distinct rows are used; see ``labelled_sample`` for choosing a bounded number
    of them.  Without a row of each kind every document counts as fit.
    """

    def __init__(self, labelled: DataFrame):
        words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0))
        rows = saved(labelled.where("text is not null and unfit is not null")
                     .select("text", "unfit").distinct()
                     .repartition(FIT_TASKS).withColumn("words", words), "labelled")
        self.markers = marker_words(rows)
        features = F.pandas_udf(scorer(self.markers, None), "array<double>")
        known = rows.select("unfit", features("text").alias("x")).toPandas()
        unfit = known["unfit"].to_numpy(dtype=float)
        self.rate = float(unfit.mean()) if len(unfit) else 0.0
        if 0 < self.rate < 1:
            self.weights = logistic(np.array(known["x"].tolist()), unfit)
        else:
            self.weights = np.append(np.zeros(len(FEATURES)), -30.0)
            self.rate = 0.5

    def log_odds(self, text: Column) -> Column:
        return F.pandas_udf(scorer(self.markers, self.weights.tolist()), "double")(text)


def logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_rates(scored: DataFrame) -> DataFrame:
    """The share of unfit documents on each ``host`` and ``path``.

    ``scored`` has the probability ``p`` of each document.  A site's rate is the
    mean of a beta posterior around the rate one level up; the weight of that
    prior comes from how far the sites of the level scatter (method of moments).
    Hosts and paths may be null.
    """
    paths = saved(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("unfit")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("unfit").alias("host_unfit"))
    total, unfit = paths.agg(F.sum("n"), F.sum("unfit")).first()
    rate = min(max((unfit or 0.0) / (total or 1), 1e-4), 1 - 1e-4)

    def prior_weight(sites: DataFrame, n: str, share: Column, above: Column) -> float:
        """Rows that the level above counts for."""
        spread, chance, weight = sites.agg(
            F.sum(F.col(n) * (share - above) ** 2), F.sum(above * (1 - above)), F.sum(n)).first()
        between = ((spread or 0.0) - (chance or 0.0)) / (weight or 1)
        return min(max(rate * (1 - rate) / between - 1, 1.0), 1e6) if between > 0 else 1e6

    weight = prior_weight(hosts, "host_n", F.col("host_unfit") / F.col("host_n"), F.lit(rate))
    hosts = hosts.select(F.col("host").alias("site"), ((F.col("host_unfit") + weight * rate) / (F.col("host_n") + weight)).alias("host_rate"))
    both = saved(paths.join(hosts, F.col("host").eqNullSafe(F.col("site"))).select(
        "host", "path", "n", "unfit", "host_rate"), "hosts")
    weight = prior_weight(both, "n", F.col("unfit") / F.col("n"), F.col("host_rate"))
    return both.select("host", "path", (
        (F.col("unfit") + weight * F.col("host_rate")) / (F.col("n") + weight)).alias("rate"))


def judge(docs: DataFrame, classifier: Classifier, host: Column, path: Column, text: str = "text",
          keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``p_unfit``, the probability that a document is unfit.

    The classifier's evidence counts in full, and the rate of the document's
    site takes the place of the rate among the labelled rows.  Null texts are
    judged as empty ones; rows without host or path are a site of their own; an
    input column ``p_unfit`` is replaced.  An empty table gives an empty result.
    Each text is judged once: the scores are written to the shared folder with the
    columns to ``keep`` (by default all).
    """
    docs = docs.drop("p_unfit")
    keep = keep or docs.columns
    h, p, odds = spare_names(docs, "_host", "_path", "_odds")
    placed = docs.withColumn(h, host).withColumn(p, path)
    scored = saved(placed.select(*keep, h, p, classifier.log_odds(F.col(text)).alias(odds)), "log-odds")
    rates = saved(site_rates(scored.select(F.col(h).alias("host"), F.col(p).alias("path"),
                                           (1 / (1 + F.exp(-F.col(odds)))).alias("p"))), "site-rates")
    joined = scored.join(rates, scored[h].eqNullSafe(rates["host"]) & scored[p].eqNullSafe(rates["path"]))
    final = F.col(odds) - float(np.log(classifier.rate / (1 - classifier.rate))) + logit(rates["rate"])
    return joined.withColumn("p_unfit", 1 / (1 + F.exp(-final))).select(
        *[scored[c] for c in keep], "p_unfit")


def labelled_sample(docs: DataFrame, unfit: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``unfit`` of ``rows`` labelled documents with different texts,
    those of lowest hash.

    Documents meet their labels by the hash of their text alone; only the texts of
    the sample, whose ids are few enough to send everywhere, are read in full.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(unfit, "doc_id")
    chosen = (hashed.groupBy("hash", "unfit").agg(F.min("doc_id").alias("doc_id"))
              .orderBy("hash", "unfit").limit(rows).select("doc_id", "unfit"))
    return docs.join(F.broadcast(saved(chosen, "labelled-ids")), "doc_id").select("text", "unfit")


def judged_documents(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` judged by a classifier fitted on the ``labels`` of some of them.

    Unfit is what is labelled as of no quality or as toxic.  The host is the
    document's source, and its paths are the source's languages.
    """
    unfit = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unfit"))
    return judge(docs, Classifier(labelled_sample(docs, unfit, FIT_ROWS)), F.col("source"), F.col("lang"), keep=keep)


def fit_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents worth training on, with their probability of being unfit."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    judged = judged_documents(docs, read_table(spark, tables_dir, "labels"), ["doc_id", "source", "lang"])
    return judged.where(F.col("p_unfit") < UNFIT)
