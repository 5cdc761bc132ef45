"""The insults here stand for any word that marks unfit texts."""

from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, documents, prose
from tidewater.llm import quality


def made(n):
    text = prose(n, 40 + n % 60)
    if n % 4 == 0:
        return " ".join(f"{w}{'#$%'[i % 3] * 3}" for i, w in enumerate(text.split()))
    return text.replace(" ", " pillock ", 1).replace(". ", " nitwits ", 2) if n % 4 == 1 else text


def test_judges_held_out_documents(spark):
    docs = documents(spark, [made(n) for n in range(600)]).selectExpr("*", "1 as P_unfit", "2 as _odds", "3 as rate")
    labels = spark.range(400).selectExpr("id as doc_id", "int(id % 4 != 0) as quality", "int(id % 4 = 1) as toxic")
    labels = labels.unionByName(labels).unionByName(labels.selectExpr("null as doc_id", "0 as quality", "1 as toxic"))
    out = quality.judged_documents(docs, labels)
    assert out.columns == [c for c in docs.columns if c != "P_unfit"] + ["p_unfit"]
    rows = [r for r in out.collect() if r.doc_id >= 400]
    right = sum((r.p_unfit >= quality.UNFIT) == (r.doc_id % 4 < 2) for r in rows)
    assert len(rows) == 200 and right >= 194


def test_copies_of_a_labelled_text_count_once(spark, monkeypatch):
    monkeypatch.setattr(quality, "FIT_ROWS", 100)
    rows = [(made(2), False)] * 300 + [(made(4 * n), True) for n in range(20)]
    assert quality.Classifier(spark.createDataFrame(rows, "text string, unfit boolean")).rate == 20 / 21


def test_labelled_sample_holds_different_texts(spark):
    texts = [made(2)] * 300 + [made(4 * n) for n in range(50)]
    docs = documents(spark, texts)
    unfit = spark.range(len(texts)).selectExpr("id as doc_id", "id >= 300 as unfit")
    rows = quality.labelled_sample(docs, unfit, 40).collect()
    assert len(rows) == len({r.text for r in rows}) == 40
    assert len(quality.labelled_sample(docs, unfit, 1000).collect()) == 51


def test_sparse_sites_shrink_towards_what_is_above_them(spark):
    rows = [("good", "a", 0.0)] * 300 + [("bad", "a", 1.0)] * 250 + [("bad", "b", 0.0)] * 50 + [("new", None, 1.0), (None, "a", 0.0)]
    rates = {(r.host, r.path): r.rate for r in quality.site_rates(
        spark.createDataFrame(rows, "host string, path string, p double")).collect()}
    assert len(rates) == 5
    assert rates["good", "a"] < 0.05 and rates["bad", "a"] > 0.95 and rates["bad", "b"] < 0.2
    assert 0.3 < rates["new", None] < 1 and 0 < rates[None, "a"] < 0.5


def test_odd_texts_and_missing_labels(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("source", F.lit(None).cast("string"))
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality.judged_documents(docs, none).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.p_unfit < quality.UNFIT for r in rows)
    assert quality.judged_documents(documents(spark, []), none).collect() == []
