import random

import numpy as np

from tests.llm.corpus import ODD_TEXTS, documents, prose
from tidewater.llm import benchmark_leaks

PASSAGES = [prose(100 + n, 12 + 5 * n) for n in range(8)] + [
    None, "", " \n", "short", prose(100, 12), "ab " * 40, "What is the capital of Peru?", "Who won it"]


def fewest_edits(passage, text):
    """Edits from ``passage`` to the nearest part of ``text``, cell by cell."""
    plain = [" " if c in "\t\n\x0b\x0c\r" else c for c in text.lower()]
    row = [0] * (len(plain) + 1)
    for n, p in enumerate(passage.lower().replace("\n", " "), 1):
        new = [n]
        for m, c in enumerate(plain, 1):
            new.append(min(row[m - 1] + (c != p), row[m] + 1, new[-1] + 1))
        row = new
    return min(row)


def damaged(text, edits, seed):
    r, out = random.Random(seed), list(text)
    for _ in range(edits):
        at = r.randrange(len(out))
        out[at:at + 1] = r.choice([[], [out[at], "q"], ["q"]])
    return "".join(out)


def test_finds_what_aligning_everything_finds(spark):
    texts = ODD_TEXTS[:4] + ODD_TEXTS[5:] + ["ab " * 60, PASSAGES[3].upper()]
    for n, passage in enumerate(PASSAGES[:8] + PASSAGES[-2:]):
        for share in (0, 0.05, 0.09, 0.13):
            texts.append(f"{prose(n, 30)} {damaged(passage, int(len(passage) * share), n)}\n{prose(n + 50, 20)}")
    want = {}
    for doc, text in enumerate(texts):
        for item, passage in enumerate(PASSAGES):
            if passage and len(passage) >= benchmark_leaks.Q:
                edits = fewest_edits(passage, text or "")
                if edits <= benchmark_leaks.allowed_edits(np.array(len(passage))):
                    want[doc, item] = edits
    bench = spark.createDataFrame(list(enumerate(PASSAGES)), "item_id int, text string")
    docs = documents(spark, texts).selectExpr("*", "1 as item", "2 as edits")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert got == want and len(want) > 20
    left = benchmark_leaks.drop_leaks(docs, bench)
    assert {r.doc_id for r in left.collect()} == set(range(len(texts))) - {doc for doc, _ in want}
    assert left.columns == docs.columns


def test_a_passage_across_cuts_of_a_long_text_and_blocks_of_passages(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 300)
    passages = benchmark_leaks.Passages([benchmark_leaks.characters(PASSAGES[7])])
    monkeypatch.setattr(benchmark_leaks, "SCAN", 1000)
    for before in range(800, 1100, 7):
        text = benchmark_leaks.characters("x" * before + PASSAGES[7] + "y" * 3000)
        assert any(passages.align(text, i, d)[0] == 0 for _, i, d in passages.regions([text]))
    bench = spark.createDataFrame(list(enumerate(PASSAGES)), "item_id int, text string")
    found = benchmark_leaks.find_leaks(documents(spark, PASSAGES[:8]), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} >= {(n, n) for n in range(8)}


def test_short_passages_stand_as_whole_words(spark):
    bench = spark.createDataFrame([(1, "Peru"), (2, "4 + 4"), (3, "é"), (4, "Peru"), (5, "no")], "item_id int, text string")
    texts = ["in peru.", "Peruvian", "it is 4 +\t4", "14 + 4", "É", "né", "", None, "No", "peru"]
    found = benchmark_leaks.find_leaks(documents(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id, r.edits, r.end_char) for r in found} == {
        (0, 1, 0, 7), (0, 4, 0, 7), (2, 2, 0, 11), (4, 3, 0, 1), (8, 5, 0, 2), (9, 1, 0, 4), (9, 4, 0, 4)}


def test_leaking_rows_without_an_id_go(spark):
    bench = spark.createDataFrame([(1, PASSAGES[5])], "item_id int, text string")
    docs = documents(spark, [f"x {PASSAGES[5]}", "clean", None]).selectExpr("cast(null as long) as doc_id", "text")
    assert [r.text for r in benchmark_leaks.drop_leaks(docs, bench).orderBy("text").collect()] == [None, "clean"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id int, text string")
    assert benchmark_leaks.find_leaks(documents(spark, ODD_TEXTS), none).collect() == []
    assert benchmark_leaks.drop_leaks(documents(spark, []), none).collect() == []
