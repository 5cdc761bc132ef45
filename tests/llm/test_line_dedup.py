from collections import Counter

import pytest

from tests.llm.corpus import ODD_TEXTS, documents, prose
from tidewater.llm import line_dedup

STRIP = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(STRIP))


def by_hand(texts, min_docs):
    docs = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if docs[key(x)] < min_docs]
        yield t if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("batches", [1, 7])
def test_same_as_counting_by_hand(spark, batches):
    shared = ["Sign up NOW", " sign up now\t", "ÉTÉ", "été", "Zwölf"]
    texts = ODD_TEXTS + [f"{prose(n, 20)}\n{shared[n % 5]}\n\n{shared[0] if n % 3 else 'rare'}" for n in range(40)]
    texts += [shared[0]] * 3
    got = line_dedup.drop_shared_lines(documents(spark, texts), min_docs=9, batches=batches).collect()
    got = [(r.text, r.n_lines, r.n_dropped) for r in sorted(got, key=lambda r: r.doc_id)]
    assert got == list(by_hand(texts, 9))


def test_a_text_of_many_lines(spark):
    text = "\n".join(f"line {n}" if n % 2 else f"own {n}" for n in range(200_000))
    other = "\n".join(f"LINE {n} " for n in range(1, 200_000, 2))
    got = line_dedup.drop_shared_lines(documents(spark, [text, other]), min_docs=2).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_dropped) for r in got] == [(200_000, 100_000), (100_000, 100_000)]
    assert got[0].text == "\n".join(f"own {n}" for n in range(0, 200_000, 2)) and got[1].text == ""


def test_runs_are_merged_and_settle_shared_lines(spark):
    runs = line_dedup.LineRuns(enough=3, fanout=2)
    for _ in range(5):
        runs.add(spark.createDataFrame([((1, 1), 1), ((2, 2), 3)], "line struct<a: long, b: long>, docs long"))
    assert sum(map(len, runs.levels)) <= 3
    stored = {tuple(r.line): r.docs for r in runs.merged([x for level in runs.levels for x in level]).collect()}
    assert stored[2, 2] == 3 and stored[1, 1] == 3
    assert {tuple(r.line) for r in runs.shared().collect()} == {(1, 1), (2, 2)}


def test_empty_table_and_clashing_names(spark):
    docs = documents(spark, []).selectExpr("*", "1 as _same", "'x' as N_LINES")
    out = line_dedup.drop_shared_lines(docs)
    assert out.collect() == [] and out.columns[-3:] == ["_same", "n_lines", "n_dropped"]
