import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import ODD_TEXTS, documents, prose
from tidewater.llm import components, near_duplicates


def roots(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_equal_union_find(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 150, (90, 2))] + [(n, n + 1) for n in range(200, 240)]
    got = components.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = roots(pairs)
    assert {r.node: r.root for r in got} == {x: r for x, r in want.items() if x != r}
    a, b = components.forest(*np.array(pairs).T)
    assert dict(zip(a.tolist(), b.tolist(), strict=True)) == {x: r for x, r in want.items() if x != r}


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return Counter(tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))) if words else text or ""


def similar(a, b):
    a, b = shingles(a), shingles(b)
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    return sum((a & b).values()) >= 0.8 * sum((a | b).values())


def edited(text, every, seed):
    words = text.split(" ")
    words[seed % every::every] = [f"new{seed}" for _ in words[seed % every::every]]
    return " ".join(words)


TEXTS = ODD_TEXTS + [edited(prose(7, 300), 70, n) for n in range(25)] + [edited(prose(8, 200), 12, n) for n in range(5)] + [
    prose(9, 200) + " " + prose(50 + n, 60 + 40 * n) for n in range(8)] + ["One two three.", "one, TWO three", "!!!", "???"]


@pytest.mark.parametrize("block", [4, 10_000])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    want = roots([(i, j) for i in range(len(TEXTS)) for j in range(i, len(TEXTS)) if similar(TEXTS[i], TEXTS[j])])
    kept = near_duplicates.drop_near_duplicates(documents(spark, TEXTS).selectExpr("*", "1 as _same")).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(want.values()))
    assert {r.doc_id: r.text for r in kept} == {r: TEXTS[r] for r in want.values()}


@pytest.mark.parametrize("block", [300, 10_000])
def test_copies_edited_independently_stay_with_their_original(spark, monkeypatch, block):
    """Each copy is like the original, but hardly any is like another copy."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = np.random.default_rng(6)
    original = [f"w{n}" for n in range(300)]
    texts = [" ".join(original)]
    for copy in range(1000):
        words = original.copy()
        for at in rng.choice(60, 5, replace=False):
            words[at * 5 + 2] = f"new{copy}"
        texts.append(" ".join(words))
    assert all(similar(texts[0], t) for t in texts) and not similar(texts[1], texts[2])
    assert [r.doc_id for r in near_duplicates.drop_near_duplicates(documents(spark, texts)).collect()] == [0]


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50)])
    docs = docs.unionByName(docs).unionByName(docs.selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars"))
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 1]
    nulls = docs.where("doc_id is null")
    assert near_duplicates.drop_near_duplicates(nulls).count() == 2
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).collect() == []


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1000, 400).astype(np.int32)
    b = a.copy()
    b[100:160] = rng.integers(2000, 3000, 60)
    cells, sizes = near_duplicates.shingle_cells([a, b])
    x, y = np.split(cells, [sizes[0]])
    true = len(np.intersect1d(x, y)) / len(np.union1d(x, y))
    darts = near_duplicates.dart_signatures(cells, sizes, 2000)
    assert abs((darts[0] == darts[1]).mean() - true) < 0.05
