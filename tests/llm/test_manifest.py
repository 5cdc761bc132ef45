import hashlib
import zlib

import pytest

from tests.llm.corpus import ODD_TEXTS, SCHEMA, documents
from tidewater.llm import manifest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def ascend(nodes: list[str]) -> list[list[str]]:
    """All levels of a tree, built in one piece."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][n:n + 16]) for n in range(0, len(levels[-1]), 16)])
    return levels


def plain_manifest(rows: list[tuple]) -> dict:
    """What the job returns, per doc_id; rows are (doc_id, source, lang, n_chars, text)."""
    sources = {}
    for row in sorted(rows):
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: ascend([leaf(r) for r in sources[s]]) for s in names}
    top = ascend([trees[s][-1][0] for s in names])

    def fold(digest, places):
        siblings = []
        for levels, at in places:
            for level in levels[:-1]:
                first = at // 16 * 16
                run = level[first:first + 16]
                siblings += run[:at - first] + run[at - first + 1:]
                digest = sha(*run[:at - first], digest, *run[at - first + 1:])
                at //= 16
        return sha(*siblings), digest

    out = {}
    for n, s in enumerate(names):
        for at, row in enumerate(sources[s]):
            shown = row
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                shown = row[:4] + ("".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]),)
            proof, folded = fold(leaf(shown), [(trees[s], at), (top, n)])
            out[row[0]] = (leaf(row), trees[s][-1][0], top[-1][0], proof, folded, folded == top[-1][0])
    return out


@pytest.mark.parametrize("block_height", [1, 3])
def test_manifest_equals_one_built_in_one_piece(spark, scratch, monkeypatch, block_height):
    monkeypatch.setattr(manifest, "HEIGHT", block_height)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** block_height)
    texts = ODD_TEXTS + [f"Text {n}" for n in range(5000)]
    names = {0: None, 1: "é", 2: "", 3: "B"}
    rows = [(3 * n, "hot" if n % 3 else names.get(n % 60 // 3, f"s{n % 60}"), None if n % 7 == 0 else "en", n, t)
            for n, t in enumerate(texts)]
    spark.createDataFrame([(i, t, lang, s, n) for i, s, lang, n, t in rows], SCHEMA).write.parquet(
        f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in manifest.document_manifest(spark, scratch).collect()}
    want = plain_manifest(rows)
    assert len(got) == len(rows) and got == want
    assert {v[-1] for v in got.values()} == {True, False}


@pytest.mark.parametrize("rows", [[(1, "s")], [(1, "s"), (2, "t")], [(n, "s") for n in range(17)]])
def test_small_trees(spark, scratch, rows):
    rows = [(n, s, "en", 1, "A") for n, s in rows]
    spark.createDataFrame([(i, t, lang, s, n) for i, s, lang, n, t in rows], SCHEMA).write.parquet(
        f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in manifest.document_manifest(spark, scratch).collect()}
    assert got == plain_manifest(rows)


def test_repeated_rows_null_keys_clashing_names_and_empty_tables(spark):
    docs = documents(spark, ["a", "b"])
    twice = docs.unionByName(docs).selectExpr("if(doc_id = 0, null, doc_id) as doc_id", "source as Tree", "text",
                                              "sha2(text, 256) as digest", "1 as Root", "2 as place")
    out = manifest.build_manifest(twice, "Tree", "doc_id", "digest")
    assert out.columns == ["doc_id", "Tree", "text", "digest", "place", "subroot", "root", "proof_sha256", "folded_root"]
    got = out.collect()
    assert len(got) == 4 and all(r.folded_root == r.root for r in got)
    assert manifest.build_manifest(twice.limit(0), "Tree", "doc_id", "digest").collect() == []
