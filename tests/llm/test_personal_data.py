"""All names, numbers and addresses here are made up."""

import hashlib
import random
import re

from tests.llm.corpus import ODD_TEXTS, documents, prose
from tidewater.llm import common, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for n, d in enumerate(reversed(digits)):
        v = int(d) * (1 + n % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain_scan(text: str) -> list[tuple]:
    return [(n, m.start(), m.end()) for n, (kind, pattern) in enumerate(PATTERNS.items())
            for m in re.finditer(pattern, text) if holds(kind, m[0])]


def card(r: random.Random, length: int = 16) -> str:
    body = "".join(r.choice("0123456789") for _ in range(length - 1))
    return next(body + d for d in "0123456789" if luhn(body + d))


TEXTS = [
    "ann.lee+x@mail.example.com,bob@x.y@z.q and a@b.c_d@e.f no@domain x@.y @@a@b.c..",
    "é😀 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 0001.002.03.255 1.2.3 12.13.14.15.",
    "4111 1111-1111 1111 4111111111111112 5-5 " + card(random.Random(1), 19) + " x" + card(random.Random(2)),
    "+1 (555) 010-9999, +44 20 7946 0958. +123 +1-2 ++49(30)1234567) +" + "1" * 16,
    "mail a@b.c from 10.1.2.3 with +1 555 010 9999 10.1.2.3@x.y",
]
LONG = ["a" * 200_000, "1" * 200_000, "1 " * 100_000, "9.9.9.9 " * 20_000, "+1 " + " " * 100_000, "a@b" * 50_000]


def test_pattern_spans_equal_a_plain_scan(spark):
    r = random.Random(5)
    noise = ["".join(r.choice("0123+@.. -ab(") for _ in range(r.randint(1, 120))) for _ in range(400)]
    for row in personal_data.find_personal_data(documents(spark, TEXTS + ODD_TEXTS + noise)).collect():
        assert [tuple(s) for s in row.personal_data if s.kind < 4] == plain_scan(row.text or ""), row.text


def test_very_long_texts(spark):
    texts = documents(spark, LONG).repartition(4)
    got = {r.doc_id: [tuple(s) for s in r.personal_data if s.kind < 4]
           for r in personal_data.find_personal_data(texts).collect()}
    assert got[3] == [(1, 8 * n, 8 * n + 7) for n in range(20_000)]
    assert all(not got[n] for n in (0, 1, 2, 4, 5))


def test_patterns_learned_from_known_kinds_find_unseen_formats(spark):
    r = random.Random(3)
    known = [f"{prose(n, 20)} member card number {card(r)} {prose(n + 100, 9)}" for n in range(30)]
    unseen = [f"{prose(n + 200, 12)} Card number: XK{r.randint(10**6, 10**7)} and so on" for n in range(5)]
    others = [f"{prose(n + 300, 12)} build revision {r.randint(10**7, 10**8)} is out" for n in range(30)]
    rows = personal_data.find_personal_data(documents(spark, known + unseen + others + unseen)).collect()
    for row in rows:
        learned = [row.text[s.start:s.end] for s in row.personal_data if s.kind == 4]
        assert learned == re.findall(r"XK\d+", row.text), row.text


def test_registered_columns(spark, scratch):
    documents(spark, TEXTS + ODD_TEXTS).write.parquet(f"{scratch}/documents.parquet")
    texts = dict(enumerate(TEXTS + ODD_TEXTS))
    for row in personal_data.document_personal_data(spark, scratch).collect():
        want = plain_scan(texts[row.doc_id] or "")
        spans = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest() and row.spans.startswith(spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(
            sum(k == n for k, _, _ in want) for n in range(4))


def test_empty_table_and_clashing_names(spark):
    out = personal_data.find_personal_data(documents(spark, []).selectExpr("*", "1 as Personal_Data", "2 as _same"))
    assert out.collect() == [] and out.columns[-2:] == ["_same", "personal_data"]


def test_spans_apart_from_known_ones(spark):
    r = random.Random(7)
    rows = [([(a, a + r.randint(1, 9)) for a in r.sample(range(200), r.randint(0, 20))],
             [(a, a + r.randint(1, 9)) for a in r.sample(range(200), r.randint(0, 20))]) for _ in range(50)]
    df = spark.createDataFrame(rows, "s array<struct<start: int, end: int>>, k array<struct<start: int, end: int>>")
    for s, k, got in df.select("s", "k", common.apart_from(df.s, df.k)).collect():
        assert sorted(got) == sorted(x for x in s if not any(x.start < y.end and y.start < x.end for y in k))
