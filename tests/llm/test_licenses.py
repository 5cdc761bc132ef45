import math
import random
import re

from tests.llm.corpus import ODD_TEXTS, documents, prose
from tidewater.llm import licenses

TEXTS = ODD_TEXTS + [
    "CC-BY cc by. All rights\nreserved", "acc by cc byte cc, by", "cc by cc by cc by",
    "GNU General Public License; general public licenses", "é general public license",
    f"{prose(4, 30)}\nReleased under the MIT License.\n{prose(5, 30)}",
    "the mit was released", "Licensed under the Apache License, Version 2.0.",
    "licensed under apache license version 2", "all rights reserved " * 3,
]


def words_of(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_equals_comparing_every_line_with_every_template(spark):
    for row in licenses.scan_licenses(documents(spark, TEXTS)).collect():
        words, places, base = words_of(row.text), [], set()
        for phrase, label in licenses.PHRASES.items():
            p = phrase.split()
            at = [i for i in range(len(words)) if words[i:i + len(p)] == p]
            places += at
            base |= {label} if at else set()
        labels, score = set(base), 1.0 if base else 0.0
        found = [(len(set(t.split()) & set(words_of(line))) / len(set(t.split())), label)
                 for line in (row.text or "").split("\n") for label, t in licenses.TEMPLATES]
        found = [x for x in found if x[0] >= licenses.CONTAINMENT]
        if found:
            labels |= {label for _, label in found}
            score = max(found)[0]
        assert (row.n_words, row.places, row.base_labels) == (len(words), sorted(places), sorted(base))
        assert row.labels == sorted(labels) and abs(row.score - score) < 1e-12


def test_notices_wrapped_over_lines_are_found(spark):
    texts, want = [], []
    for label, notice in licenses.TEMPLATES:
        for start in (0, 37, 61):
            words = notice.split()
            lines = [" ".join(words[at:at + 4]) for at in range(0, len(words), 4)]
            texts.append(f"{prose(start, start)}\n# " + "\n#  ".join(lines) + f"\n{prose(5, 90)}")
            want.append(label)
    # the words of a notice, far apart
    texts.append(f"\n{prose(6, 60)}\n".join("released under the mit license".split()))
    rows = sorted(licenses.scan_licenses(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    assert all(label in r.labels and r.score == 1 for label, r in zip(want, rows, strict=False))
    assert rows[-1].labels == []


def test_a_thousand_templates_equal_brute_force(spark):
    r = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)]
    templates = [(f"l{n % 200}", " ".join(r.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=r.randint(2, 9))))
                 for n in range(1000)]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(1, 30))) for _ in range(60)] + ODD_TEXTS[:4]
    texts += [f"{a}\n{b}" for a, b in zip(texts[:20], texts[20:40], strict=True)]
    threshold, want = 0.8, {}
    rooms = [math.ceil(len(t.split()) / threshold) for _, t in templates]
    for n, text in enumerate(texts):
        lines = [words_of(line) for line in (text or "").split("\n")]
        whole = words_of(text)
        for (label, template), room in zip(templates, rooms, strict=True):
            words = set(template.split())
            runs = lines + [whole[at:at + room] for at in range(len(whole)) if len(lines) > 1]
            held = max(len(words & set(run)) for run in runs) / len(words)
            if held >= threshold:
                want[n, label] = max(held, want.get((n, label), 0))
    docs = documents(spark, texts)
    names = docs.select("doc_id", licenses.digest(docs.text).alias("same"))
    found = licenses.notices(docs, templates, threshold).join(names, "same").collect()
    assert {(f.doc_id, f.label): f.containment for f in found} == want and len(want) > 1000


def test_phrases_at_the_end_of_a_text(spark):
    # line and paragraph separators belong to words
    texts = ["x cc by", "cc by\n", "cc by\u2028", "cc by\x85", "cc by " * 20_000]
    rows = licenses.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.places for r in rows] == [[1], [0], [], [], list(range(0, 40_000, 2))]


def test_empty_table_and_clashing_names(spark):
    out = licenses.scan_licenses(documents(spark, []).selectExpr("*", "1 as Labels", "2 as _same", "3 as word"))
    assert out.collect() == [] and {"_same", "word"} < set(out.columns)
