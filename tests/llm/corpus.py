"""Small document tables that the tests build.  All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = ["an", "er", "on", "the", "ti", "ou", "st", "re", "in", "é", "ha", "ble", "wh", "or"]


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    out = ["".join(r.choice(SYLLABLES) for _ in range(r.randint(1, 4))) for _ in range(words)]
    for at in range(9, words, 17):
        out[at] += ".\n" if r.random() < 0.4 else "."
    return " ".join(out).replace("\n ", "\n")


#: Texts every operator must take: null, empty, blank, one very long, repeated.
ODD_TEXTS = [None, "", " \n\t\n ", "a", prose(1, 30_000), prose(2, 60), prose(2, 60), "\x00\x01 é漢字😀\n\n"]


def documents(spark, texts):
    rows = [(n, t, "en", f"src{n % 3}", None if t is None else len(t)) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
