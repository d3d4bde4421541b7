"""Spelling variants against brute force.  All words here are made up for the tests."""

import re
from collections import Counter

import numpy as np

from tessera.llm import spelling

DOCS = "doc_id long, text string, word string, n long, key string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    out = {}
    for w, c in n.items():
        near = [v for v in n if one_edit(w, v)]
        form = min(near, key=lambda v: (-n[v], v), default=None)
        out[w] = (form if form and n[form] >= 2 * c else None, c, len(near))
    for w, (form, c, near) in list(out.items()):
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w] = form, root, c, near, n[form] if form else None
    return out


def test_variants_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    letters = list("abcÀé")
    words = ["".join(rng.choice(letters, rng.integers(4, 9))) for _ in range(500)]
    words += ["aaaaa" + "a" * i for i in range(90)] + ["long" * 3_000, "long" * 3_000 + "s", "Straße", "STRAßE", "straßen"] * 3
    texts = [" ".join(rng.choice(words, 200)) + "-" + " ".join(words[i::40]) + "1" for i in range(40)] * 3 + [None, "", "\t\n"]
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], DOCS).repartition(7)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.variant_groups(docs).collect()}
    assert got == expected(texts)


def test_no_words(spark):
    assert spelling.variant_groups(spark.createDataFrame([(1, "one 22", None, None, None)], DOCS)).count() == 0
