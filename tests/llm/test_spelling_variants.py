"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from tickwise.llm import spelling_variants as sv


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(words: list[str]) -> dict:
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and distance(v, w) == 1] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= 2 * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def variants(letters: str, words: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    out = []
    for _ in range(words):
        word = "".join(pick.choice(letters) for _ in range(pick.choice([5, 6, 7, 90])))
        for k in range(pick.choice([1, 2, 4])):
            out += [word] * pick.choice([2, 3, 7, 20, 50])
            i = pick.randrange(len(word))
            word = word[:i] + pick.choice(["", pick.choice(letters), word[i] + pick.choice(letters)]) + word[i + 1:]
    return out


def test_equal_to_all_pairs(spark, monkeypatch):
    for letters, limit in (("abcdéü", 4000), ("abé", 3)):  # few letters give many neighbours, low limits many trees
        monkeypatch.setattr(sv, "TREE_LEAVES", limit)
        words = variants(letters, 150, limit)
        rows = spark.createDataFrame([(w, 1) for w in words] + [(None, 2)], "word string, n int")
        got = {r[0]: tuple(r)[1:] for r in sv.spelling_variants(rows).collect()}
        assert got == expected(words)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "ÀB ab-Ab9c", "x"), (1, None, "y"), (2, "", "z"), (None, "x" * 300_000 + " É", "z")], "doc_id long, text string, word string")
    assert sorted(r["word"] for r in sv.words_of(docs).collect()) == sorted(["Àb", "ab", "ab", "c", "x" * 300_000, "É"])


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
