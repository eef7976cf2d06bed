"""Classifiers, page extraction and near-duplicate removal on small made-up tables."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from tickwise.llm import html_text, phrase_dedup, quality, simhash_dedup, toxicity

SCHEMA = "doc_id bigint, text string, one string, copies int"


def words(rng, n, vocabulary=400):
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with near copies, shared passages and odd rows."""
    rng = np.random.default_rng(1)
    base, passage = words(rng, 400), words(rng, 70)
    out = [None, "", " \t\n", "one two", "One  two", "a b c d e", base, base, base + " tail", base.upper(), base.replace("w7 ", "w8 ", 1)]
    out += [words(rng, 60) + "\n" + passage + " " + words(rng, int(n)) for n in rng.integers(0, 200, 12)]
    return out + [words(rng, int(n)) for n in rng.integers(1, 120, 20)] + [words(rng, 30_000)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not found:
        return 0
    runs = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_and_groups_equal_brute_force(spark, texts):
    found = {r["doc_id"]: r for r in simhash_dedup.simhash_groups(table(spark, texts)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 4)
                 for i in range(len(texts))]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_keys_find_every_pair_within_four_bits():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 1 << 64, 2000, dtype=np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            b[i] ^= np.uint64(1 << int(bit))
    keys = [set(zip(*(x.tolist() for x in simhash_dedup.golay_keys(v)))) for v in (a, b)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_large_runs_are_grouped_like_small_ones():
    prints = np.array([0, 1, 3, 7, 15, 31, 63, 127, 255, 511, 3 << 40] * 3, np.uint64)
    hi, lo = simhash_dedup._group_run(prints, np.arange(len(prints)), 1)
    assert set(zip(np.concatenate(hi).tolist(), np.concatenate(lo).tolist())) == {
        *((i, 0) for i in range(1, 33) if i % 11 != 10), (21, 10), (32, 10)}


def slow_repeats(texts, window):
    found = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first, out = {}, []
    for i, w in enumerate(found):
        for k in range(len(w) - window + 1):
            first.setdefault(tuple(w[k:k + window]), i)
    for i, w in enumerate(found):
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                gone[k:k + window] = [True] * window
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out.append((len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("window,phrase", [(50, 25), (6, 3)])
def test_repeated_passages_equal_brute_force(spark, texts, window, phrase):
    texts = texts[:-1] if window == 6 else texts
    found = phrase_dedup.remove_repeats(table(spark, texts), window=window, phrase=phrase).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in ("n_words", "n_removed", "kept_sha256")) for r in found] == slow_repeats(texts, window)


def test_empty_tables_give_empty_results(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert simhash_dedup.simhash_groups(nothing).count() == 0
    assert phrase_dedup.remove_repeats(nothing).count() == 0
    stats = quality.document_statistics(nothing)
    labels = spark.createDataFrame([], "id bigint, label int")
    assert quality.fit_quality(stats, labels) is None and quality.score_quality(stats, None).count() == 0
    assert toxicity.fit_toxicity(nothing, labels) is None and toxicity.score_toxicity(nothing, None).count() == 0


def test_classifiers_tell_held_out_documents(spark):
    """Made-up corpora: bad documents shout, toxic ones use invented insults."""
    rng = np.random.default_rng(4)
    texts, bad, toxic = [], [], []
    for i in range(900):
        t = words(rng, int(rng.integers(20, 80)), 3000)
        bad.append(i % 4 == 0)
        toxic.append(i % 3 == 0)
        if toxic[-1]:
            t += " " + " ".join(rng.choice(["grumblefink", "snotwaddle", "mudbrain"], 2)) + " " + words(rng, 5, 3000)
        texts.append(" ".join(w.upper() + "!!" for w in t.split()) if bad[-1] else t)
    docs = table(spark, texts + [None, ""])
    label = lambda values: spark.createDataFrame([(i, int(v)) for i, v in enumerate(values) if i % 5] + [(901, None)], "id bigint, label int")
    stats = quality.document_statistics(docs)
    scores = {r["id"]: r["score"] for r in quality.score_quality(stats, quality.fit_quality(stats, label([not b for b in bad]))).collect()}
    assert len(scores) == 902 and np.mean([(scores[i] >= 0.5) == (not bad[i]) for i in range(0, 900, 5)]) > 0.97
    scores = {r["id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, label(toxic))).collect()}
    assert len(scores) == 902 and np.mean([(scores[i] >= 0.3) == toxic[i] for i in range(0, 900, 5)]) > 0.95
    assert scores[900] == scores[901] < 0.3


PAGE = """<html><head><title>x</title></head><body><header><p>The Daily</p></header><nav><ul><li><a href=/>Home</a></ul></nav>
<article><h1>Big &amp; bold</h1><p>First  para<br>with <b>more.<p>Second para &lt;b&gt;.</p><script>var a = "<p>no</p>"</script></article>
<aside class="sidebar"><h3>Related</h3><p>Other story</p></aside><footer><p>&copy; Daily</p></footer>"""


def test_main_text_of_pages(spark):
    net = html_text.fit_labeller()
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, "old"), (2, None, None), (3, "", None), (4, "<", "")], "page_id int, html string, text string")
    found = sorted((r["page_id"], r["text"]) for r in html_text.extract_text(pages, net).collect())
    main = "Big & bold\nFirst para with more.\nSecond para <b>."
    assert found == [(1, main), (1, main), (2, ""), (3, ""), (4, found[-1][1])]
    rng = np.random.default_rng(77)
    lexicon = html_text.vocabulary(rng)
    right = total = 0
    for html, labels in (html_text.generated_page(rng, lexicon) for _ in range(150)):
        blocks = html_text.blocks_of(html)
        if len(blocks) == len(labels):
            kept = html_text.main_texts([html], net)[0].split("\n")
            right += sum((t in kept) == bool(y) for (_, t, _), y in zip(blocks, labels))
            total += len(labels)
    assert right / total > 0.95
