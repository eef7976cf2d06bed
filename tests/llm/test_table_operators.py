"""Mixing, packing, vector and address operators on small made-up tables."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickwise.llm import common, exact_topk, lattice_dedup, mixing, packing, url_rules


def test_smallest_reachable_node(spark):
    """A chain, a star and a ring, in random order."""
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200 + i, 200 + (i * 7 + 7) % 30) for i in range(30)]
    rng.shuffle(links)
    table = spark.createDataFrame([(max(p), min(p)) for p in links], "hi bigint, lo bigint")
    root = {r["node"]: r["root"] for r in common.link_roots(table).collect()}
    assert {n: r for n, r in root.items() if n < 100} == {i: 1 for i in range(2, 41)}
    assert {r for n, r in root.items() if 100 < n < 160} == {100}
    ring = {n for p in links for n in p if n >= 200}
    assert all(root.get(n, n) <= n for n in ring)


def targets(sizes, weights, limit):
    """Shares by weight with the excess of full sources dealt out again."""
    total, full = float(sum(sizes.values())), {}
    while True:
        open_ = [s for s in sizes if s not in full]
        unit = (total - sum(full.values())) / max(1e-9, sum(weights[s] for s in open_))
        new = {s: float(limit * sizes[s]) for s in open_ if unit * weights[s] > limit * sizes[s]}
        if not new:
            return full | {s: unit * weights[s] for s in open_}
        full |= new


def test_mixture_meets_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, str(rng.choice(["hot", "hot", "hot", "b", "c", "É"])), " ".join("w" * int(rng.integers(1, 400)))) for i in range(1500)]
    rows += [(2000, None, "a b c"), (2001, None, None), (2002, "b", ""), (2003, "tiny", "x\ty"), (2003, "tiny", "x\ty")]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string")
    plan = mixing.mix_sources(docs, (5, 2, 1)).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in plan:
        assert 0 <= r["copies"] <= 3 and (r["size"] or not r["copies"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    names = sorted(sizes, key=lambda s: (s is None, s))
    expected = targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
    assert len(plan) == len(rows)
    for r in plan:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    assert all(abs(taken[s] - expected[s]) <= max(4, 0.02 * expected[s]) for s in sizes)
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), (5, 2, 1)).collect()))
    copies = {r["doc_id"]: r["copies"] for r in plan}
    mixed = defaultdict(int)
    for r in mixing.take_copies(docs.where("doc_id < 2000"), mixing.mix_sources(docs, (5, 2, 1))).collect():
        mixed[r["doc_id"]] += 1
    assert dict(mixed) == {i: n for i, n in copies.items() if n and i < 2000}
    assert mixing.mix_sources(docs.where("false"), (5, 2, 1)).count() == 0


@pytest.mark.parametrize("lengths", [{1100: 500}, {1707: 99}, {3: 5}, {2048: 3, 1: 2}, {n: 1 + n % 5 for n in range(1, 2048, 7)}, {}])
def test_plan_places_every_piece_without_gaps(lengths):
    windows = defaultdict(list)
    for _, _, first, last, item, per, sequence, base, size in packing.plan_windows(lengths, 2048):
        for i in range(item, item + last - first):
            windows[sequence + i // per].append((base + i % per * size, size))
    padding = 0
    for pieces in windows.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    total = sum(n * c for n, c in lengths.items())
    assert sum(size for pieces in windows.values() for _, size in pieces) == total
    assert padding <= max(2048, 0.02 * total)


def test_packed_pieces_give_back_the_documents(spark):
    rng = random.Random(6)
    texts = [None, "", "<|endoftext|> as text", "naïve “quotes” 漢字 \x1c  \n end ", "word " * 9000]
    texts += [" ".join("".join(rng.choices("etaoin shrdlu", k=9)) for _ in range(rng.randrange(900))) for _ in range(40)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    pieces = defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        pieces[r["doc_id"]].append(r)
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids[at:at + r["length"]].tobytes()))
            at += r["length"]
        assert at == len(ids)
    assert packing.pack_documents(docs.where("false"), path).count() == 0


def vector_rows():
    """Made-up vectors in groups, with copies and rows that can't link."""
    rng = np.random.default_rng(8)
    rows = []
    for g in range(25):
        centre = rng.normal(size=32)
        rows += [(centre + rng.normal(size=32) * 0.12).tolist() for _ in range(1 + g % 5 * 8)]
    rows += [rows[30]] * 40 + [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [None] + [1.0] * 31]
    return [(i, v, None if i % 50 == 49 else i % 2) for i, v in enumerate(rows)]


def test_similar_vectors_equal_brute_force(spark):
    rows = vector_rows()
    found = {r["vec_id"]: r for r in lattice_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id int, embedding array<double>, label int")).collect()}
    fits = [v is not None and None not in v and np.isfinite(v).all() and any(v) and l is not None for _, v, l in rows]
    unit = np.array([np.array(v) / np.linalg.norm(v) if ok else np.zeros(32) for (_, v, _), ok in zip(rows, fits)])
    label = np.array([-1 if l is None else l for *_, l in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    got = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (got <= near.sum(1)).all() and got.sum() >= 0.98 * near.sum() > 0
    assert all(found[i]["component_id"] == i for i, ok in enumerate(fits) if not ok)


def test_exact_search_equals_brute_force(spark):
    rows = [(i, v) for i, v, _ in vector_rows()]
    table = spark.createDataFrame(rows, "id bigint, vector array<double>").selectExpr("id", "transform(vector, x -> round(x * 4)) vector")
    good = {r["id"]: np.array(r["vector"]) for r in table.collect() if r["vector"] and None not in r["vector"] and np.isfinite(r["vector"]).all()}
    found = defaultdict(list)
    for r in exact_topk.exact_top_k(table.where("id % 7 = 0"), table, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["id"], r["score"]))
    for q in (i for i in good if i % 7 == 0):
        best = sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        assert found.pop(q) == [(i, -s) for s, i in best]
    assert not found


def test_exact_search_reads_few_exact_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(6000, 16)))]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<double>")
    queries = vectors.where("id % 300 = 0")
    left = exact_topk.possible_pairs(queries, vectors, 5).groupBy("query_id").count().collect()
    assert len(left) == 20 and all(5 <= r["count"] <= 60 for r in left)


def test_exact_search_with_repeated_rows_and_huge_numbers(spark):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 1.0]), (2, [3.0, 1.0]), (3, [2.0, 5.0]), (4, []), (5, [1e200, 0.0])]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<double>")
    found = {q: [(r["id"], r["score"]) for r in exact_topk.exact_top_k(vectors.where(f"id = {q}"), vectors, 3).orderBy("rank").collect()] for q in (1, 5)}
    assert found == {1: [(5, 1e200), (2, 3.0), (2, 3.0)], 5: [(2, 3e200), (2, 3e200), (3, 2e200)]}
    copies = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(50)], "id bigint, vector array<double>")
    best = exact_topk.exact_top_k(copies.where("id in (1, 40)"), copies, 3).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["id"]) for r in best] == [(1, 0), (1, 2), (1, 3), (40, 0), (40, 1), (40, 2)]
    assert exact_topk.exact_top_k(vectors.limit(0), vectors).count() == exact_topk.exact_top_k(vectors, vectors.limit(0)).count() == 0


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr"), ("block", "net", "/fr/")]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_longest_rule_decides(spark, broadcast_bytes):
    expected = {
        "http://A.Example.com/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://com": ("com", "", None, "allow"), "x://b.net/french#a/": ("b.net", "/french", "net/fr", "block"),
        "ftp://b.net/fr/": ("b.net", "/fr/", "net/fr/", "block"), "http://notnet/fr/": ("notnet", "/fr/", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in expected] * 2, "url string, rule string")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, RULES), broadcast_bytes=broadcast_bytes).collect()
    assert len(found) == 2 * len(expected)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected[r["url"]]
