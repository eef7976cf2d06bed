"""Ranked search against a plain ranking of all articles, over an index built in several loads."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tickwise.operators.search import index_articles, search_articles
from tickwise.sources.tables import load

SEARCHES = ["stocks OR markets", "Profit warning 2026", "or", "nothingofthekind", "ärzte ÉNERGIE"]


def ranked(rows, k):
    """(query, raw) -> (rank, score) by comparing every article with every search."""
    split = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    texts = {r["RAW"]: Counter(split(r["TITLE"]) + split(r["DESCRIPTION"]) + split(r["CONTENT"])) for r in rows}
    mean = sum(sum(c.values()) for c in texts.values()) / len(texts)
    out = {}
    for query in SEARCHES:
        scores = Counter()
        for term in set(split(query)) - {"or"}:
            having = [raw for raw, c in texts.items() if term in c]
            idf = math.log(1 + (len(texts) - len(having) + 0.5) / (len(having) + 0.5))
            for raw in having:
                f, length = texts[raw][term], sum(texts[raw].values())
                scores[raw] += idf * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))
        scores = {raw: round(s, 9) for raw, s in scores.items()}
        for raw, s in scores.items():
            rank = 1 + sum(other > s for other in scores.values())
            if rank <= k:
                out[query, raw] = (rank, s)
    return out


def test_search_equals_a_ranking_of_all_articles(spark, sf0001, tmp_folder):
    articles = load(spark, sf0001, "news_articles").unionByName(load(spark, sf0001, "news_articles").limit(3))
    index = os.path.join(tmp_folder, "index")
    half = articles.where(F.crc32("RAW") % 2 == 0)
    first = index_articles(half, index, "monday")
    files = {f for f in os.listdir(os.path.join(index, "postings", "load=monday"))}
    assert index_articles(half, index, "monday") == first  # repeated after a stop
    assert first + index_articles(articles, index, "tuesday") == articles.select("RAW").distinct().count()
    assert index_articles(articles, index, "wednesday") == 0
    assert {f for f in os.listdir(os.path.join(index, "postings", "load=monday"))} == files

    expected = ranked(articles.collect(), 5)
    got = {(r["QUERY"], r["RAW"]): (r["RANK"], r["SCORE"]) for r in search_articles(spark, index, SEARCHES, k=5).collect()}
    assert got.keys() == expected.keys() and len(got) > 5
    assert all(got[key][0] == expected[key][0] and math.isclose(got[key][1], expected[key][1], abs_tol=2e-9) for key in got)


def test_only_the_parts_of_the_terms_are_read(spark, sf0001, tmp_folder):
    index = os.path.join(tmp_folder, "index")
    index_articles(load(spark, sf0001, "news_articles"), index, "all")
    plan = search_articles(spark, index, ["markets"])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*part#\d+ = \d+", plan)


def test_an_empty_index(spark, tmp_folder):
    assert search_articles(spark, os.path.join(tmp_folder, "none"), ["markets"]).count() == 0
