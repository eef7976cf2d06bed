"""News stories: chains of near-equal articles, their first publisher and delays."""

from __future__ import annotations

import datetime as dt

from tickwise import schemas
from tickwise.operators.text import news_stories


def test_copies_of_copies_form_one_story(spark):
    words = [f"w{i}" for i in range(40)]  # made-up texts of 38 shingles; each edit at the end changes few
    at = lambda minute: dt.datetime(2026, 3, 2, 12, minute, tzinfo=dt.timezone.utc)
    edited = lambda n: " ".join(words[n:] + [f"x{i}" for i in range(n)])
    rows = [("a", "One", at(5), edited(0)), ("b", "Two", at(3), edited(3).upper()), ("c", "Three", None, "  " + edited(6)),
            ("d", "Four", at(9), edited(0)), ("d", "Four", at(9), edited(0)), ("e", "Five", at(1), "two words"), ("f", "Six", at(2), "two words"), ("g", None, None, None)]
    articles = spark.createDataFrame([(s, None, None, None, c, None, t, raw) for raw, s, t, c in rows], schemas.NEWS_ARTICLES)
    got = {r["RAW"]: (r["FIRST_RAW"], r["FIRST_SOURCE"], r["ARTICLES"], r["DELAY_SECONDS"]) for r in news_stories(articles).collect()}
    assert got == {"a": ("b", "Two", 4, 120.0), "b": ("b", "Two", 4, 0.0), "c": ("b", "Two", 4, None), "d": ("b", "Two", 4, 360.0),
                   "e": ("e", "Five", 1, 0.0), "f": ("f", "Six", 1, 0.0), "g": ("g", None, 1, None)}
