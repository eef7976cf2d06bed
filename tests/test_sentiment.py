"""Lexicon scoring: hand-written cases, a plain-Python re-statement of the rules on the stored
articles, the scorer-registration path and the symbol default."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from tickwise.functions import columns
from tickwise.operators import sentiment
from tickwise.sources.tables import load

# a made-up lexicon and sentences for the test
LEXICON = [("good", 2.0), ("best", 3.0), ("gain", 1.5), ("bad", -2.5), ("weak", -1.5), ("loss", -2.0),
           ("idiot", -2.0), ("stupid", -2.0), ("worthless", -2.0)]

CASES = [
    ("Profits were good.", 0.4588),
    ("Profits were very good.", 0.5095),
    ("Profits were not good.", -0.3570),
    ("Profits were GOOD.", 0.5766),
    ("Profits were good!!", 0.5550),
    ("Sales were good but margins were bad.", -0.5789),
    ("A slightly weak quarter.", -0.2975),
    ("Stocks and markets opened.", 0.0),
    ("", 0.0),
    (None, 0.0),
]


def articles(spark, contents):
    rows = [(f"t{i}", c) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "TITLE string, CONTENT string")


def test_hand_written_scores(spark):
    lex = spark.createDataFrame(LEXICON, "term string, valence double")
    out = sentiment.add_sentiment(articles(spark, [c for c, _ in CASES]), lex).collect()
    got = {r["TITLE"]: r["SENTIMENT_SCORE"] for r in out}
    for i, (_, expected) in enumerate(CASES):
        assert got[f"t{i}"] == pytest.approx(expected, abs=1e-9), (CASES[i], got[f"t{i}"])


def test_repeats_are_each_scored_and_counted(spark):
    lex = spark.createDataFrame(LEXICON, "term string, valence double")
    df = articles(spark, ["good", "good", "good", "bad news"])
    out = sentiment.add_sentiment(df, lex)
    assert out.count() == 4
    assert sorted(r[0] for r in out.select("SENTIMENT_SCORE").collect()) == sorted(
        [round(2 / math.sqrt(19), 4)] * 3 + [round(-2.5 / math.sqrt(6.25 + 15), 4)])


WORD = r"[^\w]|_"


def python_score(text, lex):
    """The scoring rules restated row by row in plain Python."""
    if not text:
        return 0.0
    toks = [t for t in re.split(r"[ \t\n\x0b\f\r]+", text) if t]
    strip = re.compile(r"^[\W_]+|[\W_]+$")
    stripped = [strip.sub("", t) or t for t in toks]
    low = [t.lower() for t in stripped]
    has_lower = any(ch.islower() for ch in text)
    first_but = low.index("but") + 1 if "but" in low else 0
    total = 0.0
    for i, w in enumerate(low):
        if w not in lex:
            continue
        v = lex[w]
        sgn = math.copysign(1.0, v) if v else 0.0
        add = 0.0
        if has_lower and stripped[i].isalpha() and stripped[i].isupper():
            add += 0.733
        negs = 0
        for back, f in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - back < 0:
                continue
            p = low[i - back]
            if p in ("very", "extremely", "sharply", "strongly"):
                add += 0.293 * f
            elif p in ("slightly", "somewhat", "marginally"):
                add -= 0.293 * f
            if p in ("not", "never", "no"):
                negs += 1
        x = (v + sgn * add) * (-0.74) ** negs
        pos = i + 1
        if first_but:
            x *= 0.5 if pos < first_but else (1.5 if pos > first_but else 1.0)
        total += x
    s = round(total, 9)
    s += math.copysign(1.0, s) * 0.292 * min(text.count("!"), 4) if s else 0.0
    return round(s / math.sqrt(s * s + 15), 4)


def test_matches_plain_python_on_stored_articles(spark, sf001):
    arts = load(spark, sf001, "news_articles")
    lex_df = load(spark, sf001, "sentiment_lexicon")
    lex = {r["term"]: r["valence"] for r in lex_df.collect()}
    out = sentiment.add_sentiment(arts, lex_df).select("CONTENT", "SENTIMENT_SCORE").collect()
    assert len(out) == arts.count()
    mismatches = [(r["CONTENT"][:80], r["SENTIMENT_SCORE"], python_score(r["CONTENT"], lex))
                  for r in out if abs(r["SENTIMENT_SCORE"] - python_score(r["CONTENT"], lex)) > 1e-4]
    assert not mismatches, mismatches[:5]
    assert all(-1.0 <= r["SENTIMENT_SCORE"] <= 1.0 for r in out)


def test_scores_do_not_depend_on_partitioning(spark, sf001):
    arts = load(spark, sf001, "news_articles")
    lex = load(spark, sf001, "sentiment_lexicon")
    a = sorted(map(tuple, sentiment.add_sentiment(arts.repartition(1), lex).select("RAW", "SENTIMENT_SCORE").collect()))
    b = sorted(map(tuple, sentiment.add_sentiment(arts.repartition(7), lex).select("RAW", "SENTIMENT_SCORE").collect()))
    assert a == b


def test_registered_scorer_guards_null_and_empty(spark):
    calls = []

    def scorer(text):
        calls.append(text)
        return None if text == "nothing" else float(len(text))

    df = articles(spark, ["abc", "", None, "nothing", " padded "])
    out = {r["TITLE"]: r["SENTIMENT_SCORE"] for r in sentiment.score_with_function(df, spark, "len_score", scorer).collect()}
    assert out == {"t0": 3.0, "t1": 0.0, "t2": 0.0, "t3": None, "t4": 8.0}
    sql = spark.sql("SELECT len_score('abcd') AS a, len_score(CAST(NULL AS STRING)) AS b").first()
    assert (sql["a"], sql["b"]) == (4.0, 0.0)


def test_default_symbol_only_when_column_absent(spark):
    scored = spark.createDataFrame([("t", "c", None, 0.5)], "TITLE string, CONTENT string, PUBLISHED_AT timestamp, SENTIMENT_SCORE double")
    shaped = sentiment.with_default_symbol(scored, "AAPL")
    assert shaped.columns == ["TITLE", "CONTENT", "PUBLISHED_AT", "SYMBOL", "SENTIMENT_SCORE"]
    assert shaped.first()["SYMBOL"] == "AAPL"
    with_sym = scored.withColumn("SYMBOL", F.lit(None).cast("string"))
    assert sentiment.with_default_symbol(with_sym, "AAPL").first()["SYMBOL"] is None


def test_contrast_word_is_searched_once_a_text_not_for_every_token(spark):
    texts = spark.createDataFrame([("k", "up but down")], "_ck string, CONTENT string")
    plan = sentiment.explode_tokens(texts, "_ck", "CONTENT")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    exploded = next(i for i, line in enumerate(plan) if "Generate posexplode" in line)
    searched = [i for i, line in enumerate(plan) if "array_position" in line]
    assert searched and min(searched) > exploded  # plans list the last step first


def test_tokens_are_stripped_alike_in_one_pass(spark):
    texts = ["", " ", "...", "(up)", "'tis, o'clock!", "!!! a !a! !!a", "a--b-- --", "Été» «١»", "x y   !", "é! \U0001f600 \U0001f600a\U0001f600",
             "\t-1.5%\n\n$3\r\nU.S. \x0b_a_"]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    each = F.transform(columns.split_tokens("t"), columns.strip_token)
    rows = df.select("t", each.alias("each"), columns.stripped_tokens("t").alias("once")).collect()
    assert [r.once for r in rows] == [r.each for r in rows]
