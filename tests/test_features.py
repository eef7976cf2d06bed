"""Per-symbol features on hand-written bars and scores, and the CSV sinks."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from tests.compare import assert_same_rows
from tickwise import schemas
from tickwise.operators import features
from tickwise.plans import jobs
from tickwise.sources import csv as csv_io
from tickwise.sources.tables import append, create_base_tables, load, read_table


def bars(spark):
    d = dt.datetime(2024, 1, 2)

    def at(h, m):
        return d.replace(hour=h, minute=m)

    rows = [("AAA", at(9, 30), 100.0, 110.0), ("AAA", at(9, 40), 100.0, 101.0), ("AAA", at(9, 35), 110.0, 104.5),
            ("BBB", at(9, 30), 50.0, 49.0), ("CCC", at(9, 30), None, 5.0), ("DDD", at(9, 30), 0.0, 7.0),
            (None, at(9, 30), 10.0, 11.0), ("EEE", at(9, 30), float("nan"), 3.0), ("EEE", at(9, 35), 2.0, float("nan"))]
    return spark.createDataFrame([(s, t, o, 0.0, 0.0, c, 1) for s, t, o, c in rows], schemas.STOCK_PRICES)


def scores(spark):
    rows = [("AAA", 0.5), ("AAA", -0.2), ("AAA", 0.0), ("AAA", None), ("CCC", None), ("ZZZ", 0.9), (None, 0.3)]
    return spark.createDataFrame([(None, None, None, s, v) for s, v in rows], schemas.NEWS_ARTICLES_SENTIMENT)


EXPECTED = {
    "AAA": (0.02, 0.1, -0.05, 101.0, 0.1),
    "BBB": (-0.02, -0.02, -0.02, 49.0, None),
    "CCC": (0.0, None, None, 5.0, 0.0),
    "DDD": (0.0, None, None, 7.0, None),
    None: (0.1, 0.1, 0.1, 11.0, None),
    "EEE": (0.0, None, None, None, None),
}


def check(rows):
    got = {r["SYMBOL"]: tuple(r[c] for c in features.EXTENDED_COLUMNS[1:]) for r in rows}
    assert set(got) == set(EXPECTED)
    for k, exp in EXPECTED.items():
        for g, e in zip(got[k], exp):
            assert (g is None and e is None) or g == pytest.approx(e, abs=1e-12), (k, got[k], exp)


def test_extended_features(spark):
    check(features.extended_features(bars(spark), scores(spark)).collect())


def test_export_writes_one_csv_with_header_and_empty_nulls(spark, tmp_folder):
    out = os.path.join(tmp_folder, "features")
    for _ in range(2):  # a rerun replaces the file
        jobs.export_features(bars(spark), scores(spark), out, extended=True)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "SYMBOL,AVG_DAILY_RETURN,MAX_DAILY_RETURN,MIN_DAILY_RETURN,LAST_CLOSE_PRICE,AVG_SENTIMENT"
    assert len(lines) == 1 + len(EXPECTED)
    assert any(line.startswith("BBB,") and line.endswith(",") for line in lines)
    check(jobs.read_features_csv(spark, out).collect())


def test_scored_csv_round_trip(spark, tmp_folder):
    # made-up article text with delimiters, quotes, line breaks, padding and non-ASCII letters
    text = ' Zürich, "quoted" \r\nline two  '
    rows = [("S", None, text, "", None, "u", dt.datetime(2024, 1, 2, 3, 4, 5, 123456), "{}", 0.5),
            (None, "A", "plain", "d", "c", None, None, "{}", None)]
    df = spark.createDataFrame(rows, schemas.SCORED_ARTICLES)
    out = os.path.join(tmp_folder, "scores")
    csv_io.write_csv(df, out)
    back = sorted(jobs.read_scores_csv(spark, out).collect(), key=lambda r: r["TITLE"])
    assert [tuple(r) for r in back] == sorted([tuple(r) for r in df.collect()], key=lambda r: r[2])


def test_empty_input_writes_nothing(spark, tmp_folder):
    lex = spark.createDataFrame([("good", 2.0)], "term string, valence double")
    empty = spark.createDataFrame([], schemas.NEWS_ARTICLES)
    table = os.path.join(tmp_folder, "scored")
    assert jobs.score_news_to_table(empty, lex, table).rows == 0
    assert not os.path.exists(table)


def test_landing_readers_and_base_tables(spark, tmp_folder):
    from tickwise.sources import landing

    # made-up landed envelopes written as JSON lines, one of them malformed
    lines = ['{"response_id": 1, "symbol": "AAA", "status": 200, "body": "{}"}', 'not json',
             '{"response_id": 2, "symbol": "BBB", "status": null, "body": null}']
    path = os.path.join(tmp_folder, "landing.jsonl")
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    df = landing.read_price_responses(spark, path, fmt="json")
    assert df.schema == schemas.PRICE_RESPONSES
    assert sorted(r["response_id"] for r in df.collect() if r["response_id"] is not None) == [1, 2]
    wh = os.path.join(tmp_folder, "warehouse")
    assert create_base_tables(spark, wh) == ["stock_prices", "news_articles", "news_articles_sentiment"]
    assert create_base_tables(spark, wh) == []
    assert read_table(spark, os.path.join(wh, "stock_prices.parquet"), schemas.STOCK_PRICES).count() == 0


def test_jobs_on_catalog_tables(spark, sf0001, tmp_folder):
    """Scoring replaces a table given by name, and the features read tables by name."""
    assert create_base_tables(spark, "market") == ["stock_prices", "news_articles", "news_articles_sentiment"]
    assert create_base_tables(spark, "market") == []
    stock, arts, lexicon = (load(spark, sf0001, t) for t in ("stock_prices", "news_articles", "sentiment_lexicon"))
    assert append(stock, "market.stock_prices") == stock.count()
    append(arts, "market.news_articles")
    for _ in range(2):
        done = jobs.score_news_to_table(load(spark, "market", "news_articles"), lexicon, "market.news_articles_sentiment")
        assert done.rows == arts.count() == spark.table("market.news_articles_sentiment").count()
    got = jobs.export_features(load(spark, "market", "stock_prices"), load(spark, "market", "news_articles_sentiment"),
                               os.path.join(tmp_folder, "features"))
    exp = features.extended_features(stock, jobs.scored_table_rows(arts, lexicon))
    assert_same_rows(got.toPandas(), exp.toPandas())
