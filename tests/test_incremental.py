"""Restartable runs: landings arrive in pieces, runs repeat, and the appended rows always
equal one batch run over everything landed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import prices
from tickwise.plans import incremental
from tickwise.sources.tables import load


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_prices_in_pieces_equal_one_batch(spark, sf001, tmp_folder):
    resp = load(spark, sf001, "price_responses")
    wl = load(spark, sf001, "watchlist")
    # landings split by response id parity and time, so a late piece holds older responses
    pieces = [resp.where(F.col("response_id") % 3 == k) for k in (2, 0, 1)]
    table = os.path.join(tmp_folder, "stock_prices")
    landed = None
    for piece in pieces:
        landed = piece if landed is None else landed.unionByName(piece)
        incremental.ingest_prices_incremental(spark, landed, wl, table)
        incremental.ingest_prices_incremental(spark, landed, wl, table)  # a rerun adds nothing
    got = incremental.appended_rows(spark, table, schemas.STOCK_PRICES, [incremental.PRICE_LINEAGE])
    assert multiset(got) == multiset(prices.ingest_bars(resp, wl))


def test_scoring_follows_appends(spark, sf001, tmp_folder):
    arts = load(spark, sf001, "news_articles")
    lex = load(spark, sf001, "sentiment_lexicon")
    src = os.path.join(tmp_folder, "articles")
    table = os.path.join(tmp_folder, "scored")
    halves = arts.randomSplit([0.5, 0.5], seed=11)
    halves[0].write.parquet(src)
    incremental.score_news_incremental(spark, src, lex, table)
    halves[1].write.mode("append").parquet(src)
    incremental.score_news_incremental(spark, src, lex, table)
    incremental.score_news_incremental(spark, src, lex, table)
    got = incremental.appended_rows(spark, table, schemas.NEWS_ARTICLES_SENTIMENT, [incremental.SCORE_LINEAGE])
    from tickwise.plans import jobs
    assert multiset(got) == multiset(jobs.scored_table_rows(arts, lex))


def test_daily_run_rerun_appends_nothing_twice(spark, sf0001, tmp_folder):
    stock, arts = os.path.join(tmp_folder, "stock"), os.path.join(tmp_folder, "arts")
    load(spark, sf0001, "stock_prices").write.parquet(stock)
    load(spark, sf0001, "news_articles").write.parquet(arts)
    sent, out = os.path.join(tmp_folder, "sent"), os.path.join(tmp_folder, "features")
    args = (load(spark, sf0001, "price_responses"), load(spark, sf0001, "watchlist"), load(spark, sf0001, "news_pages"),
            load(spark, sf0001, "sentiment_lexicon"), stock, arts, sent, out)
    first = multiset(incremental.daily_signal_run(spark, *args))
    n_stock = spark.read.parquet(stock).count()
    n_arts = spark.read.parquet(arts).count()
    second = multiset(incremental.daily_signal_run(spark, *args))  # a rerun of the same landings
    assert spark.read.parquet(stock).count() == n_stock and spark.read.parquet(arts).count() == n_arts
    assert first == second
    from tickwise.operators import features
    from tickwise.sources.tables import read_table
    exp = features.extended_features(read_table(spark, stock, schemas.STOCK_PRICES), spark.read.parquet(sent))
    assert [r[0] for r in first] == [r[0] for r in multiset(exp)]
