"""Laws that must hold on the small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickwise.plans import queries as Q
from tickwise.sources.tables import load


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_clean_bars_one_per_key_and_positive(spark, odd):
    c = Q.clean_price_bars(spark, odd)
    assert c.count() == c.select("SYMBOL", "TS").distinct().count()
    assert c.where((F.col("OPEN") <= 0) | F.isnan("CLOSE") | F.col("LOW").isNull()).count() == 0


def test_features_one_row_per_priced_symbol(spark, odd):
    f = Q.export_extended_features(spark, odd)
    symbols = load(spark, odd, "stock_prices").select("SYMBOL").distinct().count()
    assert f.count() == symbols
    bad = f.where(F.isnan("AVG_DAILY_RETURN") | F.isnan("LAST_CLOSE_PRICE") | F.col("AVG_DAILY_RETURN").isNull())
    assert bad.count() == 0


def test_scores_in_range_and_rows_kept(spark, odd):
    s = Q.article_sentiment(spark, odd)
    assert s.count() == load(spark, odd, "news_articles").count()
    assert s.where(F.col("SENTIMENT_SCORE").isNull() | (F.abs("SENTIMENT_SCORE") > 1)).count() == 0
    empty = s.where(F.coalesce(F.length("CONTENT"), F.lit(0)) == 0)
    assert empty.where(F.col("SENTIMENT_SCORE") != 0.0).count() == 0


def test_price_outcomes_cover_every_response(spark, odd):
    resp = load(spark, odd, "price_responses")
    out = Q.price_response_outcomes(spark, odd)
    assert out.agg(F.sum("RESPONSES")).first()[0] == resp.select("response_id").distinct().count()
    assert out.agg(F.sum("LANDINGS")).first()[0] == resp.count()
    flat = Q.price_bars_flattened(spark, odd)
    assert out.where("OUTCOME = 'ok'").first()["BARS"] == flat.count()


def test_tick_bars_and_vwap(spark, odd):
    b = Q.bars_from_ticks(spark, odd)
    assert b.where((F.col("TRADES") < 1) | (F.col("LOW") > F.col("HIGH"))).count() == 0
    prints = load(spark, odd, "price_ticks").where("price IS NOT NULL").select("trade_id").distinct().count()
    assert b.agg(F.sum("TRADES")).first()[0] == prints
    v = Q.vwap_daily(spark, odd)
    assert v.where(F.col("VWAP") <= 0).count() == 0


def test_active_symbols_unique(spark, odd):
    a = Q.active_symbols(spark, odd)
    assert a.count() == a.select("SYMBOL").distinct().count()
    assert a.where(F.col("SYMBOL") != F.upper(F.trim("SYMBOL"))).count() == 0
