"""Market-adjusted returns, the news back-test, load checks and the catalog's feature table."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

import numpy as np

from tests.compare import assert_same_rows
from tickwise import schemas
from tickwise.operators import bars, features, prices, signals
from tickwise.plans import jobs
from tickwise.sources.tables import load

DAY = dt.date(2026, 3, 2)


def returns(spark, rows):
    """daily_returns rows from (symbol, day number, previous day number, return, intraday return)."""
    day = lambda n: None if n is None else DAY + dt.timedelta(days=n)
    return spark.createDataFrame([(s, day(d), day(p), r, None, i) for s, d, p, r, i in rows],
                                 "SYMBOL string, DAY date, PREV_DAY date, RETURN double, GAP_RETURN double, INTRADAY_RETURN double")


def test_abnormal_returns_equal_numpy(spark, sf0001):
    daily = bars.daily_returns(bars.daily_ohlcv(bars.clean_price_bars(load(spark, sf0001, "stock_prices"))))
    got = signals.abnormal_returns(daily).toPandas()
    fitted = 0
    for _, own in got.groupby("SYMBOL"):
        if len(own) < 20:
            assert own["BETA"].isna().all()
            continue
        beta, alpha = np.polyfit(own["MARKET_RETURN"], own["RETURN"], 1)
        assert np.allclose(own["BETA"], beta) and np.allclose(own["ALPHA"], alpha)
        assert abs(own["ABNORMAL_RETURN"].sum()) < 1e-9
        fitted += 1
    assert fitted


def test_returns_over_several_sessions_are_left_out(spark):
    rows = [("A", 0, None, None, 0.1), ("A", 1, 0, 0.1, 0.1), ("A", 2, 1, 0.2, 0.1), ("B", 0, None, None, 0.1), ("B", 2, 0, 0.4, 0.1)]
    got = signals.abnormal_returns(returns(spark, rows), min_days=2).collect()
    assert {(r["SYMBOL"], r["DAY"].day, r["MARKET_RETURN"]) for r in got} == {("A", 3, 0.1), ("A", 4, 0.2)}
    assert all(abs(r["BETA"] - 1) < 1e-9 and abs(r["ABNORMAL_RETURN"]) < 1e-9 for r in got)
    assert signals.abnormal_returns(returns(spark, rows), min_days=3).where("BETA is not null").count() == 0


def test_news_counts_from_the_last_session_until_the_day_before(spark):
    # made-up scores; the exchange date of 03:00 UTC is the day before
    at = lambda n, hour: dt.datetime(2026, 3, 2 + n, hour, tzinfo=dt.timezone.utc)
    news = [("A", at(0, 12), 0.5), ("A", at(1, 3), 0.3), ("A", at(1, 12), -0.9), ("A", at(3, 12), 0.0), ("A", at(4, 3), float("nan")),
            ("B", at(1, 12), -0.2), ("B", at(1, 12), -0.2), (None, at(0, 12), 1.0), ("A", None, 1.0)]
    scored = spark.createDataFrame([(None, None, t, s, x) for s, t, x in news], schemas.NEWS_ARTICLES_SENTIMENT)
    daily = returns(spark, [("A", 0, None, None, 0.5), ("A", 1, 0, 0.1, 0.1), ("A", 3, 1, 0.2, 0.2), ("A", 4, 3, 0.2, 0.3),
                            ("B", 0, None, None, 0.1), ("B", 3, 0, 0.4, -0.4)])
    got = [tuple(r)[1:] for r in signals.news_signal_backtest(scored, daily).orderBy("DAY").collect()]
    expected = [(0, 0, 0.0, 1.0), (1, 0, 0.1, 1.1), (0, 2, 0.1, 1.21), (0, 0, 0.0, 1.21)]
    assert all(g[:2] == e[:2] and math.isclose(g[2], e[2], abs_tol=1e-12) and math.isclose(g[3], e[3]) for g, e in zip(got, expected, strict=True))


def test_planted_load_faults_are_found(spark, sf0001, tmp_folder):
    responses, watchlist = load(spark, sf0001, "price_responses"), load(spark, sf0001, "watchlist")
    landed = prices.ingest_bars(responses, watchlist).select(*bars.BAR_COLUMNS).distinct()
    single = landed.groupBy("SYMBOL", "TS").count().where("count = 1").orderBy("SYMBOL", "TS").limit(2).collect()
    key = lambda r: f"(SYMBOL = '{r['SYMBOL']}' and TS = timestamp_ntz'{r['TS']}')"
    lost, changed = map(key, single)
    kept = landed.where(f"not {lost}").selectExpr(
        "SYMBOL", "TS", "OPEN", "HIGH", "LOW", f"case when {changed} then CLOSE + 1 else CLOSE end as CLOSE", "VOLUME")
    extra = spark.createDataFrame([("NEW", single[0]["TS"], 1.0, 1.0, 1.0, float("nan"), 1)], schemas.STOCK_PRICES)
    table = os.path.join(tmp_folder, "lost")
    report = jobs.reconcile_price_loads(responses, watchlist, kept.unionByName(kept).unionByName(extra), table)
    total = report.selectExpr("sum(MISSING)", "sum(DIFFERENT)", "sum(STORED_ONLY)", "sum(LANDED - MATCHED)").first()
    assert tuple(total) == (1, 1, 1, 2)
    written = {(r["SYMBOL"], r["TS"], r["KIND"]) for r in spark.read.parquet(table).collect()}
    assert written == {(single[0]["SYMBOL"], single[0]["TS"], "missing"), (single[1]["SYMBOL"], single[1]["TS"], "different")}


def test_feature_table_in_a_catalog_database(spark, sf0001):
    stock, scored = load(spark, sf0001, "stock_prices"), load(spark, sf0001, "news_articles_sentiment")
    database = f"market_{uuid.uuid4().hex}"
    measures = [c for c in features.EXTENDED_COLUMNS if c != "LAST_CLOSE_PRICE"]
    expected = features.extended_features(stock, scored).select(*measures).toPandas()
    for loads in (1, 2):
        result = jobs.refresh_feature_table(stock, scored, database)
        assert result.rows == stock.count() and spark.table(f"{database}.stock_prices").count() == loads * result.rows
        assert_same_rows(spark.table(result.path).select(*measures).toPandas(), expected)
    assert jobs.refresh_feature_table(stock.limit(0), scored.limit(0), database).rows == 0
    assert_same_rows(spark.table(f"{database}.stock_sentiment_features").select(*measures).toPandas(), expected)


def test_sides_of_prints(spark):
    at = lambda minute: dt.datetime(2026, 3, 2, 9, 30 + minute)
    # made-up prints: (id, minute, price, size)
    rows = [(1, 0, 10.0, 5), (2, 1, 10.0, 5), (3, 2, 10.1, 7), (4, 6, 10.1, 1), (5, 7, 10.0, 2), (5, 7, 10.0, 2), (6, 8, 100.0, 9), (7, 9, 10.0, 4), (8, 9, None, 4), (9, 9, 9.0, 0)]
    ticks = spark.createDataFrame([(i, "A", at(m), p, s, at(m)) for i, m, p, s in rows], schemas.PRICE_TICKS)
    got = [tuple(r)[2:] for r in bars.order_flow_imbalance(ticks).orderBy("TS").collect()]
    assert got == [(7, 0, 10, 1.0), (1, 6, 0, -5 / 7)]


def test_sides_carry_over_windows_but_not_days(spark):
    at = lambda day, minute: dt.datetime(2026, 3, day, 9, 30) + dt.timedelta(minutes=minute)
    # made-up prints: (id, symbol, day, minute, price, size); 3 comes twice, C and the print without an id have wild prices
    rows = [(1, "B", 2, 0, 10.0, 1), (2, "B", 2, 5, 11.0, 2), (3, "B", 2, 10, 11.0, 4), (3, "B", 2, 10, 11.0, 4), (4, "B", 2, 20, 11.0, 8),
            (5, "B", 2, 21, 10.0, 16), (6, "B", 2, 25, 10.0, 32), (7, "B", 3, 0, 12.0, 64), (8, "C", 2, 0, 0.0, 1), (9, "C", 2, 5, float("nan"), 1),
            (10, None, 2, 0, 10.0, 1), (11, None, 2, 0, 100.0, 2), (None, "D", 2, 1, 90.0, 2), (12, "D", 2, 0, 10.0, 1), (13, "D", 2, 2, 10.0, 4), (14, "D", 2, 3, 90.0, None), (15, "D", 2, 4, 10.0, 8)]
    ticks = spark.createDataFrame([(i, s, at(d, m), p, n, at(d, m)) for i, s, d, m, p, n in rows], schemas.PRICE_TICKS)
    flow = bars.order_flow_imbalance(ticks)
    # prints move to drop repeats and to meet their window; then only one row a window does
    assert flow._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    got = {(r["symbol"], r["TS"]): tuple(r)[2:5] for r in flow.collect()}
    assert got == {("B", at(2, 0)): (0, 0, 1), ("B", at(2, 5)): (2, 0, 0), ("B", at(2, 10)): (4, 0, 0), ("B", at(2, 20)): (8, 16, 0), ("B", at(2, 25)): (0, 32, 0),
                   ("B", at(3, 0)): (0, 0, 64), (None, at(2, 0)): (2, 0, 1), ("D", at(2, 0)): (2, 12, 1)}


def test_signals_that_rank_the_day_right(spark):
    # (day, target, news, gap, momentum, volatility): news ranks like the target, gap the other way, volatility never differs
    rows = [(DAY + dt.timedelta(days=d), t, t * (d + 1), -t, None if t < 0.2 else t, 1.0) for d in range(2) for t in (0.1, 0.2, 0.3)]
    at_open = spark.createDataFrame(rows, "DAY date, TARGET double, news double, gap double, momentum double, volatility double")
    got = {r["SIGNAL"]: tuple(r)[1:] for r in signals.signal_quality_report(at_open).collect()}
    assert got == {"news": (2, 1.0, 0.0, None), "gap": (2, -1.0, 0.0, None), "momentum": (0, None, None, None), "volatility": (0, None, None, None)}


def test_words_that_come_before_moves(spark):
    # made-up texts; case and repeats in a text don't matter
    rows = [("Up, UP!", "and away", 0.02)] * 3 + [(None, "Steady", 0.01)] * 2 + [(None, None, 0.01)]
    moves = spark.createDataFrame(rows, "TITLE string, CONTENT string, MOVE double")
    got = {r["WORD"]: tuple(r)[1:] for r in signals.market_word_lexicon(moves, min_events=2).collect()}
    assert got.keys() == {"up", "and", "away", "steady"}
    assert got["up"] == (3, 0.01, None)  # neither side differs within itself
    assert got["steady"][:2] == (2, -0.0075)
    assert signals.market_word_lexicon(moves.limit(0)).count() == 0
