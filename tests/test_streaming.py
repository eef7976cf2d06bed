"""Streaming jobs fed in several landings (one file per landing, one file per batch), with a
restart between landings; final tables equal the batch jobs over the whole input."""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickwise import schemas
from tickwise.operators import bars, features, prices
from tickwise.plans import incremental, jobs
from tickwise.sources.tables import load, read_merged, table_path
from tickwise.streaming import jobs as st


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def land(df, folder, order_col, pieces=3):
    """Append ``df`` to a landing folder as ``pieces`` files in ``order_col`` order (the test
    data is small, so one ordered window is fine here)."""
    ranked = df.withColumn("_k", F.ntile(pieces).over(Window.orderBy(order_col)))
    for k in range(1, pieces + 1):
        ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_price_ingest_stream_with_restart(spark, sf0001, tmp_folder):
    resp = load(spark, sf0001, "price_responses")
    wl = load(spark, sf0001, "watchlist")
    landing = os.path.join(tmp_folder, "landing")
    table, ck = os.path.join(tmp_folder, "bars"), os.path.join(tmp_folder, "ck")
    land(resp.where("response_id % 2 = 0"), landing, "fetched_at", 2)
    st.run_available(st.price_ingest(spark, landing, wl, table, ck))
    land(resp, landing, "fetched_at", 2)  # everything lands again, plus the rest
    st.run_available(st.price_ingest(spark, landing, wl, table, ck))
    got = incremental.appended_rows(spark, table, schemas.STOCK_PRICES, [incremental.PRICE_LINEAGE])
    assert multiset(got) == multiset(prices.ingest_bars(resp, wl))


def test_tick_bars_stream(spark, sf0001, tmp_folder):
    ticks = load(spark, sf0001, "price_ticks")
    landing = os.path.join(tmp_folder, "landing")
    table, ck = os.path.join(tmp_folder, "bars"), os.path.join(tmp_folder, "ck")
    land(ticks, landing, "received_at", 3)
    st.run_available(st.tick_bars(spark, landing, table, ck))
    expected = multiset(bars.bars_from_ticks(st.kept_prints(ticks).drop("_w")))
    # the stream alone closes every window but each symbol's latest
    streamed = multiset(st.read_appended(spark, table, st.BAR_TABLE))
    assert set(streamed) <= set(expected)
    assert len(streamed) >= 0.9 * len(expected)
    st.close_tick_bars(spark, ticks, table)
    assert multiset(st.read_appended(spark, table, st.BAR_TABLE)) == expected


def test_closing_builds_only_missing_bars(spark, tmp_folder, monkeypatch):
    at = lambda minute: datetime(2026, 3, 2, 9, 30) + timedelta(minutes=minute)
    # made-up prints: (id, symbol, minute, price, size, minute of arrival); 3 comes twice, 5 is late and 6 has no price
    rows = [(1, "A", 0, 10.0, 5, 0), (2, "A", 5, 11.0, 5, 5), (3, "A", 9, 12.0, None, 9), (3, "A", 9, 12.0, None, 9), (4, None, 14, 9.0, 1, 14),
            (5, "A", 12, 9.0, 1, 40), (6, "A", 13, None, 1, 13), (7, "A", 15, 13.0, 2, 15), (8, "A", 20, 14.0, 2, 20)]
    ticks = spark.createDataFrame([(i, s, at(t), p, n, at(r)) for i, s, t, p, n, r in rows], schemas.PRICE_TICKS)
    table = os.path.join(tmp_folder, "bars")
    every = bars.bars_from_ticks(st.kept_prints(ticks).drop("_w"))
    every.where("minute(TS) in (30, 45, 50)").write.parquet(table)

    built, build = [], bars.bars_from_ticks
    monkeypatch.setattr(bars, "bars_from_ticks", lambda prints: built.append(sorted(r["trade_id"] for r in prints.collect())) or build(prints))
    st.close_tick_bars(spark, ticks, table)
    assert built == [[2, 3, 3, 4]]
    assert multiset(st.read_appended(spark, table, st.BAR_TABLE)) == multiset(every)
    st.close_tick_bars(spark, ticks.where("symbol is not null"), table)
    assert len(built) == 1


def test_features_and_symbol_sentiment_streams(spark, sf0001, tmp_folder):
    stock = load(spark, sf0001, "stock_prices")
    scored = load(spark, sf0001, "news_articles_sentiment")
    p_land, s_land = os.path.join(tmp_folder, "p"), os.path.join(tmp_folder, "s")
    land(stock, p_land, "TS", 2)
    land(scored.withColumn("_r", F.rand(5)), s_land, "_r", 2)
    table = os.path.join(tmp_folder, "features")
    st.run_available(st.extended_features(spark, p_land, s_land, table, os.path.join(tmp_folder, "ck1")))
    got = spark.read.parquet(table)
    exp = features.extended_features(stock, scored)
    assert_same_rows(got.select(*features.EXTENDED_COLUMNS).drop("LAST_CLOSE_PRICE").toPandas(),
                     exp.drop("LAST_CLOSE_PRICE").toPandas())
    sent_table = os.path.join(tmp_folder, "sent")
    st.run_available(st.symbol_sentiment(spark, s_land, sent_table, os.path.join(tmp_folder, "ck2")))
    got_s = spark.read.parquet(sent_table).select("SYMBOL", "AVG_SENTIMENT")
    assert_same_rows(got_s.toPandas(), features.sentiment_features(scored).toPandas())


def test_merge_stream_equals_batch_merge(spark, sf0001, tmp_folder):
    resp = load(spark, sf0001, "price_responses")
    landing = os.path.join(tmp_folder, "landing")
    land(resp.withColumn("_r", F.rand(3)), landing, "_r", 3)
    table = os.path.join(tmp_folder, "current")
    st.run_available(st.merge_price_bars(spark, landing, table, os.path.join(tmp_folder, "ck")))
    got = read_merged(spark, table, schemas.CURRENT_BARS)
    assert multiset(got) == multiset(prices.merge_bars(None, prices.bars_with_version(resp)))


def test_scoring_stream(spark, sf0001, tmp_folder):
    arts = load(spark, sf0001, "news_articles")
    lex = load(spark, sf0001, "sentiment_lexicon")
    landing = os.path.join(tmp_folder, "landing")
    land(arts.withColumn("_r", F.rand(1)), landing, "_r", 2)
    table = os.path.join(tmp_folder, "scored")
    st.run_available(st.article_scoring(spark, landing, lex, table, os.path.join(tmp_folder, "ck")))
    got = incremental.appended_rows(spark, table, schemas.NEWS_ARTICLES_SENTIMENT, [incremental.SCORE_LINEAGE])
    assert multiset(got) == multiset(jobs.scored_table_rows(arts, lex))


def test_alerts_survive_stops(spark, sf001, tmp_folder):
    ticks, news_path = load(spark, sf001, "price_ticks"), table_path(sf001, "news_articles_sentiment")
    landing, table, ck = (os.path.join(tmp_folder, name) for name in ("ticks", "alerts", "ck"))
    ranked = ticks.withColumn("_k", F.ntile(3).over(Window.orderBy("received_at")))
    for k in (1, 2, 3):
        ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(landing)
        st.run_available(st.news_move_alerts(spark, landing, news_path, table, ck))
        # as if the run had stopped after its last batch wrote, but before that was noted down
        last = max((f for f in os.listdir(os.path.join(ck, "commits")) if f.isdigit()), key=int)
        os.remove(os.path.join(ck, "commits", last))
        os.remove(os.path.join(ck, "commits", f".{last}.crc"))
    st.end_tick_feed(spark, ck, ticks.agg(F.max("ts")).first()[0] + timedelta(days=1))
    st.run_available(st.news_move_alerts(spark, landing, news_path, table, ck))

    ratio = F.col("CLOSE") / F.col("OPEN")
    final = bars.bars_from_ticks(st.kept_prints(ticks).drop("_w")).where((F.col("OPEN") > 0) & ratio.between(0.5, 2.0) & (F.abs(ratio - 1) >= 0.005))
    expected = st.moves_after_news(final.select("symbol", "TS", (ratio - 1).alias("MOVE")), load(spark, sf001, "news_articles_sentiment"))
    assert expected.count() > 0
    assert_same_rows(st.read_alerts(spark, table).toPandas(), expected.toPandas())


def test_alerts_need_no_print_ids(spark, tmp_folder):
    at = lambda minute: datetime(2026, 3, 16, 10, 30) + timedelta(minutes=minute)
    # made-up prints: (id, symbol, minute, price); 2 comes again in the next landing, and the last window ends with the feed
    landings = [[(1, "A", 0, 10.0), (2, "A", 1, 10.1), (2, "A", 1, 10.1), (3, None, 1, 10.0), (4, None, 2, 11.0), (5, "B", 1, 0.0), (6, "B", 2, 5.0)],
                [(2, "A", 1, 10.1), (7, "A", 2, 10.2), (8, "A", 6, None), (9, "A", 30, 10.0), (10, "A", 31, 10.0)], [(11, "A", 55, 10.0), (12, "A", 56, 9.0)]]
    news = os.path.join(tmp_folder, "news")
    scored = [(f"t{s}", None, datetime(2026, 3, 16, 14, 29, tzinfo=timezone.utc), s, 0.5) for s in ("A", "B", None)]
    spark.createDataFrame(scored, schemas.NEWS_ARTICLES_SENTIMENT).write.parquet(news)
    landing, table, ck = (os.path.join(tmp_folder, name) for name in ("ticks", "alerts", "ck"))
    for rows in landings:
        spark.createDataFrame([(i, s, at(m), p, 1, at(m)) for i, s, m, p in rows], schemas.PRICE_TICKS).coalesce(1).write.mode("append").parquet(landing)
        query = st.news_move_alerts(spark, landing, news, table, ck)
        st.run_available(query)
        operators = [o["operatorName"] for o in query.lastProgress["stateOperators"]]
        assert operators == ["stateStoreSave"]  # bars only
    st.end_tick_feed(spark, ck, at(24 * 60))
    st.run_available(st.news_move_alerts(spark, landing, news, table, ck))
    got = sorted((r["symbol"], r["TS"], round(r["MOVE"], 9), r["ARTICLES"]) for r in st.read_alerts(spark, table).collect())
    assert got == [("A", at(0), 0.02, 1), ("A", at(55), -0.1, 1)]


def test_news_within_the_lookback(spark):
    # made-up news; 14:30 UTC is 10:30 at the exchange
    at = lambda h, m: datetime(2026, 3, 16, h, m, tzinfo=timezone.utc)
    rows = [(at(14, 30), "A", 0.5), (at(14, 30), "A", 0.5), (at(13, 30), "A", 0.9), (at(13, 31), "A", float("nan")), (at(14, 31), "A", 0.1), (at(14, 0), "B", 0.2)]
    scored = spark.createDataFrame([(f"t{s}", None, t, s, x) for t, s, x in rows], schemas.NEWS_ARTICLES_SENTIMENT)
    moved = spark.createDataFrame([("A", datetime(2026, 3, 16, 10, 30), 0.01), ("C", datetime(2026, 3, 16, 10, 30), 0.01)], "symbol string, TS timestamp_ntz, MOVE double")
    assert [tuple(r)[2:] for r in st.moves_after_news(moved, scored).collect()] == [(0.01, 2, 0.5)]
