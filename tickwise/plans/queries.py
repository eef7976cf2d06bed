"""Named queries over a folder of tables.

Each function takes a session and a folder holding ``<table>.parquet`` inputs, and returns
a DataFrame. Queries that write (ingest, scoring, exports, quarantine and validation tables)
write into a fresh folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import analytics, bars, correlation, features, indicators, prices, profile, sentiment, signals, text
from tickwise.plans import incremental, jobs
from tickwise.session import scratch_path
from tickwise.sources.tables import load, overwrite, read_merged, read_table, table_path


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load(spark, folder, name)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return bars.clean_price_bars(_t(spark, folder, "stock_prices"))


def _daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return bars.daily_returns(bars.daily_ohlcv(_clean(spark, folder)))


def _active(spark: SparkSession, folder: str) -> DataFrame:
    return prices.active_symbols(_t(spark, folder, "watchlist"))


def _scored_articles(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment.add_sentiment(_t(spark, folder, "news_articles"), _t(spark, folder, "sentiment_lexicon"))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    overwrite(df, path)
    return spark.read.schema(df.schema).parquet(path)


# ---- stored bars and ticks -------------------------------------------------------------

def bar_returns(spark, folder):
    return features.bar_returns(_t(spark, folder, "stock_prices"))


def price_features(spark, folder):
    return features.price_features(_t(spark, folder, "stock_prices"))


def clean_price_bars(spark, folder):
    return _clean(spark, folder)


def conflicting_price_bars(spark, folder):
    return bars.conflicting_price_bars(_t(spark, folder, "stock_prices"))


def validate_price_bars(spark, folder):
    return _write_and_read(spark, bars.validate_price_bars(_t(spark, folder, "stock_prices")), "price_bar_violations")


def daily_ohlcv(spark, folder):
    return bars.daily_ohlcv(_clean(spark, folder))


def daily_returns(spark, folder):
    return _daily_returns(spark, folder)


def bars_from_ticks(spark, folder):
    return bars.bars_from_ticks(_t(spark, folder, "price_ticks"))


def vwap_daily(spark, folder):
    return bars.vwap_daily(_t(spark, folder, "price_ticks"))


def tick_outliers(spark, folder):
    return bars.tick_outliers(_t(spark, folder, "price_ticks"))


def late_tick_summary(spark, folder):
    return bars.late_tick_summary(_t(spark, folder, "price_ticks"))


def rolling_volatility(spark, folder):
    return indicators.rolling_volatility(_clean(spark, folder))


def sma_crossovers(spark, folder):
    return indicators.sma_crossovers(_clean(spark, folder))


def ema_close(spark, folder):
    return indicators.ema_close(_clean(spark, folder))


def rsi_wilder(spark, folder):
    return indicators.rsi_wilder(_clean(spark, folder))


def max_drawdown(spark, folder):
    return indicators.max_drawdown(_clean(spark, folder))


def realized_volatility_daily(spark, folder):
    return indicators.realized_volatility_daily(_clean(spark, folder))


def bar_return_anomalies(spark, folder):
    return indicators.bar_return_anomalies(_clean(spark, folder))


def bar_gaps(spark, folder):
    return indicators.bar_gaps(_clean(spark, folder))


def intraday_volume_profile(spark, folder):
    return indicators.intraday_volume_profile(_clean(spark, folder))


def top_movers_daily(spark, folder):
    return analytics.top_movers_daily(_daily_returns(spark, folder))


def approx_return_quantiles(spark, folder):
    return text.approx_return_quantiles(features.bar_returns(_t(spark, folder, "stock_prices")))


def return_correlation_pairs(spark, folder):
    return correlation.return_correlation_pairs(_daily_returns(spark, folder))


def correlated_symbol_groups(spark, folder):
    return correlation.correlated_symbol_groups(return_correlation_pairs(spark, folder))


# ---- features ------------------------------------------------------------------------

def sentiment_features(spark, folder):
    return features.sentiment_features(_t(spark, folder, "news_articles_sentiment"))


def show_basic_features(spark, folder):
    return jobs.show_basic_features(_t(spark, folder, "stock_prices"), _t(spark, folder, "news_articles_sentiment"))


def export_basic_features(spark, folder):
    out = scratch_path(spark, "basic_features_csv")
    jobs.export_features(_t(spark, folder, "stock_prices"), _t(spark, folder, "news_articles_sentiment"), out, extended=False)
    return jobs.read_features_csv(spark, out, extended=False)


def export_extended_features(spark, folder):
    out = scratch_path(spark, "extended_features_csv")
    jobs.export_features(_t(spark, folder, "stock_prices"), _t(spark, folder, "news_articles_sentiment"), out, extended=True)
    return jobs.read_features_csv(spark, out, extended=True)


def extended_features(spark, folder):
    """The flagship features without the CSV sink."""
    return features.extended_features(_t(spark, folder, "stock_prices"), _t(spark, folder, "news_articles_sentiment"))


def symbol_daily_sentiment(spark, folder):
    return analytics.symbol_daily_sentiment(_t(spark, folder, "news_articles_sentiment"))


def daily_features(spark, folder):
    return analytics.daily_features(_daily_returns(spark, folder), symbol_daily_sentiment(spark, folder))


def sentiment_next_day_correlation(spark, folder):
    return analytics.sentiment_next_day_correlation(symbol_daily_sentiment(spark, folder), _daily_returns(spark, folder))


def news_price_reaction(spark, folder):
    return analytics.news_price_reaction(_t(spark, folder, "news_articles_sentiment"), _clean(spark, folder))


def symbol_coverage(spark, folder):
    return analytics.symbol_coverage(_active(spark, folder), _t(spark, folder, "stock_prices"),
                                     _t(spark, folder, "news_articles_sentiment"))


def top_sentiment_articles(spark, folder):
    return analytics.top_sentiment_articles(_t(spark, folder, "news_articles_sentiment"))


def table_profile(spark, folder):
    return profile.table_profile({n: _t(spark, folder, n) for n in
                                  ("stock_prices", "news_articles", "news_articles_sentiment")})


# ---- price responses -------------------------------------------------------------------

def price_series_key(spark, folder):
    return prices.price_series_key(_t(spark, folder, "price_responses"))


def price_bars_flattened(spark, folder):
    return prices.price_bars_flattened(_t(spark, folder, "price_responses"))


def price_bars_rejected(spark, folder):
    return _write_and_read(spark, prices.price_bars_rejected(_t(spark, folder, "price_responses")), "rejected_price_bars")


def price_responses_rejected(spark, folder):
    return _write_and_read(spark, prices.price_responses_rejected(_t(spark, folder, "price_responses")), "rejected_price_responses")


def price_response_outcomes(spark, folder):
    return prices.price_response_outcomes(_t(spark, folder, "price_responses"))


def active_symbols(spark, folder):
    return _active(spark, folder)


def watchlist_responses(spark, folder):
    return prices.watchlist_responses(_t(spark, folder, "price_responses"), _t(spark, folder, "watchlist"))


def ingest_prices(spark, folder):
    table = scratch_path(spark, "stock_prices")
    res = jobs.ingest_prices(_t(spark, folder, "price_responses"), _t(spark, folder, "watchlist"), table)
    if res.path is None:
        return spark.createDataFrame([], schemas.STOCK_PRICES)
    return read_table(spark, table, schemas.STOCK_PRICES)


def merge_price_bars(spark, folder):
    table = scratch_path(spark, "current_bars")
    prices.merge_bars_into(_t(spark, folder, "price_responses"), table)
    return read_merged(spark, table, schemas.CURRENT_BARS)


# ---- news pages and articles -----------------------------------------------------------


def ingest_news(spark, folder):
    table = scratch_path(spark, "news_articles")
    res = jobs.ingest_news(_t(spark, folder, "news_pages"), table)
    if res.path is None:
        return spark.createDataFrame([], schemas.NEWS_ARTICLES)
    return read_table(spark, table, schemas.NEWS_ARTICLES)


def article_count(spark, folder):
    return jobs.article_count(_t(spark, folder, "news_articles"))


def news_volume_hourly(spark, folder):
    return analytics.news_volume_hourly(_t(spark, folder, "news_articles"))


def duplicate_content_groups(spark, folder):
    return text.duplicate_content_groups(_t(spark, folder, "news_articles"))


def near_duplicate_articles(spark, folder):
    return text.near_duplicate_articles(_t(spark, folder, "news_articles"))


def news_stories(spark, folder):
    return text.news_stories(_t(spark, folder, "news_articles"))


def frequent_terms_approx(spark, folder):
    return text.frequent_terms(_t(spark, folder, "news_articles"))


def approx_distinct_authors(spark, folder):
    return text.approx_distinct_authors(_t(spark, folder, "news_articles"))


def stratified_article_sample(spark, folder):
    return text.stratified_article_sample(_t(spark, folder, "news_articles"))


# ---- sentiment -------------------------------------------------------------------------

def article_sentiment(spark, folder):
    return _scored_articles(spark, folder)


# Words of a plain scorer that stands for any that a caller may supply.
RISING_WORDS = frozenset("beat beats gain gains growth high jump jumps profit profits rally record rise rises strong surge surges up upgrade".split())
FALLING_WORDS = frozenset("cut cuts decline drop drops fall falls fear fears loss losses low miss misses plunge plunges slump warning weak".split())


def rising_share(txt: str) -> float:
    """Rising minus falling words of a text, as a share of both; 0.0 without any."""
    words = txt.lower().split()
    up, down = sum(w in RISING_WORDS for w in words), sum(w in FALLING_WORDS for w in words)
    return (up - down) / (up + down) if up + down else 0.0


def article_sentiment_udf(spark, folder):
    return sentiment.score_with_function(_t(spark, folder, "news_articles"), spark, "rising_share", rising_share)


def scored_articles_default_symbol(spark, folder):
    return sentiment.with_default_symbol(_scored_articles(spark, folder), "AAPL")


def lexicon_term_hits(spark, folder):
    return sentiment.lexicon_term_hits(_t(spark, folder, "news_articles"), _t(spark, folder, "sentiment_lexicon"))


def sentiment_by_source(spark, folder):
    return analytics.sentiment_by_source(_scored_articles(spark, folder))


def article_symbol_tags(spark, folder):
    return analytics.article_symbol_tags(_t(spark, folder, "news_articles"), _active(spark, folder))


def tagged_extended_features(spark, folder):
    arts = _t(spark, folder, "news_articles")
    tags = analytics.article_symbol_tags(arts, _active(spark, folder))
    distinct = arts.select("RAW", "CONTENT").distinct()
    scored = sentiment.add_sentiment(distinct, _t(spark, folder, "sentiment_lexicon"))
    return analytics.tagged_extended_features(_t(spark, folder, "stock_prices"), tags, scored)


def score_news_to_table(spark, folder):
    table = scratch_path(spark, "news_articles_sentiment")
    res = jobs.score_news_to_table(_t(spark, folder, "news_articles"), _t(spark, folder, "sentiment_lexicon"), table)
    if res.path is None:
        return spark.createDataFrame([], schemas.NEWS_ARTICLES_SENTIMENT)
    return read_table(spark, table, schemas.NEWS_ARTICLES_SENTIMENT)


def score_news_to_csv(spark, folder):
    out = scratch_path(spark, "scored_articles_csv")
    res = jobs.score_news_to_csv(_t(spark, folder, "news_articles"), _t(spark, folder, "sentiment_lexicon"), out)
    if res.path is None:
        return spark.createDataFrame([], schemas.SCORED_ARTICLES)
    return jobs.read_scores_csv(spark, out)


def read_scores_csv(spark, folder):
    return score_news_to_csv(spark, folder)


# ---- restartable runs ----------------------------------------------------------------

def ingest_prices_incremental(spark, folder):
    """Two runs over the landed responses: the first appends, the rerun finds nothing new."""
    table = scratch_path(spark, "stock_prices")
    for _ in range(2):
        incremental.ingest_prices_incremental(spark, _t(spark, folder, "price_responses"), _t(spark, folder, "watchlist"), table)
    return incremental.appended_rows(spark, table, schemas.STOCK_PRICES, [incremental.PRICE_LINEAGE])


def ingest_news_incremental(spark, folder):
    table = scratch_path(spark, "news_articles")
    for _ in range(2):
        incremental.ingest_news_incremental(spark, _t(spark, folder, "news_pages"), table)
    return incremental.appended_rows(spark, table, schemas.NEWS_ARTICLES, incremental.NEWS_LINEAGE)


def score_news_incremental(spark, folder):
    table = scratch_path(spark, "news_articles_sentiment")
    for _ in range(2):
        incremental.score_news_incremental(spark, table_path(folder, "news_articles"),
                                           _t(spark, folder, "sentiment_lexicon"), table)
    return incremental.appended_rows(spark, table, schemas.NEWS_ARTICLES_SENTIMENT, [incremental.SCORE_LINEAGE])


def daily_signal_run(spark, folder):
    """The combined run over a fresh copy of the stored price and article tables."""
    stock, arts = scratch_path(spark, "stock_prices"), scratch_path(spark, "news_articles")
    _t(spark, folder, "stock_prices").write.parquet(stock)
    _t(spark, folder, "news_articles").write.parquet(arts)
    return incremental.daily_signal_run(
        spark, _t(spark, folder, "price_responses"), _t(spark, folder, "watchlist"), _t(spark, folder, "news_pages"),
        _t(spark, folder, "sentiment_lexicon"), stock, arts, scratch_path(spark, "news_articles_sentiment"),
        scratch_path(spark, "features_csv"))


# ---- streaming jobs over the landed tables ---------------------------------------------------

def _stream_dirs(spark, name):
    return scratch_path(spark, name), scratch_path(spark, name + "_checkpoint")


def streaming_price_ingest(spark, folder):
    from tickwise.streaming import jobs as st
    table, ck = _stream_dirs(spark, "stock_prices")
    st.run_available(st.price_ingest(spark, table_path(folder, "price_responses"), _t(spark, folder, "watchlist"), table, ck))
    return incremental.appended_rows(spark, table, schemas.STOCK_PRICES, [incremental.PRICE_LINEAGE])


def streaming_news_ingest(spark, folder):
    from tickwise.streaming import jobs as st
    table, ck = _stream_dirs(spark, "news_articles")
    st.run_available(st.news_ingest(spark, table_path(folder, "news_pages"), table, ck))
    return incremental.appended_rows(spark, table, schemas.NEWS_ARTICLES, incremental.NEWS_LINEAGE)


def streaming_article_scoring(spark, folder):
    from tickwise.streaming import jobs as st
    table, ck = _stream_dirs(spark, "news_articles_sentiment")
    st.run_available(st.article_scoring(spark, table_path(folder, "news_articles"), _t(spark, folder, "sentiment_lexicon"), table, ck))
    return incremental.appended_rows(spark, table, schemas.NEWS_ARTICLES_SENTIMENT, [incremental.SCORE_LINEAGE])


def streaming_bars_from_ticks(spark, folder):
    from tickwise.streaming import jobs as st
    table, ck = _stream_dirs(spark, "tick_bars")
    st.run_available(st.tick_bars(spark, table_path(folder, "price_ticks"), table, ck))
    st.close_tick_bars(spark, _t(spark, folder, "price_ticks"), table)
    return st.read_appended(spark, table, st.BAR_TABLE)


def streaming_news_move_alerts(spark, folder):
    """All alerts over the landed prints; the feed ends a day after the last one."""
    from tickwise.streaming import jobs as st
    table, ck = _stream_dirs(spark, "alerts")
    ticks, news_table = table_path(folder, "price_ticks"), table_path(folder, "news_articles_sentiment")
    st.run_available(st.news_move_alerts(spark, ticks, news_table, table, ck))
    last = _t(spark, folder, "price_ticks").agg(F.max("ts")).first()[0]
    if last is not None:
        st.end_tick_feed(spark, ck, last + timedelta(days=1))
        st.run_available(st.news_move_alerts(spark, ticks, news_table, table, ck))
    return st.read_alerts(spark, table)


def streaming_symbol_sentiment(spark, folder):
    from tickwise.streaming import jobs as st
    table, ck = _stream_dirs(spark, "symbol_sentiment")
    st.run_available(st.symbol_sentiment(spark, table_path(folder, "news_articles_sentiment"), table, ck))
    return spark.read.parquet(table)


def streaming_extended_features(spark, folder):
    from tickwise.streaming import jobs as st
    table, ck = _stream_dirs(spark, "features")
    st.run_available(st.extended_features(spark, table_path(folder, "stock_prices"),
                                          table_path(folder, "news_articles_sentiment"), table, ck))
    return spark.read.parquet(table)


def streaming_merge_price_bars(spark, folder):
    from tickwise.streaming import jobs as st
    table, ck = _stream_dirs(spark, "current_bars")
    st.run_available(st.merge_price_bars(spark, table_path(folder, "price_responses"), table, ck))
    return read_merged(spark, table, schemas.CURRENT_BARS)


def live_signal_table(spark, folder):
    from tickwise.streaming.live_signals import live_signals
    from tickwise.streaming.jobs import run_available
    table, ck = _stream_dirs(spark, "live_signals")
    run_available(live_signals(spark, table_path(folder, "price_responses"), table_path(folder, "news_pages"),
                               _t(spark, folder, "watchlist"), _t(spark, folder, "sentiment_lexicon"), table, ck))
    return read_merged(spark, table, schemas.LIVE_SIGNALS)


# ---- learned models ----------------------------------------------------------------------

def sentiment_model_from_scores(spark, folder):
    """Train the text regressor on stored scores (model saved under the shared folder), log
    its held-out error next to the constant baseline's, and score every stored article."""
    from tickwise.operators import models
    lex = _t(spark, folder, "sentiment_lexicon")
    model, report = models.train_sentiment_model(_t(spark, folder, "news_articles_sentiment"), lex,
                                                 model_path=scratch_path(spark, "sentiment_model"))
    print(f"held-out MAE {report.model_mae} vs baseline {report.baseline_mae} on {report.rows} rows")
    return models.predict_sentiment(model, _t(spark, folder, "news_articles"), lex)


def next_day_direction_model(spark, folder):
    from tickwise.operators import models
    return models.next_day_direction(daily_features(spark, folder))


def symbol_clusters(spark, folder):
    from tickwise.operators import models
    clean = _clean(spark, folder).select("SYMBOL", (F.col("CLOSE") / F.col("OPEN") - 1).alias("RET"))
    prof = models.symbol_profiles(clean, _daily_returns(spark, folder), sentiment_features(spark, folder))
    return models.symbol_clusters(prof)


def news_reaction_by_tone(spark, folder):
    """Per symbol and news tone: how far prices moved in the 30 minutes after the news."""
    return analytics.news_reaction_by_tone(news_price_reaction(spark, folder))


def daily_signal_history(spark, folder):
    """The extended features as of each trading day, from the stored bars and scores."""
    return analytics.daily_signal_history(_t(spark, folder, "stock_prices"), _t(spark, folder, "news_articles_sentiment"))


# ---- signals against returns ---------------------------------------------------------------

def abnormal_returns(spark, folder):
    return signals.abnormal_returns(_daily_returns(spark, folder))


def news_signal_backtest(spark, folder):
    return signals.news_signal_backtest(_t(spark, folder, "news_articles_sentiment"), _daily_returns(spark, folder))


def signal_quality_report(spark, folder):
    at_open = signals.signals_at_open(_t(spark, folder, "news_articles_sentiment"), _daily_returns(spark, folder), realized_volatility_daily(spark, folder))
    return signals.signal_quality_report(at_open)


def market_word_lexicon(spark, folder):
    return signals.market_word_lexicon(signals.news_moves(_t(spark, folder, "news_articles_sentiment"), _daily_returns(spark, folder)))


def short_term_training_set(spark, folder):
    table = scratch_path(spark, "training_set")
    jobs.write_training_set(_clean(spark, folder), _t(spark, folder, "news_articles_sentiment"), table)
    return spark.read.schema(schemas.SHORT_TERM_ROWS).parquet(table)


def order_flow_imbalance(spark, folder):
    return bars.order_flow_imbalance(_t(spark, folder, "price_ticks"))


# ---- search --------------------------------------------------------------------------------

def ranked_news_search(spark, folder):
    """The best stored articles for every search that was sent to the news service."""
    from tickwise.operators import search
    index = scratch_path(spark, "news_index")
    search.index_articles(_t(spark, folder, "news_articles"), index, "first")
    texts = [r["query"] for r in _t(spark, folder, "news_pages").select("query").distinct().collect()]  # hand-written, so few
    return search.search_articles(spark, index, texts)


# ---- checks and tables by name ---------------------------------------------------------------

def price_load_reconciliation(spark, folder):
    return jobs.reconcile_price_loads(_t(spark, folder, "price_responses"), _t(spark, folder, "watchlist"),
                                      _t(spark, folder, "stock_prices"), scratch_path(spark, "lost_bars"))


def catalog_feature_table(spark, folder):
    """The feature table of a new catalog database."""
    result = jobs.refresh_feature_table(_t(spark, folder, "stock_prices"), _t(spark, folder, "news_articles_sentiment"),
                                        f"market_{uuid.uuid4().hex}")
    return spark.table(result.path)
