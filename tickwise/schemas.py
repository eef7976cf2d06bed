"""Explicit schemas of the stored and landed tables. Column names are upper case for the
stored tables, as the downstream feature jobs expect, and lower case for landing envelopes."""

from pyspark.sql import types as T

PRICE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

NEWS_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("query", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STOCK_PRICES = T.StructType([
    T.StructField("SYMBOL", T.StringType()),
    T.StructField("TS", T.TimestampNTZType()),
    T.StructField("OPEN", T.DoubleType()),
    T.StructField("HIGH", T.DoubleType()),
    T.StructField("LOW", T.DoubleType()),
    T.StructField("CLOSE", T.DoubleType()),
    T.StructField("VOLUME", T.LongType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("SOURCE", T.StringType()),
    T.StructField("AUTHOR", T.StringType()),
    T.StructField("TITLE", T.StringType()),
    T.StructField("DESCRIPTION", T.StringType()),
    T.StructField("CONTENT", T.StringType()),
    T.StructField("URL", T.StringType()),
    T.StructField("PUBLISHED_AT", T.TimestampType()),
    T.StructField("RAW", T.StringType()),
])

NEWS_ARTICLES_SENTIMENT = T.StructType([
    T.StructField("TITLE", T.StringType()),
    T.StructField("CONTENT", T.StringType()),
    T.StructField("PUBLISHED_AT", T.TimestampType()),
    T.StructField("SYMBOL", T.StringType()),
    T.StructField("SENTIMENT_SCORE", T.DoubleType()),
])

STOCK_SENTIMENT_FEATURES = T.StructType([T.StructField("SYMBOL", T.StringType())] + [
    T.StructField(name, T.DoubleType()) for name in
    ("AVG_DAILY_RETURN", "MAX_DAILY_RETURN", "MIN_DAILY_RETURN", "LAST_CLOSE_PRICE", "AVG_SENTIMENT")])

SCORED_ARTICLES = T.StructType(NEWS_ARTICLES.fields + [T.StructField("SENTIMENT_SCORE", T.DoubleType())])

PRICE_TICKS = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

# One article element inside a news page body, read field by field; ``RAW`` keeps the text.
ARTICLE_JSON = T.StructType([
    T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
])

TABLES = {
    "price_responses": PRICE_RESPONSES,
    "news_pages": NEWS_PAGES,
    "stock_prices": STOCK_PRICES,
    "news_articles": NEWS_ARTICLES,
    "news_articles_sentiment": NEWS_ARTICLES_SENTIMENT,
    "price_ticks": PRICE_TICKS,
    "watchlist": WATCHLIST,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

# Tables that merges keep: current rows with the versions that decide which one is newest.
CURRENT_BARS = T.StructType([*STOCK_PRICES.fields, T.StructField("FETCHED_AT", T.TimestampType()), T.StructField("RESPONSE_ID", T.LongType())])
CURRENT_ARTICLES = T.StructType([
    *NEWS_ARTICLES.fields, T.StructField("FETCHED_AT", T.TimestampType()), T.StructField("_fetch_id", T.LongType()),
    T.StructField("_page", T.IntegerType()), T.StructField("_position", T.IntegerType())])

# Training rows of short-term price models, stored by SPLIT.
SHORT_TERM_ROWS = T.StructType([
    T.StructField("SYMBOL", T.StringType()), T.StructField("TS", T.TimestampNTZType()), T.StructField("CLOSE", T.DoubleType()),
    T.StructField("PAST_RETURN", T.DoubleType()), T.StructField("ARTICLES", T.LongType()), T.StructField("AVG_SENTIMENT", T.DoubleType()),
    T.StructField("FUTURE_RETURN", T.DoubleType()), T.StructField("SPLIT", T.StringType())])

# Signals per symbol that a stream of prices and news keeps current.
LIVE_SIGNALS = T.StructType([
    T.StructField("SYMBOL", T.StringType()), T.StructField("BARS", T.LongType()), T.StructField("AVG_DAILY_RETURN", T.DoubleType()),
    T.StructField("MAX_DAILY_RETURN", T.DoubleType()), T.StructField("MIN_DAILY_RETURN", T.DoubleType()),
    T.StructField("LAST_CLOSE_PRICE", T.DoubleType()), T.StructField("ARTICLES", T.LongType()), T.StructField("AVG_SENTIMENT", T.DoubleType())])
