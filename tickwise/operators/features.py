"""Per-symbol features: bar returns, price and sentiment aggregates and their join.

Both sides are aggregated per SYMBOL before the join (partial aggregation absorbs the hot
symbol), so the join sees one row per symbol on each side; symbols without news keep a NULL
sentiment and symbols without prices are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.columns import bar_return, nan_to_null

BASIC_COLUMNS = ["SYMBOL", "AVG_DAILY_RETURN", "AVG_SENTIMENT"]
EXTENDED_COLUMNS = ["SYMBOL", "AVG_DAILY_RETURN", "MAX_DAILY_RETURN", "MIN_DAILY_RETURN",
                    "LAST_CLOSE_PRICE", "AVG_SENTIMENT"]


def bar_returns(prices: DataFrame) -> DataFrame:
    """Each stored bar plus DAILY_RETURN, the open-to-close change of that one 5-minute bar."""
    return prices.withColumn("DAILY_RETURN", bar_return("OPEN", "CLOSE"))


def price_features(prices: DataFrame) -> DataFrame:
    """Per symbol: mean (0.0 if none), best and worst bar return, and the latest close."""
    r = bar_return("OPEN", "CLOSE")
    return prices.groupBy("SYMBOL").agg(
        F.coalesce(F.avg(r), F.lit(0.0)).alias("AVG_DAILY_RETURN"),
        F.max(r).alias("MAX_DAILY_RETURN"),
        F.min(r).alias("MIN_DAILY_RETURN"),
        nan_to_null(F.max_by("CLOSE", "TS")).alias("LAST_CLOSE_PRICE"))


def basic_price_features(prices: DataFrame) -> DataFrame:
    return prices.groupBy("SYMBOL").agg(
        F.coalesce(F.avg(bar_return("OPEN", "CLOSE")), F.lit(0.0)).alias("AVG_DAILY_RETURN"))


def sentiment_features(scored: DataFrame) -> DataFrame:
    """Per exact SYMBOL (NULL is a group): mean non-NULL score, 0.0 when all are NULL."""
    return scored.groupBy("SYMBOL").agg(
        F.coalesce(F.avg("SENTIMENT_SCORE"), F.lit(0.0)).alias("AVG_SENTIMENT"))


def basic_features(prices: DataFrame, scored: DataFrame) -> DataFrame:
    """SYMBOL, AVG_DAILY_RETURN, AVG_SENTIMENT for every priced symbol."""
    joined = basic_price_features(prices).join(sentiment_features(scored), "SYMBOL", "left")
    return joined.select(*BASIC_COLUMNS)


def extended_features(prices: DataFrame, scored: DataFrame) -> DataFrame:
    """The six-column per-symbol features: returns, last close and mean sentiment."""
    joined = price_features(prices).join(sentiment_features(scored), "SYMBOL", "left")
    return joined.select(*EXTENDED_COLUMNS)
