"""Training rows for short-term price models: what was known when a bar ended, and what came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import content_key, nan_to_null
from tickwise.operators.analytics import exchange_time


def micros(c: str):
    """A naive time as microseconds, so that windows can reach over a span of time."""
    return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', {c})")


def news_before_bars(bars: DataFrame, scored: DataFrame) -> DataFrame:
    """Per bar (SYMBOL, TS) with news in the 24 hours up to its end: ARTICLES, the number of
    distinct news rows, and AVG_SENTIMENT, the mean of their scores.

    These 24 hours lie on two dates. On the later one all news up to the bar's end counts, on
    the earlier one all news after the same time of day. So every window holds one symbol's
    bars and news of one date, and a busy symbol is split by dates.
    """
    news = (scored.where("SYMBOL is not null and PUBLISHED_AT is not null")
            .select("SYMBOL", "PUBLISHED_AT", nan_to_null("SENTIMENT_SCORE").alias("_score"), F.isnan("SENTIMENT_SCORE").alias("_nan"),
                    content_key("TITLE").alias("_title"), content_key("CONTENT").alias("_content")).distinct()
            .groupBy("SYMBOL", exchange_time("PUBLISHED_AT").alias("_at"))
            .agg(F.count(F.lit(1)).alias("_n"), F.count("_score").alias("_scored"), F.sum("_score").alias("_sum")))
    end = F.col("TS") + F.expr("INTERVAL 5 MINUTES")
    asks = bars.select("SYMBOL", "TS", F.explode(F.array(
        F.struct(end.alias("at"), F.lit(True).alias("until")),
        F.struct((end - F.expr("INTERVAL 24 HOURS")).alias("at"), F.lit(False).alias("until")))).alias("_ask")).select(
        "SYMBOL", "TS", F.col("_ask.at").alias("_at"), F.col("_ask.until").alias("_until"))
    rows = news.unionByName(asks, allowMissingColumns=True).withColumn("_us", micros("_at"))
    date = Window.partitionBy("SYMBOL", F.to_date("_at")).orderBy("_us")
    until, after = date.rangeBetween(Window.unboundedPreceding, 0), date.rangeBetween(1, Window.unboundedFollowing)
    found = rows.select("SYMBOL", "TS", *[F.when(F.col("_until"), F.sum(c).over(until)).otherwise(F.sum(c).over(after)).alias(c)
                                          for c in ("_n", "_scored", "_sum")]).where("TS is not null and _n > 0")
    return found.groupBy("SYMBOL", "TS").agg(F.sum("_n").alias("ARTICLES"), F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("AVG_SENTIMENT"))


def short_term_rows(clean: DataFrame, scored: DataFrame, horizon_minutes: int = 30) -> DataFrame:
    """One row per clean bar with its past and future return and the news before its end.

    Returns compare CLOSE with that of the latest bar of the same date that ended
    ``horizon_minutes`` earlier or before, and with the latest one within ``horizon_minutes``
    after. SPLIT is 'test' on the latest fifth of the dates and 'train' before, so no model is
    tested on days that it has seen.
    """
    span = horizon_minutes * 60_000_000
    date = Window.partitionBy("SYMBOL", "_day").orderBy("_us")
    before = F.last("CLOSE").over(date.rangeBetween(Window.unboundedPreceding, -span))
    later = F.last("CLOSE").over(date.rangeBetween(1, span))
    bars = clean.select("SYMBOL", "TS", "CLOSE", F.to_date("TS").alias("_day"), micros("TS").alias("_us")).select(
        "SYMBOL", "TS", "CLOSE", "_day", (F.col("CLOSE") / before - 1).alias("PAST_RETURN"), (later / F.col("CLOSE") - 1).alias("FUTURE_RETURN"))
    days = bars.select("_day").distinct()  # as many as the calendar has
    newest = days.select("_day", F.row_number().over(Window.orderBy(F.desc("_day"))).alias("_rank"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_days"))
    split = newest.select("_day", F.when(F.col("_rank") <= F.floor(F.col("_days") / 5), "test").otherwise("train").alias("SPLIT"))
    return (bars.join(split, "_day").join(news_before_bars(clean.select("SYMBOL", "TS"), scored), ["SYMBOL", "TS"], "left")
            .select("SYMBOL", "TS", "CLOSE", "PAST_RETURN", F.coalesce("ARTICLES", F.lit(0)).cast("bigint").alias("ARTICLES"),
                    "AVG_SENTIMENT", "FUTURE_RETURN", "SPLIT"))
