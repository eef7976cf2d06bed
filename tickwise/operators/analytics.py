"""Cross-table analytics: daily sentiment, coverage, event studies, rankings and correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import NON_WORD_CHAR, WORD_CHAR, bar_return, content_key, truncate_instant_to_hour, wall_clock
from tickwise.operators.features import EXTENDED_COLUMNS, price_features

EXCHANGE_ZONE = "America/New_York"


def exchange_time(instant: str | Column) -> Column:
    """An instant as naive exchange wall-clock time (independent of the session zone)."""
    return wall_clock(instant, EXCHANGE_ZONE)


def symbol_daily_sentiment(scored: DataFrame) -> DataFrame:
    """Per exact SYMBOL and exchange-calendar day of publication: rows, scored rows, mean."""
    rows = scored.where(F.col("SYMBOL").isNotNull() & F.col("PUBLISHED_AT").isNotNull())
    return (rows.withColumn("DAY", F.to_date(exchange_time("PUBLISHED_AT"))).groupBy("SYMBOL", "DAY").agg(
        F.count(F.lit(1)).alias("ARTICLES"), F.count("SENTIMENT_SCORE").alias("SCORED"),
        F.avg("SENTIMENT_SCORE").alias("AVG_SENTIMENT")))


def daily_features(daily_ret: DataFrame, daily_sent: DataFrame) -> DataFrame:
    """Daily returns per (SYMBOL, DAY) with that day's news sentiment (left join)."""
    s = daily_sent.select("SYMBOL", "DAY", "AVG_SENTIMENT", "ARTICLES")
    return (daily_ret.select("SYMBOL", "DAY", "RETURN", "INTRADAY_RETURN").join(s, ["SYMBOL", "DAY"], "left")
            .select("SYMBOL", "DAY", "RETURN", "INTRADAY_RETURN", "AVG_SENTIMENT",
                    F.coalesce("ARTICLES", F.lit(0)).cast("bigint").alias("ARTICLES")))


def sentiment_next_day_correlation(daily_sent: DataFrame, daily_ret: DataFrame) -> DataFrame:
    """Per symbol: Pearson correlation of a day's mean sentiment with the next return day's
    RETURN. Both day series are bounded by the calendar per symbol, so one ordered window
    over their union finds each sentiment day's next return day (a forward as-of join)."""
    sent = daily_sent.where(F.col("AVG_SENTIMENT").isNotNull()).select(
        "SYMBOL", "DAY", F.lit(1).alias("_kind"), F.col("AVG_SENTIMENT").alias("_s"), F.lit(None).cast("double").alias("_r"))
    ret = daily_ret.where(F.col("RETURN").isNotNull()).select(
        "SYMBOL", "DAY", F.lit(0).alias("_kind"), F.lit(None).cast("double").alias("_s"), F.col("RETURN").alias("_r"))
    w = (Window.partitionBy("SYMBOL").orderBy("DAY", "_kind")
         .rowsBetween(1, Window.unboundedFollowing))
    paired = (sent.unionByName(ret).withColumn("_next", F.first("_r", ignorenulls=True).over(w))
              .where((F.col("_kind") == 1) & F.col("_next").isNotNull()))
    return pearson_by(paired, "SYMBOL", "_s", "_next", min_pairs=3).select(
        "SYMBOL", F.col("_n").alias("PAIRS"), F.col("_corr").alias("CORRELATION"))


def pearson_by(df: DataFrame, key: str, x: str, y: str, min_pairs: int = 2) -> DataFrame:
    """Per ``key``: pair count ``_n`` and the Pearson correlation ``_corr`` of x and y.

    Two passes (means, then centred sums) keep the result accurate; the correlation is NULL
    below ``min_pairs`` pairs or when either series is constant.
    """
    means = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
                                (F.min(x) < F.max(x)).alias("_vx"), (F.min(y) < F.max(y)).alias("_vy"))
    dx = F.col(x) - F.col("_mx")
    dy = F.col(y) - F.col("_my")
    sums = df.join(means, key).groupBy(key, "_n", "_vx", "_vy").agg(
        F.sum(dx * dy).alias("_sxy"), F.sum(dx * dx).alias("_sxx"), F.sum(dy * dy).alias("_syy"))
    ok = (F.col("_n") >= min_pairs) & F.col("_vx") & F.col("_vy")
    corr = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    return sums.select(key, "_n", F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("_corr"))


def symbol_coverage(active: DataFrame, prices: DataFrame, scored: DataFrame) -> DataFrame:
    """Which symbols have watchlist entries, stored bars and scored news."""
    wl = active.select("SYMBOL", F.lit(True).alias("ON_WATCHLIST"), "ACTIVE")
    bars = prices.where(F.col("SYMBOL").isNotNull()).groupBy("SYMBOL").agg(F.count(F.lit(1)).alias("BARS"))
    news = scored.where(F.col("SYMBOL").isNotNull()).groupBy("SYMBOL").agg(F.count(F.lit(1)).alias("ARTICLES"))
    return (wl.join(bars, "SYMBOL", "full").join(news, "SYMBOL", "full")
            .select("SYMBOL", F.coalesce("ON_WATCHLIST", F.lit(False)).alias("ON_WATCHLIST"), "ACTIVE",
                    F.coalesce("BARS", F.lit(0)).cast("bigint").alias("BARS"),
                    F.coalesce("ARTICLES", F.lit(0)).cast("bigint").alias("ARTICLES")))


def top_movers_daily(daily_ret: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k biggest gainers and losers by RETURN, ties at the cut kept."""
    r = daily_ret.where(F.col("RETURN").isNotNull()).select("DAY", "SYMBOL", "RETURN")
    g = r.withColumn("RANK", F.rank().over(Window.partitionBy("DAY").orderBy(F.col("RETURN").desc())))
    lo = r.withColumn("RANK", F.rank().over(Window.partitionBy("DAY").orderBy(F.col("RETURN").asc())))
    return (g.where(F.col("RANK") <= k).withColumn("SIDE", F.lit("gainer"))
            .unionByName(lo.where(F.col("RANK") <= k).withColumn("SIDE", F.lit("loser")))
            .select("DAY", "SIDE", "SYMBOL", "RETURN", F.col("RANK").cast("int")))


def top_sentiment_articles(scored: DataFrame, k: int = 3) -> DataFrame:
    """Per symbol, the k most positive ('top') and most negative ('bottom') distinct scored
    rows, ties at the cut kept. Ranks are computed per symbol on the distinct rows."""
    rows = (scored.where(F.col("SYMBOL").isNotNull() & F.col("SENTIMENT_SCORE").isNotNull())
            .select("SYMBOL", "TITLE", "CONTENT", "PUBLISHED_AT", "SENTIMENT_SCORE").distinct())
    top = rows.withColumn("_r", F.rank().over(Window.partitionBy("SYMBOL").orderBy(F.col("SENTIMENT_SCORE").desc())))
    bot = rows.withColumn("_r", F.rank().over(Window.partitionBy("SYMBOL").orderBy(F.col("SENTIMENT_SCORE").asc())))
    cols = ["SYMBOL", "SIDE", "TITLE", "CONTENT", "PUBLISHED_AT", "SENTIMENT_SCORE"]
    return (top.where(F.col("_r") <= k).withColumn("SIDE", F.lit("top")).select(*cols)
            .unionByName(bot.where(F.col("_r") <= k).withColumn("SIDE", F.lit("bottom")).select(*cols)))


def last_bars(asked: DataFrame, clean: DataFrame) -> DataFrame:
    """``asked`` (SYMBOL, an exchange time AT, other columns) with BAR, the symbol's last bar
    (TS, CLOSE) that ends at or before AT; NULL if there is none.

    Questions and bars of one symbol and day meet in one ordered window, so a busy symbol is
    split by days. Where a day has no earlier bar, the last one of the days before counts,
    found among one row per symbol and day.
    """
    ends = F.col("TS") + F.expr("INTERVAL 5 MINUTES")
    bars = clean.select("SYMBOL", ends.alias("AT"), F.struct("TS", "CLOSE").alias("BAR"))
    rows = asked.withColumn("_asks", F.lit(True)).unionByName(bars, allowMissingColumns=True).withColumn("_day", F.to_date("AT"))
    so_far = (Window.partitionBy("SYMBOL", "_day").orderBy("AT", F.col("_asks").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, 0))
    days_before = Window.partitionBy("SYMBOL").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("SYMBOL", "_day").agg(F.max_by("BAR", F.when(F.col("BAR").isNotNull(), F.col("AT"))).alias("_closing"))
               .select("SYMBOL", "_day", F.last("_closing", ignorenulls=True).over(days_before).alias("_earlier")))
    return (rows.withColumn("BAR", F.last("BAR", ignorenulls=True).over(so_far)).where("_asks")
            .join(earlier, ["SYMBOL", "_day"]).select(*asked.columns, F.coalesce("BAR", "_earlier").alias("BAR")))


def news_price_reaction(scored: DataFrame, clean: DataFrame, horizon_minutes: int = 30) -> DataFrame:
    """Event study: for each distinct news row with a symbol and time, the last bar ending at
    or before publication (BASE) and at or before publication + horizon (AFTER).

    Bars are looked up once for every distinct symbol and time. Texts take no part in that;
    they meet the result in a single join.
    """
    news = scored.where(F.col("SYMBOL").isNotNull() & F.col("PUBLISHED_AT").isNotNull())
    published = exchange_time("PUBLISHED_AT")
    later = published + F.expr(f"INTERVAL {int(horizon_minutes)} MINUTES")
    asked = news.select("SYMBOL", "PUBLISHED_AT").distinct().select(
        "SYMBOL", "PUBLISHED_AT", F.explode(F.create_map(F.lit("base"), published, F.lit("after"), later)).alias("_role", "AT"))
    found = last_bars(asked, clean).groupBy("SYMBOL", "PUBLISHED_AT").agg(
        *[F.max(F.when(F.col("_role") == role, F.col("BAR"))).alias(f"_{role}") for role in ("base", "after")])
    after = F.when(F.col("_base").isNotNull(), F.col("_after"))
    return (news.select("TITLE", "CONTENT", "PUBLISHED_AT", "SYMBOL", "SENTIMENT_SCORE").distinct()
            .join(found, ["SYMBOL", "PUBLISHED_AT"]).select(
        "TITLE", "CONTENT", "PUBLISHED_AT", "SYMBOL", "SENTIMENT_SCORE",
        F.col("_base.TS").alias("BASE_TS"), F.col("_base.CLOSE").alias("BASE_CLOSE"),
        after["TS"].alias("AFTER_TS"), after["CLOSE"].alias("AFTER_CLOSE"),
        (after["CLOSE"] / F.col("_base.CLOSE") - 1).alias("REACTION")))


def article_symbol_tags(articles: DataFrame, active: DataFrame) -> DataFrame:
    """(RAW, SYMBOL) pairs where an active watchlist symbol occurs, exact case and bounded by
    non-letter, non-digit characters, in TITLE, DESCRIPTION or CONTENT.

    Texts and symbols are split at every character that is neither letter nor digit. An
    article is a candidate for a symbol if it holds the symbol's first piece; bounded
    occurrences of the whole symbol, such as BRK.B, are then counted in its texts. Pieces
    carry only a digest of RAW, which the texts rejoin once.
    """
    symbols = active.where("ACTIVE").select("SYMBOL").distinct().withColumn("_piece", F.regexp_extract("SYMBOL", WORD_CHAR + "+", 0))
    texts = ("TITLE", "DESCRIPTION", "CONTENT")
    distinct = articles.select("RAW", "URL", *texts).distinct().withColumn("_id", content_key("RAW"))
    # symbols without any letter or digit have an empty first piece, which every article gets
    pieces = F.array_distinct(F.concat(F.array(F.lit("")), *[
        F.coalesce(F.split(c, NON_WORD_CHAR + "+"), F.array().cast("array<string>")) for c in texts]))
    candidates = distinct.select("_id", F.explode(pieces).alias("_piece")).join(symbols, "_piece").select("_id", "SYMBOL")
    literal = F.concat(F.lit(r"\Q"), F.replace("SYMBOL", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    whole = F.concat(F.lit(f"(?<!{WORD_CHAR})"), literal, F.lit(f"(?!{WORD_CHAR})"))
    mentions = sum((F.coalesce(F.regexp_count(c, whole), F.lit(0)) for c in texts), F.lit(0)).cast("bigint")
    return (candidates.join(distinct, "_id").select("RAW", "SYMBOL", "URL", "TITLE", mentions.alias("MENTIONS"))
            .where("MENTIONS > 0"))


def tagged_extended_features(prices: DataFrame, tags: DataFrame, scored_distinct: DataFrame) -> DataFrame:
    """Extended features with sentiment from the distinct articles tagged with each symbol.

    ``scored_distinct`` holds one row per RAW with SENTIMENT_SCORE.
    """
    sent = (tags.select("RAW", "SYMBOL").join(scored_distinct.select("RAW", "SENTIMENT_SCORE"), "RAW")
            .groupBy("SYMBOL").agg(F.avg("SENTIMENT_SCORE").alias("AVG_SENTIMENT")))
    return price_features(prices).join(sent, "SYMBOL", "left").select(*EXTENDED_COLUMNS)


def news_volume_hourly(articles: DataFrame) -> DataFrame:
    """Per outlet and UTC hour: rows, distinct articles (RAW) and distinct non-NULL URLs."""
    a = articles.where(F.col("PUBLISHED_AT").isNotNull()).withColumn("HOUR", truncate_instant_to_hour("PUBLISHED_AT"))
    return a.groupBy("SOURCE", "HOUR").agg(
        F.count(F.lit(1)).alias("ROWS"), F.countDistinct(F.sha2("RAW", 256)).alias("ARTICLES"),
        F.countDistinct("URL").alias("URLS"))


def sentiment_by_source(scored_articles: DataFrame) -> DataFrame:
    """Per outlet: rows, distinct articles and the mean, min and max lexicon score."""
    return scored_articles.groupBy("SOURCE").agg(
        F.count(F.lit(1)).alias("ARTICLES"), F.countDistinct("RAW").alias("DISTINCT_ARTICLES"),
        F.avg("SENTIMENT_SCORE").alias("AVG_SENTIMENT"), F.min("SENTIMENT_SCORE").alias("MIN_SENTIMENT"),
        F.max("SENTIMENT_SCORE").alias("MAX_SENTIMENT"))


def news_reaction_by_tone(reactions: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Per symbol and news tone, how prices moved after the news: events with a reaction, the
    mean reaction and the share of events whose reaction has the sign of the tone.

    Tone is 'positive' above ``threshold``, 'negative' below its negative and 'neutral'
    otherwise (the usual cut-offs for compound scores); rows without a score or a reaction
    are left out.
    """
    s = F.col("SENTIMENT_SCORE")
    tone = F.when(s > threshold, "positive").when(s < -threshold, "negative").otherwise("neutral")
    r = reactions.where(s.isNotNull() & F.col("REACTION").isNotNull()).withColumn("TONE", tone)
    agree = F.when(F.col("TONE") == "neutral", F.lit(None).cast("double")).otherwise(
        (F.signum("REACTION") == F.signum(s)).cast("double"))
    return r.groupBy("SYMBOL", "TONE").agg(
        F.count(F.lit(1)).alias("EVENTS"), F.avg("REACTION").alias("MEAN_REACTION"),
        F.avg(agree).alias("SAME_SIGN_SHARE"))


def daily_signal_history(prices: DataFrame, scored: DataFrame) -> DataFrame:
    """The extended per-symbol features as of each trading day, for back-testing.

    For every (SYMBOL, DAY) with stored bars, the measures cover the symbol's bars up to and
    including DAY and its news published up to DAY (exchange calendar date). Each side is
    first reduced to one row per symbol and day (partial sums, counts, extremes and the day's
    last close), then running windows over days per symbol accumulate them, so the windows
    see at most one row per calendar day.
    """
    r = bar_return("OPEN", "CLOSE")
    days = prices.withColumn("DAY", F.to_date("TS")).groupBy("SYMBOL", "DAY").agg(
        F.sum(r).alias("_s"), F.count(r).alias("_n"), F.max(r).alias("_mx"), F.min(r).alias("_mn"),
        F.max_by("CLOSE", "TS").alias("_last"), F.count(F.lit(1)).alias("_bars"))
    news = (scored.where(F.col("SYMBOL").isNotNull())
            .withColumn("DAY", F.to_date(exchange_time("PUBLISHED_AT")))
            .where(F.col("DAY").isNotNull())
            .groupBy("SYMBOL", "DAY").agg(F.sum("SENTIMENT_SCORE").alias("_ss"), F.count("SENTIMENT_SCORE").alias("_sn"),
                                          F.count(F.lit(1)).alias("_rows")))
    both = days.join(news, ["SYMBOL", "DAY"], "full")
    w = Window.partitionBy("SYMBOL").orderBy("DAY").rowsBetween(Window.unboundedPreceding, 0)
    run = both.select(
        "SYMBOL", "DAY", F.col("_bars").isNotNull().alias("_priced"),
        (F.sum("_s").over(w) / F.sum("_n").over(w)).alias("_avg"),
        F.max("_mx").over(w).alias("MAX_DAILY_RETURN"), F.min("_mn").over(w).alias("MIN_DAILY_RETURN"),
        F.col("_last"), F.sum("_ss").over(w).alias("_ss"), F.sum("_sn").over(w).alias("_sn"),
        F.sum("_rows").over(w).alias("_rows"))
    sentiment = F.when(F.col("_rows") > 0, F.coalesce(F.col("_ss") / F.col("_sn"), F.lit(0.0)))
    return (run.where("_priced").select(
        "SYMBOL", "DAY", F.coalesce("_avg", F.lit(0.0)).alias("AVG_DAILY_RETURN"), "MAX_DAILY_RETURN",
        "MIN_DAILY_RETURN", F.when(~F.isnan("_last"), F.col("_last")).alias("LAST_CLOSE_PRICE"),
        sentiment.alias("AVG_SENTIMENT")))
