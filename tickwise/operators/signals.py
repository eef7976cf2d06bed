"""Signals judged against returns: market-adjusted returns and back-tests of news.

Everything here works on daily rows, one per symbol and trading day. Windows over a symbol's
days, or over all days, are bounded by the trading calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import nan_to_null, split_tokens, strip_token
from tickwise.operators.analytics import exchange_time
from tickwise.sources.tables import stored


def whole_market_days(daily_ret: DataFrame) -> DataFrame:
    """Daily returns that span exactly one session of the market: PREV_DAY is the latest
    earlier day on which any symbol has a row."""
    days = daily_ret.select("DAY").distinct()
    before = days.select(F.col("DAY").alias("_day"), F.lag("DAY").over(Window.orderBy("DAY")).alias("_before"))
    return daily_ret.join(before, (F.col("DAY") == F.col("_day")) & (F.col("PREV_DAY") == F.col("_before"))).drop("_day", "_before")


def abnormal_returns(daily_ret: DataFrame, min_days: int = 20) -> DataFrame:
    """Split each daily return into a part that follows the market and the symbol's own part.

    The market's return is the mean over all symbols. ALPHA and BETA are each symbol's
    least-squares line on it; they and ABNORMAL_RETURN are NULL below ``min_days`` days or
    where the market's return never changes.
    """
    rows = whole_market_days(daily_ret).select("SYMBOL", "DAY", "RETURN")
    market = rows.groupBy(F.col("DAY").alias("_day")).agg(F.avg("RETURN").alias("MARKET_RETURN"))
    own = Window.partitionBy("SYMBOL")
    x, y = F.col("MARKET_RETURN"), F.col("RETURN")
    centred = rows.join(market, F.col("DAY") == F.col("_day")).select(
        "SYMBOL", "DAY", y, x, F.avg(x).over(own).alias("_mx"), F.avg(y).over(own).alias("_my"),
        ((F.count(x).over(own) >= min_days) & (F.min(x).over(own) < F.max(x).over(own))).alias("_fits"))
    dx = x - F.col("_mx")
    slope = F.try_divide(F.sum(dx * (y - F.col("_my"))).over(own), F.sum(dx * dx).over(own))
    beta = F.when(F.col("_fits"), F.col("_slope"))
    alpha = F.col("_my") - beta * F.col("_mx")
    return centred.withColumn("_slope", slope).select(
        "SYMBOL", "DAY", "RETURN", "MARKET_RETURN", F.round(alpha, 12).alias("ALPHA"), F.round(beta, 12).alias("BETA"),
        F.round(y - alpha - beta * x, 12).alias("ABNORMAL_RETURN"))


def news_before_session(scored: DataFrame, daily_ret: DataFrame) -> DataFrame:
    """(SYMBOL, DAY, SIGNAL): mean score of the news since a symbol's last session.

    News of an exchange date belongs to the symbol's next session after that date, so it is
    known before DAY begins. News is summed per symbol and date first; days and dates then
    meet in one ordered window per symbol.
    """
    score = nan_to_null("SENTIMENT_SCORE")
    news = (scored.where("SYMBOL is not null and PUBLISHED_AT is not null").where(score.isNotNull())
            .groupBy("SYMBOL", F.to_date(exchange_time("PUBLISHED_AT")).alias("_date"))
            .agg(F.sum(score).alias("_sum"), F.count(F.lit(1)).alias("_n")))
    sessions = daily_ret.select("SYMBOL", F.col("DAY").alias("_date"), "DAY", "PREV_DAY")
    # of equal dates the session comes first, so news finds only later ones
    later = Window.partitionBy("SYMBOL").orderBy("_date", F.col("_sum").asc_nulls_first()).rowsBetween(1, Window.unboundedFollowing)
    session = F.when(F.col("DAY").isNotNull(), F.struct("DAY", "PREV_DAY"))
    dealt = (news.unionByName(sessions, allowMissingColumns=True)
             .withColumn("_next", F.first(session, ignorenulls=True).over(later)).where("_sum is not null and _next.PREV_DAY is not null"))
    return dealt.groupBy("SYMBOL", F.col("_next.DAY").alias("DAY")).agg(F.round(F.sum("_sum") / F.sum("_n"), 12).alias("SIGNAL"))


def news_signal_backtest(scored: DataFrame, daily_ret: DataFrame) -> DataFrame:
    """Buy symbols with good news since their last session, sell those with bad news.

    Positions are held from a session's open to its close and weigh the same. Returns per DAY the
    number of LONGS and SHORTS, their mean earning DAY_RETURN (0.0 without any) and EQUITY,
    what one unit invested at the start has become.
    """
    signal = news_before_session(scored, daily_ret)
    side = F.signum("SIGNAL")
    earned = daily_ret.join(signal, ["SYMBOL", "DAY"], "left").select("DAY", side.alias("_side"), (side * F.col("INTRADAY_RETURN")).alias("_earned"))
    days = earned.groupBy("DAY").agg(
        F.count(F.when(F.col("_side") > 0, 1)).alias("LONGS"), F.count(F.when(F.col("_side") < 0, 1)).alias("SHORTS"),
        F.coalesce(F.avg(F.when(F.col("_side") != 0, F.col("_earned"))), F.lit(0.0)).alias("DAY_RETURN"))
    so_far = Window.orderBy("DAY").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("EQUITY", F.product(1 + F.col("DAY_RETURN")).over(so_far))


SIGNALS = ("news", "gap", "momentum", "volatility")


def signals_at_open(scored: DataFrame, daily_ret: DataFrame, daily_vol: DataFrame) -> DataFrame:
    """Per symbol and session, the TARGET (return from open to close) and what was known before
    it: the news since the last session, the overnight gap, and the last session's return and
    realized volatility. Returns over several sessions are left out."""
    last = daily_ret.select("SYMBOL", F.col("DAY").alias("PREV_DAY"), F.col("RETURN").alias("momentum"))
    volatility = daily_vol.select("SYMBOL", F.col("DAY").alias("PREV_DAY"), F.col("RV").alias("volatility"))
    news = news_before_session(scored, daily_ret).withColumnRenamed("SIGNAL", "news")
    rows = (whole_market_days(daily_ret).join(news, ["SYMBOL", "DAY"], "left")
            .join(last, ["SYMBOL", "PREV_DAY"], "left").join(volatility, ["SYMBOL", "PREV_DAY"], "left"))
    return rows.select("SYMBOL", "DAY", F.col("INTRADAY_RETURN").alias("TARGET"), "news", F.col("GAP_RETURN").alias("gap"), "momentum", "volatility")


def signal_quality_report(at_open: DataFrame, min_symbols: int = 3) -> DataFrame:
    """How well each signal ranks the symbols by the day's return.

    A day's score is the Spearman correlation of signal and TARGET over its symbols; equal
    values share their mean rank. Days with fewer than ``min_symbols`` values, or where one
    side never differs, don't count. Returns one row per signal: DAYS, the mean and sample
    deviation of the scores, and the mean's T_STAT.
    """
    rows = (at_open.unpivot(["DAY", "TARGET"], list(SIGNALS), "SIGNAL", "_value")
            .select("SIGNAL", "DAY", F.round("TARGET", 12).alias("_target"), F.round("_value", 12).alias("_value")).where("_value is not null and _target is not null"))
    day = Window.partitionBy("SIGNAL", "DAY")

    def centred_rank(c: str):  # mean rank of equal values, less the mean of all ranks; exact in halves
        return (F.rank().over(day.orderBy(c)) + (F.count(F.lit(1)).over(day.orderBy(c).rangeBetween(0, 0)) - 1) / 2
                - (F.count(F.lit(1)).over(day) + 1) / 2)

    x, y = F.col("_x"), F.col("_y")
    days = rows.select("SIGNAL", "DAY", centred_rank("_value").alias("_x"), centred_rank("_target").alias("_y")).groupBy("SIGNAL", "DAY").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x * y).alias("_xy"), F.sum(x * x).alias("_xx"), F.sum(y * y).alias("_yy"))
    scores = days.where((F.col("_n") >= min_symbols) & (F.col("_xx") > 0) & (F.col("_yy") > 0)).select(
        "SIGNAL", (F.col("_xy") / F.sqrt(F.col("_xx") * F.col("_yy"))).alias("_ic"))
    judged = scores.groupBy("SIGNAL").agg(F.count(F.lit(1)).alias("DAYS"), F.round(F.avg("_ic"), 12).alias("MEAN_IC"),
                                          F.round(F.when(F.count(F.lit(1)) > 1, F.stddev_samp("_ic")), 12).alias("STD_IC"))
    names = at_open.sparkSession.createDataFrame([(s,) for s in SIGNALS], "SIGNAL string")
    return names.join(judged, "SIGNAL", "left").select(
        "SIGNAL", F.coalesce("DAYS", F.lit(0)).cast("bigint").alias("DAYS"), "MEAN_IC", "STD_IC",
        (F.try_divide("MEAN_IC", "STD_IC") * F.sqrt("DAYS")).alias("T_STAT"))


def news_moves(scored: DataFrame, daily_ret: DataFrame) -> DataFrame:
    """Distinct news (TITLE, CONTENT) with MOVE, by how much its symbol beat the mean of all symbols
    in the session after it. News counts for the session that ``news_before_session`` gives it."""
    market = daily_ret.groupBy("DAY").agg(F.avg("INTRADAY_RETURN").alias("_market"))
    # every date from one session to the day before the next leads to that next session
    sessions = (daily_ret.where("PREV_DAY is not null").join(market, "DAY")
                .select("SYMBOL", (F.col("INTRADAY_RETURN") - F.col("_market")).alias("MOVE"),
                        F.explode(F.sequence("PREV_DAY", F.date_sub("DAY", 1))).alias("_date")))
    news = scored.where("SYMBOL is not null and PUBLISHED_AT is not null").select("TITLE", "CONTENT", "PUBLISHED_AT", "SYMBOL").distinct()
    return news.withColumn("_date", F.to_date(exchange_time("PUBLISHED_AT"))).join(sessions, ["SYMBOL", "_date"]).select("TITLE", "CONTENT", "MOVE")


def market_word_lexicon(moves: DataFrame, min_events: int = 20) -> DataFrame:
    """Words of news texts with the difference they make to the MOVE that follows.

    EFFECT is the mean MOVE of news with the word less that of news without it, T_STAT is
    Welch's statistic. Both groups need ``min_events`` items. Only sums per word are shuffled:
    those of the news without a word follow from the totals.
    """
    words = lambda c: F.coalesce(F.transform(split_tokens(c), lambda t: F.lower(strip_token(t))), F.array().cast("array<string>"))
    events = stored(moves.select(F.array_distinct(F.concat(words("TITLE"), words("CONTENT"))).alias("words"), "MOVE"), "news_moves")
    sums = [F.count(F.lit(1)), F.sum("MOVE"), F.sum(F.col("MOVE") * F.col("MOVE"))]
    n, total, squares = events.agg(*sums).first()
    with_word = events.select(F.explode("words").alias("WORD"), "MOVE").groupBy("WORD").agg(*[a.alias(c) for a, c in zip(sums, ("n1", "s1", "q1"))])
    both = with_word.where((F.col("n1") >= min_events) & (n - F.col("n1") >= min_events)).select(
        "*", (n - F.col("n1")).alias("n2"), (F.lit(total) - F.col("s1")).alias("s2"), (F.lit(squares) - F.col("q1")).alias("q2"))

    def variance_of_mean(g: int):  # rounded, so that equal moves have no spread
        count, s, q = (F.col(f"{c}{g}") for c in "nsq")
        return F.greatest(F.round(F.try_divide(q - s * s / count, count - 1), 18), F.lit(0.0)) / count

    effect = F.round(F.col("s1") / F.col("n1") - F.col("s2") / F.col("n2"), 12)
    spread = F.round(F.sqrt(variance_of_mean(1) + variance_of_mean(2)), 12)
    return both.select("WORD", F.col("n1").alias("EVENTS"), effect.alias("EFFECT"), F.try_divide(effect, spread).alias("T_STAT"))
