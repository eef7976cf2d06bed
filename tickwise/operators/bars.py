"""Stored 5-minute bars and trade prints: cleaning, validation, daily roll-ups and tick bars.

"Clean bars" are one trustworthy bar per (SYMBOL, TS): rows with a NULL, NaN or non-positive
price are dropped, and among the rest the most complete bar wins (greatest VOLUME, then
greatest HIGH, smallest LOW, greatest CLOSE, greatest OPEN). Clean bars are unique per key
and bounded per symbol by the trading calendar, so per-symbol windows over them stay small
whatever the raw volume of repeated loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRICE_COLUMNS = ["OPEN", "HIGH", "LOW", "CLOSE"]
BAR_COLUMNS = ["SYMBOL", "TS", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]


def _valid_price(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (x > 0)


def clean_price_bars(prices: DataFrame) -> DataFrame:
    """One bar per (SYMBOL, TS) from rows with positive, non-NaN prices.

    The winner is the maximum of (VOLUME, HIGH, -LOW, CLOSE, OPEN): one aggregation that
    collapses the many exact repeats map-side before the shuffle.
    """
    ok = _valid_price("OPEN") & _valid_price("HIGH") & _valid_price("LOW") & _valid_price("CLOSE")
    best = F.max(F.struct("VOLUME", "HIGH", (-F.col("LOW")).alias("NEG_LOW"), "CLOSE", "OPEN"))
    return (prices.where(ok).groupBy("SYMBOL", "TS").agg(best.alias("_b"))
            .select("SYMBOL", "TS", F.col("_b.OPEN").alias("OPEN"), F.col("_b.HIGH").alias("HIGH"),
                    (-F.col("_b.NEG_LOW")).alias("LOW"), F.col("_b.CLOSE").alias("CLOSE"),
                    F.col("_b.VOLUME").alias("VOLUME")))


def conflicting_price_bars(prices: DataFrame) -> DataFrame:
    """(SYMBOL, TS) keys stored with at least two distinct value tuples (NaN equals NaN)."""
    tuples = prices.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    close = F.when(~F.isnan("CLOSE"), F.col("CLOSE"))
    return (tuples.groupBy("SYMBOL", "TS").agg(
                F.count(F.lit(1)).alias("VERSIONS"), F.sum("_n").cast("bigint").alias("ROWS"),
                F.min(close).alias("CLOSE_MIN"), F.max(close).alias("CLOSE_MAX"))
            .where(F.col("VERSIONS") >= 2))


def validate_price_bars(prices: DataFrame) -> DataFrame:
    """(SYMBOL, TS, RULE, ROWS) for stored rows breaking a price-bar law.

    Rules: 'nan', 'non_positive', 'high_low' (HIGH below, or LOW above, another price of the
    bar; NaN rows are not tested) and 'negative_volume'.
    """
    prices_ = [F.col(c) for c in PRICE_COLUMNS]
    any_nan = F.lit(False)
    non_pos = F.lit(False)
    for c in prices_:
        any_nan = any_nan | F.isnan(c)
        non_pos = non_pos | (c <= 0)
    high_low = ~any_nan & ((F.col("HIGH") < F.greatest(*prices_)) | (F.col("LOW") > F.least(*prices_)))
    rules = F.array(
        F.when(any_nan, F.lit("nan")),
        F.when(non_pos, F.lit("non_positive")),
        F.when(high_low, F.lit("high_low")),
        F.when(F.col("VOLUME") < 0, F.lit("negative_volume")))
    broken = prices.select("SYMBOL", "TS", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("RULE"))
    return broken.groupBy("SYMBOL", "TS", "RULE").agg(F.count(F.lit(1)).alias("ROWS"))


def daily_ohlcv(clean: DataFrame) -> DataFrame:
    """Daily OHLCV per symbol from clean bars; DAY is the exchange-clock date of TS."""
    return (clean.withColumn("DAY", F.to_date("TS")).groupBy("SYMBOL", "DAY").agg(
        F.min_by("OPEN", "TS").alias("OPEN"), F.max("HIGH").alias("HIGH"), F.min("LOW").alias("LOW"),
        F.max_by("CLOSE", "TS").alias("CLOSE"), F.sum("VOLUME").cast("bigint").alias("VOLUME"),
        F.count(F.lit(1)).alias("BARS")))


def daily_returns(daily: DataFrame) -> DataFrame:
    """Day-over-day, overnight-gap and intraday returns from daily bars."""
    w = Window.partitionBy("SYMBOL").orderBy("DAY")
    prev_close = F.lag("CLOSE").over(w)
    return daily.select(
        "SYMBOL", "DAY", F.lag("DAY").over(w).alias("PREV_DAY"),
        (F.col("CLOSE") / prev_close - 1).alias("RETURN"),
        (F.col("OPEN") / prev_close - 1).alias("GAP_RETURN"),
        (F.col("CLOSE") / F.col("OPEN") - 1).alias("INTRADAY_RETURN"))


def distinct_prints(ticks: DataFrame) -> DataFrame:
    """One row per trade_id; replayed prints are exact copies."""
    return ticks.distinct()


def window_start(ts: str | Column, minutes: int = 5) -> Column:
    """Start of the ``minutes``-long window holding ``ts``, counted from midnight."""
    return F.window(ts, f"{minutes} minutes")["start"]


def bars_from_ticks(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """OHLCV bars per (symbol, window start) from prints; arrival order does not matter.

    OPEN is the earliest print by (ts, trade_id), CLOSE the latest; bad prints are kept.
    """
    prints = distinct_prints(ticks).where(F.col("price").isNotNull())
    order = F.struct("ts", "trade_id")
    # the window start gets its own name first: column names ignore case, so a "TS"
    # column would replace the print time "ts"
    return (prints.withColumn("_w", window_start("ts", minutes)).groupBy("symbol", "_w").agg(
        F.min_by("price", order).alias("OPEN"), F.max("price").alias("HIGH"),
        F.min("price").alias("LOW"), F.max_by("price", order).alias("CLOSE"),
        F.sum(F.coalesce("size", F.lit(0))).cast("bigint").alias("VOLUME"),
        F.count(F.lit(1)).alias("TRADES")).withColumnRenamed("_w", "TS"))


def vwap_daily(ticks: DataFrame) -> DataFrame:
    """Volume-weighted price, trades and volume per symbol and day from valid prints."""
    prints = distinct_prints(ticks).where((F.col("price") > 0) & (F.col("size") > 0))
    return (prints.withColumn("DAY", F.to_date("ts")).groupBy("symbol", "DAY").agg(
        F.count(F.lit(1)).alias("TRADES"), F.sum("size").cast("bigint").alias("VOLUME"),
        F.sum(F.col("price") * F.col("size")).alias("_pv"))
        .select("symbol", "DAY", "TRADES", "VOLUME", (F.col("_pv") / F.col("VOLUME")).alias("VWAP")))


def tick_outliers(ticks: DataFrame, low: float = 0.5, high: float = 2.0, minutes: int = 5,
                  mark: bool = False) -> DataFrame:
    """Prints whose price over the median positive price of their (symbol, window) is out of
    [low, high]. The median is exact (mean of the two middle values for an even count).

    With ``mark``, all prints that have a price come back, with their window's start in ``_w``
    and whether they are outliers in ``OUTLIER``. They lie together by (symbol, window) and are
    sorted by time, so a caller that follows them in time moves and sorts nothing again.
    """
    price = F.col("price")
    window = (Window.partitionBy("symbol", "_w").orderBy("ts", "trade_id")
              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prints = (distinct_prints(ticks).where(price.isNotNull()).withColumn("_w", window_start("ts", minutes))
              .withColumn("MEDIAN", F.percentile(F.when(price > 0, price), 0.5).over(window))
              .withColumn("RATIO", price / F.col("MEDIAN")))
    outlier = F.col("symbol").isNotNull() & ((F.col("RATIO") < low) | (F.col("RATIO") > high))
    if mark:
        return prints.withColumn("OUTLIER", F.coalesce(outlier, F.lit(False)))
    return prints.where(outlier).select("trade_id", "symbol", "ts", "price", "MEDIAN", "RATIO")


def late_tick_summary(ticks: DataFrame, lateness_seconds: float = 60.0) -> DataFrame:
    """Per symbol and day: prints, late prints (delay over ``lateness_seconds``), worst delay."""
    delay = F.expr("timestampdiff(MICROSECOND, ts, received_at)") / 1e6
    prints = distinct_prints(ticks).select("symbol", F.to_date("ts").alias("DAY"), delay.alias("_d"))
    return (prints.groupBy("symbol", "DAY").agg(
        F.count(F.lit(1)).alias("TICKS"),
        F.count(F.when(F.col("_d") > lateness_seconds, 1)).alias("LATE_TICKS"),
        F.max("_d").alias("MAX_DELAY_SECONDS"))
        .withColumn("P_LATE", F.col("LATE_TICKS") / F.col("TICKS")))


def order_flow_imbalance(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Bought and sold volume per (symbol, window) from prints without a side.

    A print at a higher price than the last different one of its day was bought, at a lower one
    sold; before the first change it has no side. Bad prints and those without a size are left
    out first. IMBALANCE runs from -1 (all sold) to 1 (all bought).

    Sides are found within each window first. Only prints before a window's first price change
    depend on earlier windows, so the day is followed with one row per window.
    """
    price, order = F.col("price"), F.struct("ts", "trade_id")
    sign = lambda move: F.when(move != 0, F.signum(move))
    volume = lambda side: F.sum(F.when(side, F.col("size")).otherwise(0)).cast("bigint")
    # a print without an id can't be listed as an outlier
    sane = (tick_outliers(ticks, minutes=minutes, mark=True).where(~F.col("OUTLIER") | F.col("trade_id").isNull())
            .where(~F.isnan("price") & (price > 0) & (F.col("size") > 0)))
    window = Window.partitionBy("symbol", "_w").orderBy("ts", "trade_id")
    windows = (sane.withColumn("_move", sign(price - F.lag(price).over(window)))
               .withColumn("_side", F.last("_move", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("symbol", "_w").agg(
                   F.min_by("price", order).alias("_first"), F.max_by("price", order).alias("_last"),
                   F.max_by("_side", order).alias("_end"), volume(F.col("_side") > 0).alias("_bought"),
                   volume(F.col("_side") < 0).alias("_sold"), volume(F.col("_side").isNull()).alias("_start"))
               .withColumn("_day", F.to_date("_w")))

    day = Window.partitionBy("symbol", "_day").orderBy("_w")
    before = F.last(F.coalesce("_end", "_move"), ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1))
    sided = (windows.withColumn("_move", sign(F.col("_first") - F.lag("_last").over(day)))
             .withColumn("_side", F.coalesce("_move", before)))
    start = lambda side: F.when(side, F.col("_start")).otherwise(0)
    bought, sold = F.col("BUY_VOLUME"), F.col("SELL_VOLUME")
    return (sided.select("symbol", F.col("_w").alias("TS"),
                         (F.col("_bought") + start(F.col("_side") > 0)).alias("BUY_VOLUME"),
                         (F.col("_sold") + start(F.col("_side") < 0)).alias("SELL_VOLUME"),
                         start(F.col("_side").isNull()).alias("UNSIGNED_VOLUME"))
            .withColumn("IMBALANCE", F.try_divide((bought - sold).cast("double"), bought + sold)))
