"""Technical indicators and bar-quality checks over clean bars.

Ordered per-symbol computations use windows partitioned by SYMBOL and ordered by TS: clean
bars are unique per (SYMBOL, TS), so a symbol's partition is bounded by its trading calendar.
The two recursive series (EMA and Wilder's RSI) run as grouped pandas functions over the same
per-symbol partitions, since a recursion has no closed-form window aggregate that stays exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import simple_return

SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_SLOTS = 78  # 09:30 .. 15:55 every 5 minutes


def _ordered(partition: str = "SYMBOL") -> Window:
    return Window.partitionBy(partition).orderBy("TS")


def rolling_volatility(clean: DataFrame, n: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``n`` bar returns, NULL until ``n`` bars exist."""
    w = _ordered().rowsBetween(-(n - 1), 0)
    ret = simple_return("OPEN", "CLOSE")
    bars = clean.select("SYMBOL", "TS", ret.alias("RET"))
    vol = F.when(F.count(F.lit(1)).over(w) == n, F.stddev_samp("RET").over(w))
    return bars.withColumn("VOL", vol)


def sma_crossovers(clean: DataFrame, fast: int = 20, slow: int = 50) -> DataFrame:
    """Bars where the fast moving average of CLOSE crosses the slow one ('up' or 'down')."""
    w = _ordered()
    def sma(k: int):
        frame = w.rowsBetween(-(k - 1), 0)
        return F.when(F.count(F.lit(1)).over(frame) == k, F.avg("CLOSE").over(frame))
    s = clean.select("SYMBOL", "TS", sma(fast).alias("SMA_FAST"), sma(slow).alias("SMA_SLOW"))
    s = (s.withColumn("_pf", F.lag("SMA_FAST").over(w)).withColumn("_ps", F.lag("SMA_SLOW").over(w)))
    defined = F.col("SMA_FAST").isNotNull() & F.col("SMA_SLOW").isNotNull() & F.col("_pf").isNotNull() & F.col("_ps").isNotNull()
    up = (F.col("_pf") <= F.col("_ps")) & (F.col("SMA_FAST") > F.col("SMA_SLOW"))
    down = (F.col("_pf") >= F.col("_ps")) & (F.col("SMA_FAST") < F.col("SMA_SLOW"))
    direction = F.when(up, "up").when(down, "down")
    return (s.where(defined).withColumn("DIRECTION", direction).where(F.col("DIRECTION").isNotNull())
            .select("SYMBOL", "TS", "DIRECTION", "SMA_FAST", "SMA_SLOW"))


def ema_close(clean: DataFrame, n: int = 20) -> DataFrame:
    """EMA of CLOSE per symbol in TS order, seeded with the first CLOSE, a = 2 / (n + 1)."""
    a = 2.0 / (n + 1)

    def ema(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("TS")
        pdf["EMA"] = pdf["CLOSE"].ewm(alpha=a, adjust=False).mean()
        return pdf[["SYMBOL", "TS", "CLOSE", "EMA"]]

    schema = "SYMBOL string, TS timestamp_ntz, CLOSE double, EMA double"
    return clean.select("SYMBOL", "TS", "CLOSE").groupBy("SYMBOL").applyInPandas(ema, schema)


def _wilder(pdf: pd.DataFrame, n: int) -> pd.DataFrame:
    pdf = pdf.sort_values("TS")
    close = pdf["CLOSE"].to_numpy(dtype="float64")
    out = pdf.iloc[n:][["SYMBOL", "TS"]].copy()
    if len(close) <= n:
        return pd.DataFrame({"SYMBOL": [], "TS": [], "AVG_GAIN": [], "AVG_LOSS": [], "RSI": []})
    d = np.diff(close)
    gain, loss = np.maximum(d, 0.0), np.maximum(-d, 0.0)
    ag = np.empty(len(d) - n + 1)
    al = np.empty(len(d) - n + 1)
    ag[0], al[0] = gain[:n].mean(), loss[:n].mean()
    for i in range(1, len(ag)):
        ag[i] = (ag[i - 1] * (n - 1) + gain[n - 1 + i]) / n
        al[i] = (al[i - 1] * (n - 1) + loss[n - 1 + i]) / n
    with np.errstate(divide="ignore", invalid="ignore"):
        rsi = np.where(al > 0, 100.0 - 100.0 / (1.0 + ag / al), np.where(ag > 0, 100.0, np.nan))
    out["AVG_GAIN"], out["AVG_LOSS"], out["RSI"] = ag, al, rsi
    return out


def rsi_wilder(clean: DataFrame, n: int = 14) -> DataFrame:
    """Wilder's RSI per symbol from bar n + 1 on; NULL when average gain and loss are both 0."""
    schema = "SYMBOL string, TS timestamp_ntz, AVG_GAIN double, AVG_LOSS double, RSI double"
    out = clean.select("SYMBOL", "TS", "CLOSE").groupBy("SYMBOL").applyInPandas(lambda p: _wilder(p, n), schema)
    return out.withColumn("RSI", F.when(~F.isnan("RSI"), F.col("RSI")))


def max_drawdown(clean: DataFrame) -> DataFrame:
    """Worst fall of CLOSE from its running peak per symbol, with peak and trough times."""
    w = _ordered()
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_peak = F.max("CLOSE").over(w.rowsBetween(Window.unboundedPreceding, -1))
    bars = (clean.select("SYMBOL", "TS", "CLOSE")
            .withColumn("_peak", F.max("CLOSE").over(run))
            .withColumn("_new", prev_peak.isNull() | (F.col("CLOSE") > prev_peak)))
    bars = bars.withColumn("_peak_ts", F.max(F.when(F.col("_new"), F.col("TS"))).over(run))
    bars = bars.withColumn("_dd", F.col("CLOSE") / F.col("_peak") - 1)
    worst = F.min(F.struct("_dd", "TS", "_peak_ts"))
    return (bars.groupBy("SYMBOL").agg(worst.alias("_w"))
            .select("SYMBOL", F.col("_w._dd").alias("MAX_DRAWDOWN"),
                    F.col("_w._peak_ts").alias("PEAK_TS"), F.col("_w.TS").alias("TROUGH_TS")))


def realized_volatility_daily(clean: DataFrame) -> DataFrame:
    """sqrt(sum r^2) of log returns between consecutive closes within each symbol-day."""
    c = clean.withColumn("DAY", F.to_date("TS"))
    w = Window.partitionBy("SYMBOL", "DAY").orderBy("TS")
    r = F.log(F.col("CLOSE") / F.lag("CLOSE").over(w))
    return (c.select("SYMBOL", "DAY", r.alias("_r")).groupBy("SYMBOL", "DAY")
            .agg(F.count("_r").alias("RETURNS"), F.sqrt(F.sum(F.col("_r") * F.col("_r"))).alias("RV"))
            .where(F.col("RETURNS") >= 1))


def bar_return_anomalies(clean: DataFrame, z: float = 4.0) -> DataFrame:
    """Clean bars whose return lies more than ``z`` sample deviations from the symbol mean.

    Per-symbol mean and deviation come from one aggregation (one row per symbol), joined back
    to the bars; no window has to hold a whole symbol in memory.
    """
    bars = clean.select("SYMBOL", "TS", simple_return("OPEN", "CLOSE").alias("RET"))
    stats = (bars.groupBy("SYMBOL").agg(F.count(F.lit(1)).alias("_n"), F.avg("RET").alias("_m"),
                                         F.stddev_samp("RET").alias("_sd"))
             .where((F.col("_n") >= 2) & (F.col("_sd") > 0)))
    zscore = (F.col("RET") - F.col("_m")) / F.col("_sd")
    return (bars.join(stats, "SYMBOL").select("SYMBOL", "TS", "RET", zscore.alias("Z"))
            .where(F.abs(F.col("Z")) > z))


def bar_gaps(clean: DataFrame) -> DataFrame:
    """Per symbol and day with a regular-session bar: filled slots, missing slots, the first
    empty slot and the longest run of consecutive empty slots."""
    minute = F.hour("TS") * 60 + F.minute("TS")
    slot = (minute - SESSION_OPEN_MINUTE) / 5
    regular = ((minute >= SESSION_OPEN_MINUTE) & (minute < SESSION_OPEN_MINUTE + 5 * SESSION_SLOTS)
               & (minute % 5 == 0) & (F.second("TS") == 0))
    filled = (clean.where(regular)
              .select("SYMBOL", F.to_date("TS").alias("DAY"), slot.cast("int").alias("_slot"))
              .groupBy("SYMBOL", "DAY").agg(F.collect_set("_slot").alias("_filled")))
    all_slots = F.sequence(F.lit(0), F.lit(SESSION_SLOTS - 1))
    missing = F.filter(all_slots, lambda s: ~F.array_contains(F.col("_filled"), s))
    first = F.try_element_at(missing, F.lit(1))
    first_ts = F.make_timestamp_ntz(
        F.year("DAY"), F.month("DAY"), F.dayofmonth("DAY"),
        F.floor((SESSION_OPEN_MINUTE + first * 5) / 60).cast("int"), ((SESSION_OPEN_MINUTE + first * 5) % 60).cast("int"),
        F.lit(0))
    run = F.aggregate(
        all_slots, F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best")),
        lambda acc, s: F.when(
            F.array_contains(F.col("_filled"), s), F.struct(F.lit(0).alias("cur"), acc["best"].alias("best"))
        ).otherwise(F.struct((acc["cur"] + 1).alias("cur"), F.greatest(acc["best"], acc["cur"] + 1).alias("best"))),
        lambda acc: acc["best"])
    return filled.select(
        "SYMBOL", "DAY", F.size("_filled").cast("bigint").alias("BARS"),
        (F.lit(SESSION_SLOTS) - F.size("_filled")).cast("bigint").alias("MISSING"),
        F.when(first.isNotNull(), first_ts).alias("FIRST_MISSING"), run.cast("bigint").alias("LONGEST_RUN"))


def intraday_volume_profile(clean: DataFrame) -> DataFrame:
    """Per time of day: bars, mean share of the symbol-day volume and mean bar return."""
    c = clean.withColumn("DAY", F.to_date("TS"))
    totals = c.groupBy("SYMBOL", "DAY").agg(F.sum("VOLUME").alias("_total"))
    share = F.when(F.col("_total") > 0, F.col("VOLUME") / F.col("_total"))
    return (c.join(totals, ["SYMBOL", "DAY"])
            .select(F.date_format("TS", "HH:mm").alias("SLOT"), share.alias("_share"),
                    simple_return("OPEN", "CLOSE").alias("_ret"))
            .groupBy("SLOT").agg(F.count(F.lit(1)).alias("BARS"), F.avg("_share").alias("AVG_SHARE"),
                                 F.avg("_ret").alias("AVG_RETURN")))
