"""Learned models with Spark ML: a text sentiment regressor trained on stored scores, a
next-day direction classifier, and a clustering of symbol profiles."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import sentiment
from tickwise.sources.tables import stored

log = logging.getLogger("tickwise")


@dataclass
class HeldOutReport:
    """Mean absolute error of the model and of the constant baseline on held-out rows."""

    model_mae: float | None
    baseline_mae: float | None
    rows: int


FEATURES = ["_tone", "_log_len"]


def text_features(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Numeric text features: the lexicon compound score of TITLE and CONTENT read as one text,
    and the log length of CONTENT. Equal TITLE and CONTENT give equal features."""
    both = df.withColumn("_both", F.concat_ws(" ", "TITLE", "CONTENT"))
    return (sentiment.add_sentiment(both, lexicon, text="_both", out="_tone").drop("_both")
            .withColumn("_log_len", F.log1p(F.coalesce(F.length("CONTENT"), F.lit(0)).cast("double"))))


def sentiment_regression() -> Pipeline:
    """A Huber-loss linear regression on the text features: robust to the noisy labels and,
    with two inputs, stable on small training sets."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol="label", predictionCol="_pred", loss="huber", maxIter=200),
    ])


def train_sentiment_model(labelled: DataFrame, lexicon: DataFrame, cutoff: str = "2026-05-11",
                          model_path: str | None = None) -> tuple[PipelineModel, HeldOutReport]:
    """Fit on usable rows (non-empty CONTENT, non-NULL score) published before ``cutoff``
    (UTC), using only TITLE and CONTENT, and report the held-out mean absolute error next to
    that of always predicting the training mean. The fitted model is saved to ``model_path``."""
    usable = labelled.where((F.length("CONTENT") > 0) & F.col("SENTIMENT_SCORE").isNotNull())
    usable = text_features(usable.select("TITLE", "CONTENT", "PUBLISHED_AT", "SENTIMENT_SCORE"), lexicon)
    usable = stored(usable.select("PUBLISHED_AT", *FEATURES, F.col("SENTIMENT_SCORE").alias("label")), "text_features")
    cut = F.lit(cutoff + "T00:00:00Z").cast("timestamp")
    train = usable.where(F.col("PUBLISHED_AT") < cut)
    held = usable.where(F.col("PUBLISHED_AT") >= cut)
    model = sentiment_regression().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    mean = train.agg(F.avg("label")).first()[0] or 0.0
    scored = held.withColumn("_p", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), linear_prediction(model))))
    r = scored.agg(F.avg(F.abs(F.col("_p") - F.col("label"))).alias("m"),
                   F.avg(F.abs(F.lit(mean) - F.col("label"))).alias("b"), F.count(F.lit(1)).alias("n")).first()
    report = HeldOutReport(r["m"], r["b"], r["n"])
    log.info("held-out MAE %s vs constant baseline %s over %d rows", report.model_mae, report.baseline_mae, report.rows)
    return model, report


def linear_prediction(model: PipelineModel):
    """The fitted regression as a column expression over the feature columns (the model is a
    handful of numbers, so prediction stays JVM-side and carries no model object)."""
    lr_model = model.stages[-1]
    pred = F.lit(float(lr_model.intercept))
    for name, c in zip(FEATURES, lr_model.coefficients.toArray()):
        pred = pred + F.lit(float(c)) * F.col(name)
    return pred


def predict_sentiment(model: PipelineModel, articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every article row plus PREDICTED_SCORE in [-1, 1]; 0.0 for NULL or empty CONTENT."""
    pred = text_features(articles, lexicon)
    p = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), linear_prediction(model)))
    return pred.select(*articles.columns, F.when(F.length("CONTENT") > 0, p).otherwise(F.lit(0.0)).alias("PREDICTED_SCORE"))


def direction_dataset(daily: DataFrame) -> DataFrame:
    """Per (SYMBOL, DAY) with a RETURN: today's returns and news, yesterday's return, and the
    label 1.0 when the next trading day's RETURN is positive."""
    w = Window.partitionBy("SYMBOL").orderBy("DAY")
    d = daily.where(F.col("RETURN").isNotNull())
    return (d.withColumn("NEXT_RETURN", F.lead("RETURN").over(w))
            .withColumn("PREV_RETURN", F.coalesce(F.lag("RETURN").over(w), F.lit(0.0)))
            .withColumn("SENT", F.coalesce("AVG_SENTIMENT", F.lit(0.0)))
            .withColumn("NEWS", F.log1p(F.col("ARTICLES").cast("double")))
            .withColumn("label", F.when(F.col("NEXT_RETURN") > 0, 1.0).otherwise(0.0)))


def next_day_direction(daily: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Logistic regression of next-day direction on the day's returns and sentiment, trained
    on the earliest ``train_fraction`` of days; returns every day's P_UP and split label."""
    data = direction_dataset(daily)
    days = data.select("DAY").distinct()
    cut = days.agg(F.expr(f"percentile_approx(unix_date(DAY), {train_fraction})").alias("_c")).first()["_c"]
    inputs = ["RETURN", "INTRADAY_RETURN", "PREV_RETURN", "SENT", "NEWS"]
    feats = VectorAssembler(inputCols=inputs, outputCol="_f")
    scaler = StandardScaler(inputCol="_f", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01)
    train = data.where(F.col("NEXT_RETURN").isNotNull() & (F.unix_date("DAY") <= F.lit(cut)))
    model = Pipeline(stages=[feats, scaler, lr]).fit(train)
    # the fitted model is a handful of numbers; applying it as a column expression keeps the
    # prediction JVM-side and free of the model object
    scaler_model, lr_model = model.stages[1], model.stages[2]
    mean, std = scaler_model.mean.toArray(), scaler_model.std.toArray()
    coef = lr_model.coefficients.toArray()
    margin = F.lit(float(lr_model.intercept))
    for name, m, sd, c in zip(inputs, mean, std, coef):
        if sd > 0:
            margin = margin + F.lit(float(c)) * (F.col(name) - F.lit(float(m))) / F.lit(float(sd))
    p_up = 1.0 / (1.0 + F.exp(-margin))
    return data.select(
        "SYMBOL", "DAY", "RETURN", "AVG_SENTIMENT", "NEXT_RETURN",
        p_up.alias("P_UP"), (p_up > 0.5).alias("PREDICTED_UP"),
        F.when(F.col("NEXT_RETURN").isNotNull(), F.col("NEXT_RETURN") > 0).alias("ACTUAL_UP"),
        F.when(F.unix_date("DAY") <= F.lit(cut), "train").otherwise("test").alias("SPLIT"))


def direction_accuracy(predictions: DataFrame) -> DataFrame:
    """How well ``next_day_direction`` does on the days it did not learn from, in one row:
    DAYS, ACCURACY and BASELINE, the accuracy of always giving the commoner answer."""
    up = F.avg(F.col("ACTUAL_UP").cast("double"))
    return predictions.where((F.col("SPLIT") == "test") & F.col("ACTUAL_UP").isNotNull()).agg(
        F.count(F.lit(1)).alias("DAYS"), F.avg((F.col("PREDICTED_UP") == F.col("ACTUAL_UP")).cast("double")).alias("ACCURACY"),
        F.greatest(up, 1 - up).alias("BASELINE"))


def symbol_profiles(clean_returns: DataFrame, daily: DataFrame, sentiment_by_symbol: DataFrame) -> DataFrame:
    """Per symbol: mean and volatility of bar returns, mean and volatility of daily returns,
    and mean news sentiment (0 without news)."""
    bars = clean_returns.groupBy("SYMBOL").agg(F.avg("RET").alias("BAR_MEAN"), F.stddev_samp("RET").alias("BAR_VOL"))
    days = daily.groupBy("SYMBOL").agg(F.avg("RETURN").alias("DAY_MEAN"), F.stddev_samp("RETURN").alias("DAY_VOL"))
    prof = bars.join(days, "SYMBOL", "left").join(sentiment_by_symbol, "SYMBOL", "left")
    cols = ["BAR_MEAN", "BAR_VOL", "DAY_MEAN", "DAY_VOL", "AVG_SENTIMENT"]
    return prof.select("SYMBOL", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cols])


def symbol_clusters(profiles: DataFrame, k: int = 4, seed: int = 17) -> DataFrame:
    """K-means (k-means|| initialisation, Lloyd iterations) over standardised profiles.

    There cannot be more clusters than distinct profiles, and the fit fails if it is asked
    for more, so ``k`` is at most their number. Equal profiles are all in cluster 0.
    """
    cols = [c for c in profiles.columns if c != "SYMBOL"]
    k = profiles.select(*cols).distinct().limit(k).count()
    if k < 2:
        return profiles.select("SYMBOL", *cols, F.lit(0).alias("CLUSTER"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="_v"),
                            StandardScaler(inputCol="_v", outputCol="_features", withMean=True, withStd=True),
                            KMeans(featuresCol="_features", predictionCol="CLUSTER", k=k, seed=seed, maxIter=50)])
    model = pipe.fit(profiles)
    scaler_model, km = model.stages[1], model.stages[2]
    mean, std = scaler_model.mean.toArray(), scaler_model.std.toArray()
    scaled = [((F.col(c) - float(m)) / float(sd)) if sd > 0 else F.lit(0.0) for c, m, sd in zip(cols, mean, std)]
    # nearest centre, ties to the lower index, as a column expression over the profile
    dists = [sum(((x - F.lit(float(v))) ** 2 for x, v in zip(scaled, centre)), F.lit(0.0))
             for centre in km.clusterCenters()]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return profiles.select("SYMBOL", *cols, best.cast("int").alias("CLUSTER"))
