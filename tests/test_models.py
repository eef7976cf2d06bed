"""Learned models: the held-out quality law of the sentiment regressor, its guards, and the
shape of the direction and clustering outputs."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from tickwise.operators import models
from tickwise.plans import queries as Q
from tickwise.sources.tables import load


def test_sentiment_model_beats_constant_baseline(spark, sf001, tmp_folder):
    lex = load(spark, sf001, "sentiment_lexicon")
    path = os.path.join(tmp_folder, "model")
    model, report = models.train_sentiment_model(load(spark, sf001, "news_articles_sentiment"), lex, model_path=path)
    assert report.rows > 0
    assert report.model_mae <= 0.85 * report.baseline_mae
    assert os.path.isdir(path)
    arts = load(spark, sf001, "news_articles")
    pred = models.predict_sentiment(model, arts, lex)
    assert pred.count() == arts.count()
    bad = pred.where((F.col("PREDICTED_SCORE") < -1) | (F.col("PREDICTED_SCORE") > 1)
                     | ((F.coalesce(F.length("CONTENT"), F.lit(0)) == 0) & (F.col("PREDICTED_SCORE") != 0.0)))
    assert bad.count() == 0
    same = pred.groupBy("TITLE", "CONTENT").agg(F.countDistinct("PREDICTED_SCORE").alias("n")).where("n > 1")
    assert same.count() == 0


def test_direction_model_learns_what_sentiment_foretells(spark):
    # made-up days whose news tone decides the next day's return
    rng, rows = random.Random(3), []
    for symbol in ("AAA", "BBB", "CCC"):
        tone = 0.0
        for day in range(120):
            ret = 0.01 * tone + rng.gauss(0, 0.001)
            tone = rng.uniform(-1, 1)
            rows.append((symbol, date(2026, 1, 1) + timedelta(days=day), ret, ret / 2, tone, 3))
    daily = spark.createDataFrame(rows, "SYMBOL string, DAY date, RETURN double, INTRADAY_RETURN double, AVG_SENTIMENT double, ARTICLES bigint")
    report = models.direction_accuracy(models.next_day_direction(daily)).first()
    assert report["DAYS"] > 90
    assert report["ACCURACY"] > 0.9 > report["BASELINE"]


def test_direction_and_clusters(spark, sf001):
    d = Q.next_day_direction_model(spark, sf001)
    rows = d.collect()
    assert rows and all(0.0 <= r["P_UP"] <= 1.0 for r in rows)
    assert {r["SPLIT"] for r in rows} <= {"train", "test"}
    c = Q.symbol_clusters(spark, sf001)
    n_sym = load(spark, sf001, "stock_prices").where("SYMBOL IS NOT NULL").select("SYMBOL").distinct().count()
    assert c.count() == n_sym
    again = {r["SYMBOL"]: r["CLUSTER"] for r in Q.symbol_clusters(spark, sf001).collect()}
    assert again == {r["SYMBOL"]: r["CLUSTER"] for r in c.collect()}
