"""Rules that small made-up rows show best: JSON types, symbols with dots, long chains."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tickwise.operators import analytics, correlation, models, prices

BAR = {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "3"}
SERIES = "Time Series (5min)"


def multiset(df):
    return Counter(map(str, df.collect()))


def responses(spark, *bodies):
    at = dt.datetime(2026, 3, 2, 12)
    return spark.createDataFrame([(i, "AAA", at, 200, json.dumps(b)) for i, b in enumerate(bodies)],
                                 "response_id bigint, symbol string, fetched_at timestamp, status int, body string")


def test_strings_that_hold_object_text_are_no_objects(spark):
    r = responses(
        spark,
        {SERIES: json.dumps({"2026-03-02 09:30:00": BAR})},
        {SERIES: {"2026-03-02 09:30:00": json.dumps(BAR), "2026-03-02 09:35:00": BAR}},
        {"Note": {"a": 1}}, {"Note": "wait"}, {"Note": "{\"a\": 1}"}, {SERIES: {"2026-03-02 09:30:00": json.dumps(BAR)}})
    assert [(b["response_id"], str(b["TS"])) for b in prices.price_bars_flattened(r).collect()] == [(1, "2026-03-02 09:35:00")]
    bad = {b["response_id"]: b for b in prices.price_bars_rejected(r).collect()}
    assert set(bad) == {1, 5} and bad[1]["REASON"] == "not_object" and json.loads(json.loads(bad[1]["ENTRY_VALUE"])) == BAR
    assert {b["response_id"]: (b["REASON"], b["MESSAGE"]) for b in prices.price_responses_rejected(r).collect()} == {
        0: ("series_not_object", None), 2: ("no_series", None), 3: ("no_series", "wait"), 4: ("no_series", "{\"a\": 1}"), 5: ("all_bars_bad", None)}


def test_symbols_with_other_characters_are_tagged(spark):
    texts = [("r1", "u", "BRK.B rose; (BRK.B) and BRK.Ba, xBRK.B", None, "AB"), ("r2", "u", "BRK", "B", "AB-AB"), ("r3", "u", None, None, "cash $$ now")]
    articles = spark.createDataFrame(texts, "RAW string, URL string, TITLE string, DESCRIPTION string, CONTENT string")
    active = spark.createDataFrame([("BRK.B", True), ("AB", True), ("$$", True), ("BRK", False)], "SYMBOL string, ACTIVE boolean")
    found = {(r["RAW"], r["SYMBOL"]): r["MENTIONS"] for r in analytics.article_symbol_tags(articles, active).collect()}
    assert found == {("r1", "BRK.B"): 2, ("r1", "AB"): 1, ("r2", "AB"): 2, ("r3", "$$"): 1}


@pytest.mark.parametrize("length", [2, 300])
def test_groups_follow_whole_chains(spark, length):
    edges = spark.createDataFrame([(f"s{i:04}", f"s{i + 1:04}") for i in range(length)] + [("x", "y")], "A string, B string")
    found = {(r["GROUP_ID"], r["GROUP_SIZE"]) for r in correlation.connected_groups(edges).collect()}
    assert found == {("s0000", length + 1), ("x", 2)}


def test_fewer_profiles_than_clusters(spark):
    rows = [(s, float(v), 0.0) for s, v in (("a", 1), ("b", 1), ("c", 5), ("d", 5))]
    profiles = spark.createDataFrame(rows, "SYMBOL string, X double, Y double")
    found = {r["SYMBOL"]: r["CLUSTER"] for r in models.symbol_clusters(profiles, k=4).collect()}
    assert found["a"] == found["b"] != found["c"] == found["d"]
    assert len({r["CLUSTER"] for r in models.symbol_clusters(profiles.where("X = 1"), k=4).collect()}) == 1
    assert models.symbol_clusters(profiles.where("false")).count() == 0


def test_signal_history_keeps_days_without_a_last_close(spark):
    bars = [("AAA", dt.datetime(2026, 3, d, 9, 30), 10.0, close) for d, close in ((2, 11.0), (3, None))]
    stored = spark.createDataFrame(bars, "SYMBOL string, TS timestamp_ntz, OPEN double, CLOSE double")
    scored = spark.createDataFrame([], "SYMBOL string, PUBLISHED_AT timestamp, SENTIMENT_SCORE double")
    found = analytics.daily_signal_history(stored, scored).orderBy("DAY").select(F.dayofmonth("DAY"), "LAST_CLOSE_PRICE").collect()
    assert [tuple(r) for r in found] == [(2, 11.0), (3, None)]
