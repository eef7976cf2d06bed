"""Landed price responses: series detection, bar rules, quarantine reasons and the watchlist."""

from __future__ import annotations

import datetime as dt
import json

from tickwise import schemas
from tickwise.operators import prices

BODY = json.dumps({
    "Meta Data": {"2. Symbol": "IGNORED"},
    "Time Series (5min)": {
        "2024-01-02 09:35:00": {"1. open": "110", "2. high": "111", "3. low": "98", "4. close": "104.5", "5. volume": "20"},
        "2024-01-02 09:30:00": {"1. open": "100", "2. high": "112", "3. low": "99", "4. close": "110", "5. volume": "10"},
        "2024-01-02 09:40:00": {"1. open": "100", "4. close": "101"},
        "2024-01-02 09:45:00": {"1. open": "abc"},
        "2024-01-02 09:50:00": {"1. open": None},
        "2024-01-02 09:55:00": {"5. volume": "12.0"},
        "2024-01-02 10:00:00": "junk",
        "not a time": {"1. open": "1"},
        "2024-01-02 10:05:00": {},
        "2024-01-02 10:10:00": {"1. open": "nan", "4. close": "2"},
        "2024-02-31 10:15:00": {"1. open": "1"},
    },
    "Time Series (1min)": {"2024-01-02 09:31:00": {"1. open": "7"}},
})
T0 = dt.datetime(2024, 1, 2, 10, 0)


def responses(spark):
    # made-up landings for the test: a good body, failures, non-object bodies and a repeat
    rows = [
        (1, "AAA", T0, 200, BODY),
        (1, "AAA", T0, 200, BODY),
        (2, "AAA", T0, 500, '{"message": "boom"}'),
        (3, "BBB", T0, None, None),
        (4, "BBB", T0, 200, '{"Note": "rate limited"}'),
        (5, "BBB", T0, 200, "not json"),
        (6, "BBB", T0, 200, "[1]"),
        (7, "CCC", T0, 200, '{"Time Series (5min)": {}}'),
        (8, "CCC", T0, 200, '{"Time Series (5min)": "x"}'),
        (9, "CCC", T0, 200, '{"Time Series (5min)": {"bad": {"1. open": "1"}}}'),
        (10, " aaa ", T0, 200, '{"Time Series (5min)": {"2024-01-03 09:30:00": {"1. open": "1"}}}'),
    ]
    return spark.createDataFrame(rows, schemas.PRICE_RESPONSES)


def test_bars_follow_the_rules(spark):
    bars = prices.price_bars_flattened(responses(spark)).where("response_id = 1").orderBy("TS").collect()
    got = [(r["TS"].strftime("%H:%M"), r["OPEN"], r["HIGH"], r["LOW"], r["CLOSE"], r["VOLUME"]) for r in bars]
    assert got == [
        ("09:30", 100.0, 112.0, 99.0, 110.0, 10),
        ("09:35", 110.0, 111.0, 98.0, 104.5, 20),
        ("09:40", 100.0, 0.0, 0.0, 101.0, 0),
        ("10:05", 0.0, 0.0, 0.0, 0.0, 0),
        ("10:10", None, 0.0, 0.0, 2.0, 0),
    ]
    assert all(r["SYMBOL"] == "AAA" for r in bars)


def test_rejected_entries_have_reasons(spark):
    rej = {r["ENTRY_KEY"]: (r["REASON"], json.loads(r["ENTRY_VALUE"]))
           for r in prices.price_bars_rejected(responses(spark)).where("response_id = 1").collect()}
    assert rej == {
        "2024-01-02 09:45:00": ("bad_number", {"1. open": "abc"}),
        "2024-01-02 09:50:00": ("null_field", {"1. open": None}),
        "2024-01-02 09:55:00": ("bad_number", {"5. volume": "12.0"}),
        "2024-01-02 10:00:00": ("not_object", "junk"),
        "not a time": ("bad_time", {"1. open": "1"}),
        "2024-02-31 10:15:00": ("bad_time", {"1. open": "1"}),
    }


def test_rejected_responses_and_outcomes(spark):
    got = {r["response_id"]: (r["REASON"], r["MESSAGE"]) for r in prices.price_responses_rejected(responses(spark)).collect()}
    assert got == {
        2: ("http_error", None), 3: ("no_response", None), 4: ("no_series", "rate limited"),
        5: ("not_json", None), 6: ("not_json", None), 7: ("empty_series", None),
        8: ("series_not_object", None), 9: ("all_bars_bad", None),
    }
    out = {r["OUTCOME"]: (r["RESPONSES"], r["LANDINGS"], r["BARS"]) for r in prices.price_response_outcomes(responses(spark)).collect()}
    assert out["ok"] == (2, 3, 6)
    assert out["not_json"] == (2, 2, 0)


def test_series_key_is_first_in_body_order(spark):
    keys = {r["response_id"]: r["SERIES_KEY"] for r in prices.price_series_key(responses(spark)).collect()}
    assert keys[1] == "Time Series (5min)"
    assert keys[4] is None and 5 not in keys and 6 not in keys and 3 not in keys


def test_watchlist_normalises_symbols(spark):
    wl = spark.createDataFrame([
        ("AAA", None, "X", False, T0), (" aaa", "Acme", "X", True, T0), ("CCC", "C", "X", False, T0),
    ], schemas.WATCHLIST)
    active = {r["SYMBOL"]: (r["ACTIVE"], r["ENTRIES"], r["COMPANY"]) for r in prices.active_symbols(wl).collect()}
    assert active == {"AAA": (True, 2, "Acme"), "CCC": (False, 1, "C")}
    ingested = prices.ingest_bars(responses(spark), wl)
    assert ingested.count() == 6
    assert {r["SYMBOL"] for r in ingested.collect()} == {"AAA", " aaa "}


def test_merge_keeps_newest_fetch_in_any_order(spark):
    bars = prices.bars_with_version(responses(spark))
    once = prices.merge_bars(None, bars)
    halves = bars.randomSplit([0.5, 0.5], seed=3)
    stepwise = prices.merge_bars(prices.merge_bars(None, halves[1]), halves[0])
    again = prices.merge_bars(stepwise, halves[1])
    a, b, c = (sorted(map(tuple, d.collect())) for d in (once, stepwise, again))
    assert a == b == c


def test_bodies_are_parsed_once_and_after_they_are_dealt_out(spark, tmp_folder):
    responses(spark).write.mode("overwrite").parquet(tmp_folder)
    landed = spark.read.schema(schemas.PRICE_RESPONSES).parquet(tmp_folder)
    for query in (prices.price_responses_rejected, prices.price_bars_flattened):
        plan = query(landed)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        parsing = [i for i, line in enumerate(plan) if "from_json" in line]
        assert parsing and not [i for i in parsing if "Filter" in plan[i]]
        dealt = max(i for i, line in enumerate(plan) if "Aggregate" in line)
        assert max(parsing) < dealt  # plans list the last step first


def test_series_is_parsed_whole_unless_an_entry_is_not_an_object(spark):
    # bodies made up for the test
    bar = '"2026-01-05 09:%02d:00": {"1. open": "1.5", "2. high": "nan", "4. close": 2.50, "5. volume": "7"}'
    odd = ['"x": "{}"', '"x": 5', '"x": [{}]', '"x": null', '"x": {}']
    bodies = ['{"Time Series": {%s}}' % ", ".join([bar % 30, *extra, bar % 35]) for extra in ([], *[[o] for o in odd])]
    landed = spark.createDataFrame([(i, "AA", None, 200, b) for i, b in enumerate(bodies)], schemas.PRICE_RESPONSES)
    got = sorted(tuple(r)[3:] + (r["response_id"],) for r in prices.price_bars_flattened(landed).collect())
    assert got == [(1.5, None, 0.0, 2.5, 7, i) for i in range(len(bodies)) for _ in range(2)]
    rejected = {r["response_id"]: (r["ENTRY_VALUE"], r["REASON"]) for r in prices.price_bars_rejected(landed).collect()}
    assert rejected == {1: ('"{}"', "bad_time"), 2: ("5", "bad_time"), 3: ("[{}]", "bad_time"), 4: ("null", "bad_time"), 5: ("{}", "bad_time")}
    plan = prices.price_bars_flattened(landed)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapType(StringType,MapType(StringType,StringType" in plan
