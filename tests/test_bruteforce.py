"""Queries without reference SQL, checked against plain pandas / Python restatements or the
laws they promise, on the sf0.01 tables."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest

from tickwise.plans import queries as Q
from tickwise.sources.tables import load


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return Q.clean_price_bars(spark, sf001).toPandas().sort_values(["SYMBOL", "TS"]).reset_index(drop=True)


def test_ema_recursion(spark, sf001, clean):
    got = Q.ema_close(spark, sf001).toPandas().set_index(["SYMBOL", "TS"])["EMA"]
    a = 2 / 21
    for sym, g in clean.groupby("SYMBOL"):
        ema = None
        for ts, c in zip(g["TS"], g["CLOSE"]):
            ema = c if ema is None else a * c + (1 - a) * ema
            assert got[(sym, ts)] == pytest.approx(ema, rel=1e-12)


def test_rsi_recursion(spark, sf001, clean):
    got = Q.rsi_wilder(spark, sf001).toPandas().set_index(["SYMBOL", "TS"])
    n = 14
    total = 0
    for sym, g in clean.groupby("SYMBOL"):
        c = list(g["CLOSE"])
        ts = list(g["TS"])
        if len(c) <= n:
            continue
        d = [c[i] - c[i - 1] for i in range(1, len(c))]
        ag = sum(max(x, 0) for x in d[:n]) / n
        al = sum(max(-x, 0) for x in d[:n]) / n
        for i in range(n, len(c)):
            if i > n:
                ag = (ag * (n - 1) + max(d[i - 1], 0)) / n
                al = (al * (n - 1) + max(-d[i - 1], 0)) / n
            row = got.loc[(sym, ts[i])]
            assert row["AVG_GAIN"] == pytest.approx(ag, rel=1e-9, abs=1e-12)
            exp = None if ag == 0 and al == 0 else (100.0 if al == 0 else 100 - 100 / (1 + ag / al))
            assert (exp is None and pd.isna(row["RSI"])) or row["RSI"] == pytest.approx(exp, rel=1e-9)
            total += 1
    assert total == len(got)


def test_bar_gaps(spark, sf001, clean):
    got = Q.bar_gaps(spark, sf001).toPandas().set_index(["SYMBOL", "DAY"])
    c = clean.copy()
    minute = c["TS"].dt.hour * 60 + c["TS"].dt.minute
    reg = c[(minute >= 570) & (minute < 960) & (minute % 5 == 0) & (c["TS"].dt.second == 0)].copy()
    reg["DAY"] = reg["TS"].dt.date
    assert len(got) == reg.groupby(["SYMBOL", "DAY"]).ngroups
    for (sym, day), g in reg.groupby(["SYMBOL", "DAY"]):
        filled = set(((g["TS"].dt.hour * 60 + g["TS"].dt.minute - 570) // 5).tolist())
        missing = [s for s in range(78) if s not in filled]
        run = best = 0
        for s in range(78):
            run = run + 1 if s not in filled else 0
            best = max(best, run)
        row = got.loc[(sym, pd.Timestamp(day).date())] if (sym, pd.Timestamp(day).date()) in got.index else got.loc[(sym, day)]
        assert (row["BARS"], row["MISSING"], row["LONGEST_RUN"]) == (len(filled), 78 - len(filled), best)
        if missing:
            m = 570 + 5 * missing[0]
            assert row["FIRST_MISSING"] == pd.Timestamp(day) + pd.Timedelta(minutes=m)
        else:
            assert pd.isna(row["FIRST_MISSING"])


def test_news_price_reaction(spark, sf001, clean):
    got = Q.news_price_reaction(spark, sf001).toPandas()
    news = load(spark, sf001, "news_articles_sentiment").toPandas()
    news = news[news["SYMBOL"].notna() & news["PUBLISHED_AT"].notna()].drop_duplicates()
    assert len(got) == len(news)
    bars = {s: g.assign(END=g["TS"] + pd.Timedelta(minutes=5)).sort_values("END") for s, g in clean.groupby("SYMBOL")}
    for _, r in got.iterrows():
        t = pd.Timestamp(r["PUBLISHED_AT"]).tz_localize("UTC").tz_convert("America/New_York").tz_localize(None)
        b = bars.get(r["SYMBOL"])
        base = None if b is None else b[b["END"] <= t].tail(1)
        if base is None or base.empty:
            assert pd.isna(r["BASE_TS"]) and pd.isna(r["REACTION"])
            continue
        after = b[b["END"] <= t + pd.Timedelta(minutes=30)].tail(1)
        assert r["BASE_TS"] == base["TS"].iloc[0] and r["AFTER_TS"] == after["TS"].iloc[0]
        assert r["REACTION"] == pytest.approx(after["CLOSE"].iloc[0] / base["CLOSE"].iloc[0] - 1, abs=1e-12)


def test_approximate_queries_keep_their_bounds(spark, sf001):
    arts = load(spark, sf001, "news_articles").toPandas()
    got = Q.approx_distinct_authors(spark, sf001).toPandas()
    for _, r in got.iterrows():
        grp = arts[arts["SOURCE"].isna()] if r["SOURCE"] is None else arts[arts["SOURCE"] == r["SOURCE"]]
        exact = grp["AUTHOR"].dropna().nunique()
        assert r["ROWS"] == len(grp)
        assert abs(r["AUTHORS_APPROX"] - exact) <= max(2, 0.05 * exact)
    q = Q.approx_return_quantiles(spark, sf001).toPandas()
    ret = Q.bar_returns(spark, sf001).toPandas().dropna(subset=["DAILY_RETURN"])
    for _, r in q.iterrows():
        v = ret[ret["SYMBOL"] == r["SYMBOL"]]["DAILY_RETURN"].to_numpy()
        assert r["RETURNS"] == len(v)
        for col, qq in (("P05", 0.05), ("P50", 0.5), ("P95", 0.95)):
            x = r[col]
            assert x in set(v)
            assert (v <= x).sum() >= (qq - 0.01) * len(v) and (v >= x).sum() >= (1 - qq - 0.01) * len(v)


def test_frequent_terms_bounds(spark, sf001):
    arts = load(spark, sf001, "news_articles").toPandas()
    counts: dict[str, int] = {}
    strip = re.compile(r"^[\W_]+|[\W_]+$")
    for c in arts["CONTENT"].dropna():
        for t in c.split():
            s = strip.sub("", t) or t
            counts[s.lower()] = counts.get(s.lower(), 0) + 1
    n = sum(counts.values())
    got = dict(Q.frequent_terms_approx(spark, sf001).toPandas().itertuples(index=False, name=None))
    for term, c in counts.items():
        if c > 0.001 * n:
            assert term in got
    for term, est in got.items():
        assert counts[term] >= 0.0009 * n and counts[term] <= est <= counts[term] + 0.0001 * n


def test_stratified_sample_laws(spark, sf001):
    arts = load(spark, sf001, "news_articles").toPandas()
    a = Q.stratified_article_sample(spark, sf001).toPandas()
    b = Q.stratified_article_sample(spark, sf001).toPandas()
    assert sorted(a["RAW"]) == sorted(b["RAW"])
    assert a["RAW"].is_unique and set(a["RAW"]) <= set(arts["RAW"])
    distinct = arts.drop_duplicates("RAW")
    for src, g in distinct.groupby(distinct["SOURCE"].fillna("\0")):
        n = len(g)
        k = a[a["SOURCE"].fillna("\0") == src].shape[0]
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1


def test_near_duplicates_against_all_pairs(spark, sf001):
    arts = load(spark, sf001, "news_articles").toPandas().drop_duplicates("RAW")
    sh = {}
    for raw, c in zip(arts["RAW"], arts["CONTENT"]):
        toks = (c or "").lower().split()
        if len(toks) >= 3:
            sh[raw] = {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}
    keys = sorted(sh)
    must = set()
    for i, x in enumerate(keys):
        for y in keys[i + 1:]:
            j = len(sh[x] & sh[y]) / len(sh[x] | sh[y])
            if j >= 0.9:
                must.add((x, y))
    got = Q.near_duplicate_articles(spark, sf001).toPandas()
    pairs = set(zip(got["RAW_A"], got["RAW_B"]))
    assert must <= pairs
    for a, b, s in got.itertuples(index=False, name=None):
        j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        assert a < b and j >= 0.7 and s == pytest.approx(j)


def test_symbol_tags_against_regex(spark, sf001):
    arts = load(spark, sf001, "news_articles").toPandas().drop_duplicates("RAW")
    active = Q.active_symbols(spark, sf001).toPandas()
    syms = active[active["ACTIVE"]]["SYMBOL"].tolist()
    exp = {}
    for _, r in arts.iterrows():
        for s in syms:
            pat = re.compile(r"(?<![^\W_])" + re.escape(s) + r"(?![^\W_])")
            n = sum(len(pat.findall(r[c])) for c in ("TITLE", "DESCRIPTION", "CONTENT") if isinstance(r[c], str))
            if n:
                exp[(r["RAW"], s)] = n
    got = {(a, s): m for a, s, _, _, m in Q.article_symbol_tags(spark, sf001).toPandas().itertuples(index=False, name=None)}
    assert got == exp


def test_connected_groups_union_find(spark):
    from tickwise.operators.correlation import correlated_symbol_groups
    # made-up correlation pairs for the test
    pairs = [("A", "B", 10, 0.9), ("B", "C", 10, 0.75), ("D", "E", 10, 0.95), ("E", "F", 10, 0.1),
             ("G", "H", 10, None), ("X", "Y", 10, 0.7)]
    df = spark.createDataFrame(pairs, "SYMBOL_A string, SYMBOL_B string, DAYS bigint, CORRELATION double")
    got = {r["SYMBOL"]: (r["GROUP_ID"], r["GROUP_SIZE"]) for r in correlated_symbol_groups(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2),
                   "X": ("X", 2), "Y": ("X", 2)}


def test_table_profile_against_pandas(spark, sf001):
    got = Q.table_profile(spark, sf001).toPandas().set_index(["table_name", "column_name"])
    df = load(spark, sf001, "stock_prices").toPandas()
    row = got.loc[("stock_prices", "CLOSE")]
    v = df["CLOSE"].dropna()
    assert row["ROWS"] == len(df) and row["NULLS"] == df["CLOSE"].isna().sum()
    assert row["DISTINCT_VALUES"] == v.nunique()
    assert row["MEAN_VALUE"] == pytest.approx(v.mean()) and row["MAX_VALUE"] == v.max()
    arts = load(spark, sf001, "news_articles").toPandas()
    row = got.loc[("news_articles", "TITLE")]
    lens = arts["TITLE"].dropna().map(len)
    assert (row["MIN_LENGTH"], row["MAX_LENGTH"]) == (lens.min(), lens.max())
    assert np.isnan(row["MIN_VALUE"])
