"""Training rows for price models hold only what was known when their bar ended."""

from __future__ import annotations

import os

from tickwise import schemas
from tickwise.operators import bars
from tickwise.operators.training_set import short_term_rows
from tickwise.plans import jobs
from tickwise.sources.tables import load

KNOWN = ["SYMBOL", "TS", "CLOSE", "PAST_RETURN", "ARTICLES", "AVG_SENTIMENT"]


def test_later_bars_and_news_do_not_change_what_was_known(spark, sf001):
    clean = bars.clean_price_bars(load(spark, sf001, "stock_prices"))
    scored = load(spark, sf001, "news_articles_sentiment")
    cut = "timestamp_ntz'2026-04-15 12:00:00'"  # 16:00 UTC
    early = short_term_rows(clean.where(f"TS < {cut}"), scored.where("PUBLISHED_AT <= timestamp'2026-04-15 16:00:00Z'"))
    full = short_term_rows(clean, scored).where(f"TS < {cut}")
    a, b = ({tuple(r) for r in x.select(*KNOWN).collect()} for x in (early, full))
    assert a == b and any(r[4] for r in a)


def test_each_split_is_read_alone(spark, sf0001, tmp_folder):
    table = os.path.join(tmp_folder, "rows")
    clean = bars.clean_price_bars(load(spark, sf0001, "stock_prices"))
    jobs.write_training_set(clean, load(spark, sf0001, "news_articles_sentiment"), table)
    days = {s: {r["TS"].date() for r in spark.read.parquet(f"{table}/SPLIT={s}").select("TS").collect()} for s in ("train", "test")}
    assert max(days["train"]) < min(days["test"])
    assert len(days["test"]) == (len(days["train"]) + len(days["test"])) // 5
    assert spark.read.schema(schemas.SHORT_TERM_ROWS).parquet(table).count() == clean.count()
