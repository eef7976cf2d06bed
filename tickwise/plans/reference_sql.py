"""Reference SQL for queries whose answer SQL can state: one ``<query>.sql`` file per answer in
the ``sql`` folder beside this module, written for DuckDB over the stored tables registered
as views under their own names. Tests run each file and compare it with the Spark query."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Queries that reach the same answer another way share that answer's file.
SAME_ANSWER = {
    "ingest_prices_incremental": "ingest_prices",
    "streaming_price_ingest": "ingest_prices",
    "read_scores_csv": "article_sentiment",
    "score_news_to_csv": "article_sentiment",
    "score_news_incremental": "score_news_to_table",
    "streaming_article_scoring": "score_news_to_table",
    "scored_articles_default_symbol": "score_news_to_table",
    "streaming_extended_features": "export_extended_features",
    "catalog_feature_table": "export_extended_features",
}


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the folder and queries that share one."""
    files = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    return files | {name: files[answer] for name, answer in SAME_ANSWER.items()}
