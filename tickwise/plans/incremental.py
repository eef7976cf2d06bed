"""Restartable ingest and scoring runs.

Each appended row carries a lineage column naming the input it came from (the response id,
the news page, or the source file of an article row), and all rows of one input are written
by one task into one file. A file appears in a table folder by an atomic rename when the
write commits, so the set of committed inputs is exactly the set of lineage values found in
the table: it is committed together with the data, with no separate log to keep in step.
A run reads that set, skips those inputs and appends the rest; a run that stopped part-way
left either whole inputs or nothing, so the rerun appends each missing input exactly once.

Stored readers select the declared columns by name, so lineage columns stay invisible to
every other job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tickwise import schemas
from tickwise.operators import news, prices, sentiment
from tickwise.plans.jobs import JobResult
from tickwise.sources.tables import append, conform, stored

log = logging.getLogger("tickwise")

PRICE_LINEAGE = T.StructField("_response_id", T.LongType())
NEWS_LINEAGE = [T.StructField("_fetch_id", T.LongType()), T.StructField("_page", T.IntegerType())]
SCORE_LINEAGE = T.StructField("_source_file", T.StringType())


def read_with_lineage(spark: SparkSession, table: str, schema: T.StructType,
                      lineage: list[T.StructField]) -> DataFrame | None:
    """The table with its lineage columns (NULL on rows written by other jobs), or None if
    the table does not exist yet."""
    full = T.StructType(schema.fields + lineage)
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def _committed(spark: SparkSession, table: str, schema: T.StructType, lineage: list[T.StructField]) -> DataFrame | None:
    existing = read_with_lineage(spark, table, schema, lineage)
    if existing is None:
        return None
    names = [f.name for f in lineage]
    return existing.where(F.col(names[0]).isNotNull()).select(*names).distinct()


def _append_by_input(df: DataFrame, keys: list[str], table: str, rows: int | None = None,
                     sort: tuple[str, ...] = ()) -> int:
    """Append with every input's rows in one task (and so in one file), optionally sorted
    within each file."""
    out = df.repartition(*[F.col(k) for k in keys])
    if sort:
        out = out.sortWithinPartitions(*sort)
    return append(out, table, one_file_per_task=True, rows=rows)


def ingest_prices_incremental(spark: SparkSession, responses: DataFrame, watchlist: DataFrame,
                              table: str) -> JobResult:
    """Append bars of responses no earlier run committed; each response id counts once."""
    committed = _committed(spark, table, schemas.STOCK_PRICES, [PRICE_LINEAGE])
    fresh = responses
    if committed is not None:
        fresh = responses.join(committed, responses["response_id"] == committed["_response_id"], "left_anti")
    bars = prices.price_bars_flattened(prices.watchlist_responses(fresh, watchlist))
    rows = bars.select(*[F.col(f.name) for f in schemas.STOCK_PRICES.fields],
                       F.col("response_id").alias("_response_id"))
    staged = stored(rows)
    n = staged.count()
    if n == 0:
        log.info("no new bars")
        return JobResult(0, None)
    _append_by_input(staged, ["_response_id"], table, rows=n, sort=("SYMBOL", "TS"))
    log.info("inserted %d rows into %s", n, table)
    return JobResult(n, table)


def ingest_news_incremental(spark: SparkSession, pages: DataFrame, table: str, max_pages: int = 2,
                            language: str = "en") -> JobResult:
    """Append articles of newly kept pages. The paging rule is judged on all pages landed so
    far, so a late page that completes a chain is taken; a page is never appended twice."""
    kept = news.kept_articles(pages, max_pages, language, keep=["fetch_id", "page"])
    committed = _committed(spark, table, schemas.NEWS_ARTICLES, NEWS_LINEAGE)
    if committed is not None:
        kept = kept.join(committed, (kept["fetch_id"] == committed["_fetch_id"]) & (kept["page"] == committed["_page"]),
                         "left_anti")
    rows = kept.select(*news.ARTICLE_COLUMNS, F.col("fetch_id").alias("_fetch_id"), F.col("page").alias("_page"))
    staged = stored(rows)
    n = staged.count()
    if n == 0:
        log.info("no new articles")
        return JobResult(0, None)
    _append_by_input(staged, ["_fetch_id", "_page"], table, rows=n)
    log.info("inserted %d rows into %s", n, table)
    return JobResult(n, table)


def score_news_incremental(spark: SparkSession, articles_table: str, lexicon: DataFrame, table: str,
                           default_symbol: str = "AAPL") -> JobResult:
    """Score the article rows of files appended since the last committed run and append
    them to the sentiment table; every input row, repeats included, is scored once."""
    arts = spark.read.schema(schemas.NEWS_ARTICLES).parquet(articles_table).select(
        "*", F.col("_metadata.file_path").alias("_source_file"))
    return score_rows_incremental(spark, arts, lexicon, table, default_symbol)


def score_rows_incremental(spark: SparkSession, arts: DataFrame, lexicon: DataFrame, table: str,
                           default_symbol: str = "AAPL") -> JobResult:
    """Score article rows tagged with ``_source_file`` whose file is not yet in the table."""
    committed = _committed(spark, table, schemas.NEWS_ARTICLES_SENTIMENT, [SCORE_LINEAGE])
    if committed is not None:
        arts = arts.join(committed, "_source_file", "left_anti")
    scored = sentiment.add_sentiment(arts, lexicon)
    rows = scored.select(F.col("TITLE"), F.col("CONTENT"), F.col("PUBLISHED_AT").cast("timestamp"),
                         F.lit(default_symbol).alias("SYMBOL"), F.col("SENTIMENT_SCORE").cast("double"),
                         "_source_file")
    staged = stored(rows)
    n = staged.count()
    if n == 0:
        log.info("no new articles to score")
        return JobResult(0, None)
    _append_by_input(staged, ["_source_file"], table, rows=n)
    log.info("inserted %d rows into %s", n, table)
    return JobResult(n, table)


def appended_rows(spark: SparkSession, table: str, schema: T.StructType, lineage: list[T.StructField]) -> DataFrame:
    """Rows of ``table`` written by the incremental job owning ``lineage``, in stored shape."""
    existing = read_with_lineage(spark, table, schema, lineage)
    if existing is None:
        return spark.createDataFrame([], schema)
    return conform(existing.where(F.col(lineage[0].name).isNotNull()), schema)


def daily_signal_run(spark: SparkSession, responses: DataFrame, watchlist: DataFrame, pages: DataFrame,
                     lexicon: DataFrame, stock_table: str, news_table: str, sentiment_table: str,
                     features_folder: str, default_symbol: str = "AAPL") -> DataFrame:
    """One restartable run: ingest new prices and news, rescore all articles, export the
    extended features as CSV, and return the exported rows.

    Both ingest steps skip inputs committed by earlier runs, and scoring and export replace
    their outputs, so rerunning after a failure finishes the run without double appends.
    """
    from tickwise.plans import jobs
    from tickwise.sources.tables import read_table

    ingest_prices_incremental(spark, responses, watchlist, stock_table)
    ingest_news_incremental(spark, pages, news_table)
    articles = read_table(spark, news_table, schemas.NEWS_ARTICLES)
    jobs.score_news_to_table(articles, lexicon, sentiment_table, default_symbol)
    stock = read_table(spark, stock_table, schemas.STOCK_PRICES)
    scored = read_with_lineage(spark, sentiment_table, schemas.NEWS_ARTICLES_SENTIMENT, [])
    if scored is None:
        scored = spark.createDataFrame([], schemas.NEWS_ARTICLES_SENTIMENT)
    jobs.export_features(stock, scored, features_folder, extended=True)
    return jobs.read_features_csv(spark, features_folder, extended=True)
