"""End-to-end jobs: ingest landed responses, score articles, export features.

Each job reads DataFrames, writes to a caller-given table or folder path and reports the
number of rows it wrote. A job whose input has no rows writes nothing and leaves earlier
output in place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import features, news, prices, sentiment, training_set
from tickwise.sources import csv as csv_io
from tickwise.sources.tables import append, conform, create_base_tables, create_table_if_missing, load, overwrite, stored

log = logging.getLogger("tickwise")


@dataclass
class JobResult:
    """What a job wrote: the row count, and where."""

    rows: int
    path: str | None


def ingest_prices(responses: DataFrame, watchlist: DataFrame, table: str) -> JobResult:
    """Flatten landed price responses for active watchlist symbols and append the bars.

    Failed or series-less responses are skipped and the others go on; bars are sorted by
    (SYMBOL, TS) within each written file.
    """
    bars = stored(conform(prices.ingest_bars(responses, watchlist), schemas.STOCK_PRICES))
    n = bars.count()
    if n == 0:
        log.info("no bars to write")
        return JobResult(0, None)
    append(bars.sortWithinPartitions("SYMBOL", "TS"), table, rows=n)
    log.info("inserted %d rows into %s", n, table)
    return JobResult(n, table)


def ingest_news(pages: DataFrame, table: str, max_pages: int = 2, language: str = "en") -> JobResult:
    """Flatten kept English search pages into article rows and append them."""
    rows = stored(conform(news.ingest_articles(pages, max_pages, language), schemas.NEWS_ARTICLES))
    n = rows.count()
    if n == 0:
        log.info("no articles to write")
        return JobResult(0, None)
    append(rows, table, rows=n)
    log.info("inserted %d rows into %s", n, table)
    return JobResult(n, table)


def count_articles(articles: DataFrame) -> int:
    """Number of article rows a scoring run reads (repeats and all-NULL rows included)."""
    return articles.count()


def article_count(articles: DataFrame) -> DataFrame:
    """The count as a one-row frame, ARTICLES."""
    return articles.agg(F.count(F.lit(1)).alias("ARTICLES"))


def scored_table_rows(articles: DataFrame, lexicon: DataFrame, default_symbol: str = "AAPL") -> DataFrame:
    """Articles scored and shaped to the five stored sentiment columns."""
    return sentiment.with_default_symbol(sentiment.add_sentiment(articles, lexicon), default_symbol)


def score_news_to_table(articles: DataFrame, lexicon: DataFrame, table: str,
                        default_symbol: str = "AAPL") -> JobResult:
    """Score every article, tag it with ``default_symbol`` and replace the sentiment table."""
    n_read = count_articles(articles)
    log.info("read %d articles", n_read)
    if n_read == 0:
        return JobResult(0, None)
    n = overwrite(scored_table_rows(articles, lexicon, default_symbol), table)
    return JobResult(n, table)


def score_news_to_csv(articles: DataFrame, lexicon: DataFrame, folder: str) -> JobResult:
    """Score every article and write all article columns plus the score as CSV files."""
    n_read = count_articles(articles)
    log.info("read %d articles", n_read)
    if n_read == 0:
        return JobResult(0, None)
    csv_io.write_csv(sentiment.add_sentiment(articles, lexicon), folder)
    return JobResult(n_read, folder)


def read_scores_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Scored articles read back from ``score_news_to_csv`` output with the declared schema."""
    return csv_io.read_csv(spark, folder, schemas.SCORED_ARTICLES)


def show_basic_features(prices_df: DataFrame, scored: DataFrame, n: int = 20) -> DataFrame:
    """Compute the basic features, print the first ``n`` rows and return them."""
    f = features.basic_features(prices_df, scored)
    f.show(n)
    return f


def export_features(prices_df: DataFrame, scored: DataFrame, folder: str, extended: bool = True) -> DataFrame:
    """Write the basic or extended features as one CSV file (with header) into ``folder``,
    replacing earlier output there, and return the features."""
    f = (features.extended_features if extended else features.basic_features)(prices_df, scored)
    csv_io.write_csv(f, folder, single_file=True)
    return f


def read_features_csv(spark: SparkSession, folder: str, extended: bool = True) -> DataFrame:
    cols = features.EXTENDED_COLUMNS if extended else features.BASIC_COLUMNS
    ddl = ", ".join(f"{c} {'string' if c == 'SYMBOL' else 'double'}" for c in cols)
    return spark.read.schema(ddl).options(header="true", escape='"').csv(folder)


def reconcile_price_loads(responses: DataFrame, watchlist: DataFrame, stored_bars: DataFrame, table: str) -> DataFrame:
    """Compare what price loads should have stored with what is stored.

    Writes every landed version of the missing and different bars, with its KIND, to ``table``,
    from which they can be loaded again, and returns the counts per symbol and day.
    """
    landed = conform(prices.ingest_bars(responses, watchlist), schemas.STOCK_PRICES)
    compared = stored(prices.compare_loads(landed, stored_bars), "compared_bars")
    lost = compared.where(F.col("KIND").isin("missing", "different")).select("SYMBOL", "TS", "KIND", F.explode("VERSIONS").alias("_v"))
    n = overwrite(lost.select("SYMBOL", "TS", "_v.*", "KIND"), table)
    log.info("wrote %d versions of missing or different bars to %s", n, table)
    return prices.load_report(compared)


def refresh_feature_table(prices_df: DataFrame, scored: DataFrame, database: str) -> JobResult:
    """Load prices and scored news into a catalog database and keep the features there.

    Creates the database and its tables if they are missing, appends the price rows to
    ``stock_prices``, replaces ``news_articles_sentiment`` and then replaces
    ``stock_sentiment_features`` with the extended features of those two. An empty input leaves
    its table as it is. Returns the number of price rows inserted and the feature table's name.
    """
    spark = prices_df.sparkSession
    create_base_tables(spark, database)
    features_table = f"{database}.stock_sentiment_features"
    create_table_if_missing(spark, features_table, schemas.STOCK_SENTIMENT_FEATURES)
    n = 0 if prices_df.isEmpty() else append(conform(prices_df, schemas.STOCK_PRICES), f"{database}.stock_prices")
    log.info("inserted %d price rows into %s.stock_prices", n, database)
    if not scored.isEmpty():
        overwrite(conform(scored, schemas.NEWS_ARTICLES_SENTIMENT), f"{database}.news_articles_sentiment")
    overwrite(features.extended_features(load(spark, database, "stock_prices"), load(spark, database, "news_articles_sentiment")), features_table)
    return JobResult(n, features_table)


def write_training_set(clean_bars: DataFrame, scored: DataFrame, folder: str) -> None:
    """Write the training and test rows of short-term price models to a new ``folder``, where each
    lies in a folder of its own (``SPLIT=train``, ``SPLIT=test``) and can be read alone."""
    training_set.short_term_rows(clean_bars, scored).write.partitionBy("SPLIT").parquet(folder)
