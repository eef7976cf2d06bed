"""Per-symbol signals that stay right while prices and news stream in.

Bars and articles are kept in their newest version inside the checkpoint folder, in parts: bars by
day, articles by a hash of their URL. Each part also has sums per symbol. A batch replaces the
parts that it touches and their sums, then adds up the sums of the symbols that it affects;
no other history is read. Article texts are scored and tagged once, as they arrive, and not kept
beside the landed pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas
from tickwise.functions.columns import bar_return, nan_to_null
from tickwise.operators import analytics, news, prices, sentiment
from tickwise.sources.tables import merge_into, overwrite, stored, table_exists
from tickwise.streaming.jobs import _start, landed_searches, stream_source

ARTICLE_PARTS, SIGNAL_PARTS = 64, 16
VERSION = ["FETCHED_AT", "_fetch_id", "_page", "_position"]


def judged_articles(pages: DataFrame, active: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The newest version of each article (URL) on the pages that the paging rule takes, with the
    SYMBOLS that it mentions and its sentiment SCORE."""
    versions = stored(news.merge_articles(None, news.article_versions(pages)), "articles")
    tags = analytics.article_symbol_tags(versions, active).groupBy("URL").agg(F.collect_set("SYMBOL").alias("SYMBOLS"))
    return sentiment.add_sentiment(versions.select("URL", *VERSION, "CONTENT"), lexicon, out="SCORE").drop("CONTENT").join(tags, "URL", "left")


def newest_articles(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """One row per URL: the latest fetch, then the larger search and page, then the earlier position."""
    both = incoming if current is None else current.unionByName(incoming)
    version = F.struct(*VERSION[:3], -F.col("_position"))
    return both.groupBy("URL").agg(F.max_by(F.struct(*VERSION, "SYMBOLS", "SCORE"), version).alias("_newest")).select("URL", "_newest.*")


def latest_signals(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """The signal table with the rows of ``incoming`` in place of older ones."""
    return incoming if current is None else current.join(incoming.select("SYMBOL"), "SYMBOL", "left_anti").unionByName(incoming)


def _sum_parts(rows: DataFrame, parts: list[int], path: str, *sums: Column) -> None:
    """Replace the sums per symbol of the given parts."""
    if parts:
        (rows.where(F.col("_part").isin(parts)).groupBy("_part", "SYMBOL").agg(*sums).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(path))


def add_up(bar_sums: DataFrame, article_sums: DataFrame) -> DataFrame:
    """One row of signals per symbol with a bar, from the sums of all parts."""
    priced = bar_sums.groupBy("SYMBOL").agg(
        F.sum("bars").alias("BARS"), F.coalesce(F.try_divide(F.sum("total"), F.sum("returns")), F.lit(0.0)).alias("AVG_DAILY_RETURN"),
        F.max("best").alias("MAX_DAILY_RETURN"), F.min("worst").alias("MIN_DAILY_RETURN"),
        nan_to_null(F.max_by("last.CLOSE", "last.TS")).alias("LAST_CLOSE_PRICE"))
    told = article_sums.groupBy("SYMBOL").agg(F.sum("articles").alias("_n"), F.sum("score").alias("_score"))
    return priced.join(told, "SYMBOL", "left").select(
        *priced.columns, F.coalesce("_n", F.lit(0)).cast("bigint").alias("ARTICLES"), F.try_divide("_score", "_n").alias("AVG_SENTIMENT"))


def live_signals(spark: SparkSession, prices_landing: str, news_landing: str, watchlist: DataFrame, lexicon: DataFrame,
                 table: str, checkpoint: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep ``table`` at the signals of all price responses and news pages landed so far.

    One row per symbol with a bar: its number of bars, mean, best and worst bar return and last
    close, and the number and mean sentiment of the articles that mention it. Newer versions of
    bars and articles replace older ones without a trace, in whatever order they land. Articles are
    matched with the watchlist as it is when they arrive. A batch that is repeated after a stop
    ends in the same table. Read it with ``tickwise.sources.tables.read_merged``.
    """
    state = checkpoint.rstrip("/") + "/signals"
    bars, bar_sums, articles, article_sums = (f"{state}/{name}" for name in ("bars", "bar_sums", "articles", "article_sums"))
    kinds = {"response": schemas.PRICE_RESPONSES, "page": schemas.NEWS_PAGES}
    landed = [stream_source(spark, path, kinds[kind], max_files).select(F.struct("*").alias(kind))
              for path, kind in ((prices_landing, "response"), (news_landing, "page"))]

    def affected_symbols(new_bars: DataFrame, new_articles: DataFrame, batch_id: int) -> DataFrame:
        # noted before anything is replaced, since a repeated batch no longer sees the old versions
        path = f"{state}/affected/batch={batch_id}"
        if not table_exists(spark, path):
            mentions = new_articles.select("SYMBOLS")
            if table_exists(spark, articles):
                mentions = mentions.unionByName(spark.read.parquet(articles).join(new_articles, "URL", "left_semi").select("SYMBOLS"))
            symbols = new_bars.select("SYMBOL").unionByName(mentions.select(F.explode("SYMBOLS").alias("SYMBOL"))).distinct()
            overwrite(symbols.coalesce(1), path)  # a single file appears whole or not at all
        return spark.read.parquet(path)

    def batch(df: DataFrame, batch_id: int) -> None:
        new_bars = stored(prices.bars_with_version(df.where("response is not null").select("response.*")), "bars")
        searches = landed_searches(df.where("page is not null").select("page.*"), f"{state}/pages", batch_id)
        new_articles = stored(judged_articles(searches, prices.active_symbols(watchlist), lexicon), "judged_articles")
        affected = affected_symbols(new_bars, new_articles, batch_id)

        days = prices.merge_versions_into(new_bars, bars)
        if days:
            r = bar_return("OPEN", "CLOSE")
            _sum_parts(spark.read.parquet(bars), days, bar_sums, F.count(F.lit(1)).alias("bars"), F.count(r).alias("returns"), F.sum(r).alias("total"),
                       F.max(r).alias("best"), F.min(r).alias("worst"), F.max_by(F.struct("TS", "CLOSE"), "TS").alias("last"))
        parts = merge_into(new_articles, articles, F.pmod(F.xxhash64("URL"), F.lit(ARTICLE_PARTS)), newest_articles)
        if parts:
            # articles without a symbol keep a row, so that no part is left with its old sums
            mentions = spark.read.parquet(articles).select("_part", "SCORE", F.explode_outer("SYMBOLS").alias("SYMBOL"))
            _sum_parts(mentions, parts, article_sums, F.count(F.lit(1)).alias("articles"), F.sum("SCORE").alias("score"))
        if not table_exists(spark, bar_sums):
            return
        of_prices = spark.read.parquet(bar_sums).join(affected, "SYMBOL", "left_semi")
        of_news = (spark.read.parquet(article_sums) if table_exists(spark, article_sums)
                   else spark.createDataFrame([], "SYMBOL string, articles bigint, score double"))
        merge_into(add_up(of_prices, of_news.join(affected, "SYMBOL", "left_semi")), table,
                   F.pmod(F.xxhash64("SYMBOL"), F.lit(SIGNAL_PARTS)), latest_signals)

    return _start(landed[0].unionByName(landed[1], allowMissingColumns=True), checkpoint, batch, once=once)
