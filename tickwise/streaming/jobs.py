"""Continuous versions of the ingest, scoring, bar and feature jobs.

Every job reads a growing landing table as a file stream, keeps its progress (and any
operator state) in a checkpoint folder and writes through ``foreachBatch`` or the file sink.
Writes are exactly-once across restarts: ``foreachBatch`` writers reuse the lineage-based
appends of ``tickwise.plans.incremental`` (a replayed batch finds its inputs committed and
writes nothing), and the file sink commits each batch atomically through its own log.
``run_available`` processes everything landed so far and stops, which suits scheduled runs;
the same query objects run continuously with a processing-time trigger instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickwise import schemas
from tickwise.functions.columns import bar_return, nan_to_null
from tickwise.operators import bars as bar_ops
from tickwise.operators import prices
from tickwise.operators.analytics import exchange_time
from tickwise.plans import incremental
from tickwise.sources.tables import append, conform, create_table_if_missing, overwrite, read_table, stored, table_exists


def stream_source(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a landing folder, or over one landed file (read through a glob that
    matches only that file, since a stream source lists a folder or a pattern)."""
    target = path.rstrip("/")
    names = [f.rsplit("/", 1)[-1] for f in spark.read.schema(schema).parquet(target).inputFiles()]
    if names == [target.rsplit("/", 1)[-1]]:
        target = target[:-1] + "[" + target[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(target)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything landed and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, batch_fn=None, sink: str | None = None,
           mode: str = "append", once: bool = True) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").start(sink)


# ---- ingest and scoring -----------------------------------------------------------------

def price_ingest(spark: SparkSession, landing: str, watchlist: DataFrame, table: str, checkpoint: str,
                 once: bool = True) -> StreamingQuery:
    """Append bars of landed price responses as they arrive; each response id counts once,
    even when it lands again in a later batch or a batch is replayed after a restart."""
    src = stream_source(spark, landing, schemas.PRICE_RESPONSES)

    def batch(df: DataFrame, _: int) -> None:
        incremental.ingest_prices_incremental(spark, df, watchlist, table)

    return _start(src, checkpoint, batch, once=once)


def news_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str, max_pages: int = 2,
                language: str = "en", once: bool = True) -> StreamingQuery:
    """Append articles of landed news pages once the paging rule takes them.

    Pages of one search may land in any order and batch, so landed pages are kept inside the
    checkpoint folder. Each batch judges the rule anew for its own searches only, and appends
    pages not yet committed.
    """
    src = stream_source(spark, landing, schemas.NEWS_PAGES)

    def batch(df: DataFrame, batch_id: int) -> None:
        searches = landed_searches(df, checkpoint.rstrip("/") + "/landed_pages", batch_id)
        incremental.ingest_news_incremental(spark, searches, table, max_pages, language)

    return _start(src, checkpoint, batch, once=once)


def landed_searches(pages: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Keep a batch of landed news pages in ``folder`` and return all pages that landed so far for
    the batch's searches. A repeated batch replaces its own pages. Search ids grow with time,
    so their range lets the scan skip files of older searches."""
    spark = pages.sparkSession
    overwrite(pages.distinct(), f"{folder}/batch={batch_id}")
    landed = spark.read.schema(schemas.NEWS_PAGES).parquet(folder)
    asked = landed.where(F.col("batch") == batch_id).select("fetch_id")
    first, last = asked.agg(F.min("fetch_id"), F.max("fetch_id")).first()
    return conform(landed.where(F.col("fetch_id").between(first, last)).join(asked.distinct(), "fetch_id", "left_semi"), schemas.NEWS_PAGES)


def article_scoring(spark: SparkSession, articles_folder: str, lexicon: DataFrame, table: str,
                    checkpoint: str, default_symbol: str = "AAPL", once: bool = True) -> StreamingQuery:
    """Score article rows as their files are appended and append them to the sentiment
    table; each input file is scored once across batches and restarts."""
    src = stream_source(spark, articles_folder, schemas.NEWS_ARTICLES).select(
        "*", F.col("_metadata.file_path").alias("_source_file"))

    def batch(df: DataFrame, _: int) -> None:
        incremental.score_rows_incremental(spark, df, lexicon, table, default_symbol)

    return _start(src, checkpoint, batch, once=once)


# ---- bars from the trade-print stream -------------------------------------------------------

def kept_prints(ticks: DataFrame, lateness_minutes: int = 10, minutes: int = 5) -> DataFrame:
    """Prints with a price, tagged with their window, that arrive in time for it."""
    return (ticks.where(F.col("price").isNotNull())
            .withColumn("_w", bar_ops.window_start("ts", minutes))
            .where(F.col("received_at") <= F.col("_w") + F.expr(f"INTERVAL {minutes + lateness_minutes} MINUTES")))


def bars_from_tick_stream(ticks: DataFrame, lateness_minutes: int = 10, minutes: int = 5, volumes: bool = True) -> DataFrame:
    """Final OHLCV bars per (symbol, window) from a stream of prints in arrival order.

    A print is late, and dropped, when it arrives after its window's end plus the lateness
    L. Each kept print carries its window's closing time C = start + bar + L, and the
    watermark follows C with a delay of bar + L. In arrival order this never closes a window
    early: once a print of a window closing after C + bar + L has arrived, the clock has
    passed C, so every print that may still count for the window at C has arrived. The
    aggregation is Spark's own streaming aggregate (JVM-side, state in the checkpoint), in
    append mode, so each window is emitted exactly once.

    Replayed prints count once in VOLUME and TRADES, for which the ids of recent prints are kept.
    Prices are the same however often a print comes, so without ``volumes`` these two columns are
    left out, no ids are kept, and prints are combined by window where they are read.
    """
    delay = minutes + lateness_minutes
    kept = (kept_prints(ticks, lateness_minutes, minutes)
            .withColumn("_close", (F.col("_w") + F.expr(f"INTERVAL {delay} MINUTES")).cast("timestamp"))
            .withWatermark("_close", f"{delay} minutes"))
    if volumes:
        kept = kept.dropDuplicatesWithinWatermark(["trade_id"])
    order = F.struct("ts", "trade_id")
    return (kept.groupBy("symbol", "_w", "_close").agg(
        F.min_by("price", order).alias("OPEN"), F.max("price").alias("HIGH"), F.min("price").alias("LOW"),
        F.max_by("price", order).alias("CLOSE"), F.sum(F.coalesce("size", F.lit(0))).cast("bigint").alias("VOLUME"),
        F.count(F.lit(1)).alias("TRADES"))
        .select("symbol", F.col("_w").alias("TS"), "OPEN", "HIGH", "LOW", "CLOSE", *(["VOLUME", "TRADES"] if volumes else [])))


BAR_TABLE = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("TS", T.TimestampNTZType()),
                          T.StructField("OPEN", T.DoubleType()), T.StructField("HIGH", T.DoubleType()),
                          T.StructField("LOW", T.DoubleType()), T.StructField("CLOSE", T.DoubleType()),
                          T.StructField("VOLUME", T.LongType()), T.StructField("TRADES", T.LongType())])


def _append_new_bars(spark: SparkSession, new_bars: DataFrame, table: str) -> None:
    existing = incremental.read_with_lineage(spark, table, BAR_TABLE, [])
    if existing is not None:
        new_bars = new_bars.join(existing.select("symbol", "TS"), ["symbol", "TS"], "left_anti")
    if not new_bars.isEmpty():
        append(new_bars.repartition("symbol", "TS"), table, one_file_per_task=True)


def tick_bars(spark: SparkSession, landing: str, table: str, checkpoint: str, lateness_minutes: int = 10,
              once: bool = True) -> StreamingQuery:
    """Append each finished bar once to the bar table; replayed batches find their windows
    already written and add nothing."""
    src = stream_source(spark, landing, schemas.PRICE_TICKS)

    def batch(df: DataFrame, _: int) -> None:
        _append_new_bars(spark, df, table)

    return _start(bars_from_tick_stream(src, lateness_minutes), checkpoint, batch, once=once)


def close_tick_bars(spark: SparkSession, ticks: DataFrame, table: str, lateness_minutes: int = 10) -> None:
    """End of input: every window still open is final, so append the windows the stream has
    not emitted yet, computed from the same kept prints.

    The missing windows are found by key first. Mostly they are the last few, so only prints
    from the first missing window to the last one are read in full and built into bars.
    """
    kept = kept_prints(ticks, lateness_minutes)
    missing = kept.select("symbol", F.col("_w").alias("TS")).distinct()
    existing = incremental.read_with_lineage(spark, table, BAR_TABLE, [])
    if existing is not None:
        missing = missing.join(existing.select("symbol", "TS"), ["symbol", "TS"], "left_anti")
    first, last = missing.agg(F.min("TS").cast("string"), F.max("TS").cast("string")).first()
    if first is None:
        return
    span = kept.where(f"ts >= timestamp_ntz'{first}' and ts < timestamp_ntz'{last}' + interval 5 minutes")
    _append_new_bars(spark, bar_ops.bars_from_ticks(span.drop("_w")), table)


# ---- alerts on moves after news ---------------------------------------------------------------

ALERT_TABLE = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("TS", T.TimestampNTZType()),
                            T.StructField("MOVE", T.DoubleType()), T.StructField("ARTICLES", T.LongType()),
                            T.StructField("AVG_SENTIMENT", T.DoubleType())])


def moves_after_news(moved: DataFrame, scored: DataFrame, lookback_minutes: int = 60) -> DataFrame:
    """Bars (symbol, TS, MOVE) that have news of their symbol in the ``lookback_minutes`` up to TS, with
    the number of distinct news rows and the mean of their scores.

    Bars and news meet on the symbol and a slot of that length: a bar looks into the slot of
    its own time and the one before, so no symbol's news is compared with all its bars.
    """
    span = F.expr(f"INTERVAL {int(lookback_minutes)} MINUTES")
    slot = lambda ts: F.floor(F.expr(f"timestampdiff(MINUTE, timestamp_ntz'1970-01-01', {ts})") / int(lookback_minutes))
    asked = moved.withColumn("_slot", F.explode(F.array(slot("TS"), slot("TS") - 1)))
    news = (scored.where("SYMBOL is not null and PUBLISHED_AT is not null").withColumnRenamed("SYMBOL", "symbol")
            .withColumn("_at", exchange_time("PUBLISHED_AT")).withColumn("_slot", slot("_at")))
    # texts are compared only for news of the bars' own slots
    near = news.join(asked.select("symbol", "_slot").distinct(), ["symbol", "_slot"], "left_semi").distinct()
    found = near.select("symbol", "_slot", "_at", nan_to_null("SENTIMENT_SCORE").alias("_score")).join(asked, ["symbol", "_slot"])
    return (found.where((F.col("_at") > F.col("TS") - span) & (F.col("_at") <= F.col("TS")))
            .groupBy("symbol", "TS", "MOVE").agg(F.count(F.lit(1)).alias("ARTICLES"), F.avg("_score").alias("AVG_SENTIMENT")))


def end_tick_feed(spark: SparkSession, checkpoint: str, at: datetime) -> None:
    """Tell ``news_move_alerts`` that all prints of windows before ``at`` (exchange time, some time
    after the close) have arrived, so that its next batch can finish the last windows."""
    marker = (0, None, at, 1.0, 0, at)
    spark.createDataFrame([marker], schemas.PRICE_TICKS).write.mode("append").parquet(checkpoint.rstrip("/") + "/feed_ends")


def news_move_alerts(spark: SparkSession, landing: str, news: str, table: str, checkpoint: str, move: float = 0.005,
                     lookback_minutes: int = 60, lateness_minutes: int = 10, once: bool = True) -> StreamingQuery:
    """Append an alert for every finished 5-minute bar that moves by ``move`` or more, up or down,
    within ``lookback_minutes`` after news about its symbol.

    Prints stream from ``landing``; ``news`` is the stored table of scored articles, read anew for
    each batch. Bars with a print far off the others (half or twice the price) give no alert.
    Every batch owns a folder of ``table``. One that is repeated after a stop writes its folder
    again, so no alert is lost or doubled, and earlier alerts are never read.
    """
    ends = checkpoint.rstrip("/") + "/feed_ends"
    create_table_if_missing(spark, ends, schemas.PRICE_TICKS)
    ticks = stream_source(spark, landing, schemas.PRICE_TICKS).unionByName(stream_source(spark, ends, schemas.PRICE_TICKS))
    ratio = F.col("CLOSE") / F.col("OPEN")
    moved = (bars_from_tick_stream(ticks, lateness_minutes, volumes=False).where("OPEN > 0")
             .where((F.abs(ratio - 1) >= move) & ratio.between(0.5, 2.0)).select("symbol", "TS", (ratio - 1).alias("MOVE")))

    def batch(df: DataFrame, batch_id: int) -> None:
        # Markers have no symbol. They are dropped only here, as Spark would move this filter
        # before the watermark, which a marker must reach to finish the last windows.
        bars = stored(df.where("symbol is not null"), "moved_bars")  # reading the stream's state twice would repeat its work
        first, last = bars.agg(F.min("TS"), F.max("TS")).first()
        if first is None:
            return
        # a day more on either side covers every time zone, and lets the scan skip older files
        recent = read_table(spark, news, schemas.NEWS_ARTICLES_SENTIMENT).where(F.col("PUBLISHED_AT").between(
            *[F.lit(t.replace(tzinfo=timezone.utc)) for t in (first - timedelta(days=1, minutes=lookback_minutes), last + timedelta(days=1))]))
        overwrite(moves_after_news(bars, recent, lookback_minutes), f"{table.rstrip('/')}/batch={batch_id}")

    return _start(moved, checkpoint, batch, once=once)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """All alerts written so far; none before the first batch with one."""
    return conform(spark.read.schema(ALERT_TABLE).parquet(table), ALERT_TABLE) if table_exists(spark, table) else spark.createDataFrame([], ALERT_TABLE)


# ---- continuously maintained per-symbol tables ----------------------------------------------

def symbol_sentiment(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Per-symbol mean sentiment and row count over everything seen, replaced after each batch."""
    src = stream_source(spark, landing, schemas.NEWS_ARTICLES_SENTIMENT)
    agg = src.groupBy("SYMBOL").agg(F.avg("SENTIMENT_SCORE").alias("_avg"), F.count(F.lit(1)).alias("ARTICLES"))

    def batch(df: DataFrame, _: int) -> None:
        overwrite(df.select("SYMBOL", F.coalesce("_avg", F.lit(0.0)).alias("AVG_SENTIMENT"), "ARTICLES"), table)

    return _start(agg, checkpoint, batch, mode="complete", once=once)


def extended_features(spark: SparkSession, prices_landing: str, sentiment_landing: str, table: str,
                      checkpoint: str, once: bool = True) -> StreamingQuery:
    """The extended per-symbol features over all bars and scored rows seen so far.

    Both streams are unioned into one per-symbol aggregation (the two sides cannot be joined
    as separate streaming aggregates); each batch publishes the symbols that have bars.
    """
    p = stream_source(spark, prices_landing, schemas.STOCK_PRICES).select(
        "SYMBOL", F.lit(1).alias("_kind"), bar_return("OPEN", "CLOSE").alias("_ret"), "TS", "CLOSE",
        F.lit(None).cast("double").alias("_score"))
    s = stream_source(spark, sentiment_landing, schemas.NEWS_ARTICLES_SENTIMENT).select(
        "SYMBOL", F.lit(2).alias("_kind"), F.lit(None).cast("double").alias("_ret"),
        F.lit(None).cast("timestamp_ntz").alias("TS"), F.lit(None).cast("double").alias("CLOSE"),
        F.col("SENTIMENT_SCORE").alias("_score"))
    agg = p.unionByName(s).groupBy("SYMBOL").agg(
        F.max(F.when(F.col("_kind") == 1, True)).alias("_priced"),
        F.max(F.when(F.col("_kind") == 2, True)).alias("_news"),
        F.avg("_ret").alias("_avg_ret"), F.max("_ret").alias("MAX_DAILY_RETURN"), F.min("_ret").alias("MIN_DAILY_RETURN"),
        F.max_by("CLOSE", "TS").alias("_last"), F.avg("_score").alias("_avg_score"))

    def batch(df: DataFrame, _: int) -> None:
        out = df.where("_priced").select(
            "SYMBOL", F.coalesce("_avg_ret", F.lit(0.0)).alias("AVG_DAILY_RETURN"), "MAX_DAILY_RETURN",
            "MIN_DAILY_RETURN", F.when(~F.isnan("_last"), F.col("_last")).alias("LAST_CLOSE_PRICE"),
            F.when(F.col("_news"), F.coalesce("_avg_score", F.lit(0.0))).alias("AVG_SENTIMENT"))
        overwrite(out, table)

    return _start(agg, checkpoint, batch, mode="complete", once=once)


def merge_price_bars(spark: SparkSession, landing: str, table: str, checkpoint: str,
                     once: bool = True) -> StreamingQuery:
    """Merge landed responses' bars into the current-bars table as they arrive.

    Each batch replaces the days that its bars touch. The newest (fetched_at, response_id)
    wins, so replayed batches change nothing and late-landing older responses never win.
    """
    src = stream_source(spark, landing, schemas.PRICE_RESPONSES)
    return _start(src, checkpoint, lambda df, _: prices.merge_bars_into(df, table), once=once)


def read_appended(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return conform(spark.read.schema(schema).parquet(table), schema)
