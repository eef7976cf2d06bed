"""Ranked search over stored articles, from a word index that grows with every load.

The index is a folder with two tables. ``postings`` has one row per article and word, in parts by
the word's hash, so a search reads only the parts of its terms. ``articles`` has one row per
article with its length. Both are split by load: a load that is repeated replaces its own rows
and leaves all others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import WORD_CHAR, content_key
from tickwise.sources.tables import stored, table_exists

PARTS = 64
INDEX_ARTICLES = "_id string, WORDS int, RAW string, TITLE string, URL string, load string"
INDEX_POSTINGS = "_id string, term string, times int, WORDS int, load string, part int"


def words(text: str | Column) -> Column:
    """Runs of letters and digits in a text, in lower case; none for NULL."""
    found = F.regexp_extract_all(F.lower(text), F.lit(WORD_CHAR + "+"), F.lit(0))
    return F.coalesce(found, F.array().cast("array<string>"))


def _part(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(PARTS)).cast("int")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)


def index_articles(articles: DataFrame, index: str, load: str) -> int:
    """Add the articles that no other load brought to the index; returns how many are new.

    Equal RAW texts are one article. ``load`` names the load, such as its date. The articles
    table is written last, and a posting counts only if its article is there.
    """
    spark = articles.sparkSession
    known = _read(spark, f"{index}/articles", INDEX_ARTICLES).where(F.col("load") != load).select("_id")
    fresh = articles.select("RAW", "TITLE", "DESCRIPTION", "CONTENT", "URL").distinct().withColumn("_id", content_key("RAW"))
    fresh = stored(fresh.join(known, "_id", "left_anti")
                   .withColumn("_words", F.concat(words("TITLE"), words("DESCRIPTION"), words("CONTENT")))
                   .select("_id", F.size("_words").alias("WORDS"), "RAW", "TITLE", "URL", "_words"), "new_articles")
    postings = (fresh.select("_id", "WORDS", F.explode("_words").alias("term")).groupBy("_id", "WORDS", "term")
                .agg(F.count(F.lit(1)).cast("int").alias("times")).withColumn("load", F.lit(load)).withColumn("part", _part("term")))
    replace = lambda df, name, *by: (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                                     .partitionBy(*by).parquet(f"{index}/{name}"))
    replace(postings.repartition("part"), "postings", "load", "part")
    replace(fresh.drop("_words").withColumn("load", F.lit(load)), "articles", "load")
    return fresh.count()


def search_articles(spark: SparkSession, index: str, searches: list[str], k: int = 20, ignored: tuple[str, ...] = ("or",)) -> DataFrame:
    """The ``k`` best articles for each search text, ties at the cut kept.

    Any of a search's words may match. Articles are ranked by BM25 (k1 1.2, b 0.75): rare
    words count for more, repeated ones and long articles for less. Returns QUERY, RANK, SCORE, RAW,
    TITLE and URL.
    """
    articles = _read(spark, f"{index}/articles", INDEX_ARTICLES)
    total, mean = articles.agg(F.count(F.lit(1)), F.avg("WORDS")).first()
    asked = spark.createDataFrame([(q,) for q in sorted(set(searches))], "QUERY string")
    terms = (asked.select("QUERY", F.explode(F.array_distinct(words("QUERY"))).alias("term"))
             .where(~F.col("term").isin(*ignored)).withColumn("part", _part("term")))
    parts = [r["part"] for r in terms.select("part").distinct().collect()]  # no more than PARTS
    hits = (_read(spark, f"{index}/postings", INDEX_POSTINGS).where(F.col("part").isin(parts))
            .join(F.broadcast(terms.select("term").distinct()), "term", "left_semi")
            .join(articles.select("_id", "load"), ["_id", "load"], "left_semi"))
    have = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    times, length = F.col("times"), F.col("WORDS") / F.lit(mean)
    weight = rarity * 2.2 * times / (times + 1.2 * (0.25 + 0.75 * length))
    scores = (hits.join(F.broadcast(terms.select("QUERY", "term").join(have, "term")), "term")
              .groupBy("QUERY", "_id").agg(F.round(F.sum(weight), 9).alias("SCORE")))
    # each task keeps only its own best before the rows of a search meet
    best = scores.withColumn("RANK", F.rank().over(Window.partitionBy("QUERY").orderBy(F.desc("SCORE")))).where(F.col("RANK") <= k)
    return best.join(articles, "_id").select("QUERY", F.col("RANK").cast("int").alias("RANK"), "SCORE", "RAW", "TITLE", "URL")
