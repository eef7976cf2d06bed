"""Article-text analytics: duplicate and near-duplicate content, heavy-hitter terms,
approximate counts and reproducible samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import split_tokens, strip_token
from tickwise.operators.correlation import connected_groups
from tickwise.operators.news import ARTICLE_COLUMNS
from tickwise.sources.tables import stored


def content_key_normalised(c: str = "CONTENT"):
    """CONTENT with ends trimmed, white-space runs collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), r"\s+", " "))


def duplicate_content_groups(articles: DataFrame) -> DataFrame:
    """Groups of distinct articles (RAW) whose content matches apart from case and spacing."""
    a = (articles.where(F.col("CONTENT").isNotNull()).withColumn("CONTENT_KEY", content_key_normalised())
         .where(F.col("CONTENT_KEY") != ""))
    per_raw = a.groupBy("CONTENT_KEY", "RAW", F.col("SOURCE").alias("_src")).agg(F.min("PUBLISHED_AT").alias("_pub"))
    return (per_raw.groupBy("CONTENT_KEY").agg(
        F.count(F.lit(1)).alias("ARTICLES"), F.countDistinct("_src").alias("SOURCES"),
        F.min("_pub").alias("FIRST_PUBLISHED")).where(F.col("ARTICLES") >= 2))


def article_tokens(articles: DataFrame) -> DataFrame:
    """Lower-cased stripped tokens of CONTENT over all rows, repeats included."""
    return articles.select(F.explode(F.transform(split_tokens(F.col("CONTENT")), strip_token)).alias("_t")) \
        .select(F.lower("_t").alias("TERM"))


def frequent_terms(articles: DataFrame, support: float = 0.001) -> DataFrame:
    """Terms whose share of all tokens exceeds ``support``, with their counts.

    Counting is a partial (map-side) aggregation per term followed by one shuffle of the
    per-partition term counts. The counts are exact, so every error bound on the estimate
    holds; only the token total (one number) reaches the driver to set the threshold.
    """
    counts = article_tokens(articles).groupBy("TERM").agg(F.count(F.lit(1)).alias("ESTIMATE"))
    total = counts.agg(F.sum("ESTIMATE")).first()[0] or 0
    return counts.where(F.col("ESTIMATE") > F.lit(support * total)).select("TERM", "ESTIMATE")


def approx_distinct_authors(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per outlet: exact row count and a HyperLogLog++ estimate of distinct authors.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the estimate well
    inside 5% of the exact count.
    """
    return articles.groupBy("SOURCE").agg(
        F.count(F.lit(1)).alias("ROWS"), F.approx_count_distinct("AUTHOR", rsd).alias("AUTHORS_APPROX"))


def approx_return_quantiles(returns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol: return count and approximate 5th, 50th and 95th percentiles.

    ``percentile_approx`` with accuracy 10000 has a rank error of at most 1/10000, inside the
    1% allowed, and returns actual observed values.
    """
    r = returns.where(F.col("DAILY_RETURN").isNotNull())
    q = F.percentile_approx("DAILY_RETURN", [0.05, 0.5, 0.95], accuracy)
    return (r.groupBy("SYMBOL").agg(F.count(F.lit(1)).alias("RETURNS"), q.alias("_q"))
            .select("SYMBOL", "RETURNS", F.col("_q")[0].alias("P05"), F.col("_q")[1].alias("P50"),
                    F.col("_q")[2].alias("P95")))


def stratified_article_sample(articles: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Distinct articles, each kept independently with probability ``fraction``.

    The coin is a hash of (seed, RAW), so the sample is reproducible whatever the partitioning,
    and is independent within every outlet stratum.
    """
    u = (F.xxhash64(F.lit(seed), F.col("RAW")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    # the coin depends on RAW alone, so copies of an article agree; sampling before the
    # de-duplication shuffles only the kept tenth
    return articles.where(u < fraction).select(*ARTICLE_COLUMNS).distinct()


def shingles(tokens: str = "_toks", size: int = 3):
    """Distinct runs of ``size`` consecutive tokens of an array column of tokens.

    The runs are built by zipping ``size`` shifted slices of the array, so the per-element
    function only sees its own element and every slice is taken once per row (a lambda that
    referred to the whole array would make the optimiser rebuild it for every element).
    """
    toks = F.col(tokens)
    n = F.size(toks)
    m = n - size + 1
    parts = [F.slice(toks, j + 1, m).alias(f"p{j}") for j in range(size)]
    runs = F.transform(F.arrays_zip(*parts), lambda z: F.concat_ws(" ", *[z[f"p{j}"] for j in range(size)]))
    return F.when(n >= size, F.array_distinct(runs))


def alike_contents(articles: DataFrame, threshold: float = 0.8, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare the contents of distinct articles by the Jaccard similarity of their 3-token shingles.

    Articles with equal tokens count as one text. Returns the articles (RAW, ``keep``, text,
    shingles: NULL below 3 tokens), the texts with shingles (text, copies), and all pairs of texts (text_a <
    text_b) whose SIMILARITY is at least ``threshold``. Two sets this similar share at least one
    of their rarest shingles: of n shingles, the n - ceil(threshold * n) + 1 rarest are enough.
    So texts meet on those alone, common phrases bring none together, and no pair is missed.
    Shingles are compared by their 64-bit hashes.
    """
    tokens = split_tokens(F.lower(F.col("CONTENT")))
    members = stored(articles.select("RAW", *keep, "CONTENT").distinct().select("RAW", *keep, tokens.alias("_toks")).select(
        "RAW", *keep, F.sha2(F.concat_ws(" ", "_toks"), 256).alias("text"),
        F.transform(shingles("_toks"), lambda s: F.xxhash64(s)).alias("shingles")), "shingles")
    texts = stored(members.where("shingles is not null").groupBy("text").agg(
        F.any_value("shingles").alias("shingles"), F.count(F.lit(1)).alias("copies")), "texts")
    each = texts.select("text", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    rarity = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"))
    rarest = F.row_number().over(Window.partitionBy("text").orderBy("holders", "shingle"))
    rare = stored(each.join(rarity, "shingle").withColumn("_rank", rarest).where(F.col("_rank") <= F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1)
                  .where("holders > 1").select("text", "n", "shingle"), "rare")
    a, b = (rare.select("shingle", F.col("text").alias(f"text_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    met = (a.join(b, "shingle").where((F.col("text_a") < F.col("text_b")) & (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * threshold - 1e-9))
           .select("text_a", "text_b").distinct())
    sets = [texts.select(F.col("text").alias(f"text_{x}"), F.col("shingles").alias(f"_{x}")) for x in "ab"]
    both = F.size(F.array_intersect("_a", "_b"))
    alike = stored(met.join(sets[0], "text_a").join(sets[1], "text_b")
                   .select("text_a", "text_b", (both / (F.size("_a") + F.size("_b") - both)).alias("SIMILARITY"))
                   .where(F.col("SIMILARITY") >= threshold), "alike")
    return members, texts, alike


def near_duplicate_articles(articles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of distinct articles (RAW_A < RAW_B) whose 3-token shingle sets have a Jaccard
    similarity of at least ``threshold``, with the exact similarity."""
    members, texts, alike = alike_contents(articles, threshold)
    pairs = (alike.unionByName(alike.select(F.col("text_b").alias("text_a"), F.col("text_a").alias("text_b"), "SIMILARITY"))
             .unionByName(texts.where("copies > 1").select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(1.0).alias("SIMILARITY"))))
    named = [members.select(F.col("text").alias(f"text_{x.lower()}"), F.col("RAW").alias(f"RAW_{x}")) for x in "AB"]
    return (pairs.join(named[0], "text_a").join(named[1], "text_b").where("RAW_A < RAW_B")
            .select("RAW_A", "RAW_B", "SIMILARITY"))


def news_stories(articles: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every distinct article with its story: the articles that copies, and copies of copies, link.

    Copies have contents of at least ``threshold`` similarity; an article too short to compare is
    a story of its own. FIRST_RAW and FIRST_SOURCE name the story's earliest article (without a
    time last, then by RAW), ARTICLES counts the story's articles, and DELAY_SECONDS is how
    much later the row's own appeared. Equal texts are linked once, however many outlets
    carry them, and no story is gathered into one task.
    """
    members, _, alike = alike_contents(articles, threshold, keep=["SOURCE", "PUBLISHED_AT"])
    linked = connected_groups(alike.select(F.col("text_a").alias("A"), F.col("text_b").alias("B"))).select(
        F.col("SYMBOL").alias("text"), F.col("GROUP_ID").alias("_group"))
    own = F.concat(F.lit("article "), F.sha2("RAW", 256))
    story = F.when(F.col("shingles").isNull(), own).otherwise(F.coalesce("_group", "text"))
    rows = members.join(linked, "text", "left").select("RAW", "SOURCE", "PUBLISHED_AT", story.alias("_story"))
    first = F.min(F.struct(F.col("PUBLISHED_AT").isNull().alias("_undated"), "PUBLISHED_AT", "RAW", "SOURCE")).alias("_first")
    stories = rows.groupBy("_story").agg(first, F.count(F.lit(1)).alias("ARTICLES"))
    delay = (F.unix_micros("PUBLISHED_AT") - F.unix_micros("_first.PUBLISHED_AT")) / 1e6
    return rows.join(stories, "_story").select("RAW", "SOURCE", "PUBLISHED_AT", F.col("_first.RAW").alias("FIRST_RAW"),
                                               F.col("_first.SOURCE").alias("FIRST_SOURCE"), "ARTICLES", delay.alias("DELAY_SECONDS"))
