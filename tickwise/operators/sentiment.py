"""Lexicon sentiment scoring as a Spark job, plus scorer registration and symbol tagging.

The compound score follows the published rule-based method of Hutto and Gilbert (ICWSM 2014)
in the simplified form specified below; every constant is a parameter of ``ScoringRules``.

1. Split CONTENT on white space. Strip non-letter, non-digit characters from both ends of a
   token unless nothing would remain. Compare in lower case.
2. A token equal to a lexicon term gets its valence v, then
   (a) + 0.733 * sign(v) when the token is all upper-case letters and the text has a
       lower-case letter;
   (b) for a booster or dampener 1, 2 or 3 tokens earlier, + sign(v) * 0.293 * (1, 0.95, 0.9),
       negated for dampeners;
   (c) * -0.74 per negator among the 3 earlier tokens;
   (d) * 0.5 before the first 'but' and * 1.5 after it.
3. Sum to s rounded to 9 places; add sign(s) * 0.292 per '!' (at most 4);
   score = round(s / sqrt(s*s + 15), 4). NULL or empty content, or no match, scores 0.0.

Plan: each distinct text is keyed by its SHA-256 and scored once. Context (caps, boosters,
negators, 'but') is computed inside the row with higher-order array functions, so only the
lexicon lookup needs a join: the token array is exploded straight into a broadcast hash join
against the size-checked lexicon, and the per-text sum is a partial (map-side) aggregation.
Repeated texts collapse before any shuffle, and scores return to the rows by the text key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.functions.columns import content_key, stripped_tokens


@dataclass(frozen=True)
class ScoringRules:
    """Word lists and constants of the scoring method."""

    # Intensifiers that strengthen the next words' valence.
    boosters: tuple[str, ...] = ("very", "extremely", "sharply", "strongly")
    # Words that weaken it.
    dampeners: tuple[str, ...] = ("slightly", "somewhat", "marginally")
    # Words that flip it.
    negators: tuple[str, ...] = ("not", "never", "no")
    contrast_word: str = "but"
    caps_boost: float = 0.733
    booster_step: float = 0.293
    distance_factors: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation_step: float = 0.292
    max_exclamations: int = 4
    normaliser: float = 15.0
    sum_decimals: int = 9
    score_decimals: int = 4


DEFAULT_RULES = ScoringRules()


def _in_list(c: Column, words: tuple[str, ...]) -> Column:
    return F.coalesce(c.isin(*words), F.lit(False))


def _shifted(arr: Column, back: int) -> Column:
    """``arr`` moved ``back`` places later, NULL-padded at the start, same length."""
    padded = F.concat(F.array_repeat(F.lit(None).cast("string"), back), arr)
    return F.slice(padded, 1, F.size(arr))


def explode_tokens(texts: DataFrame, key: str, text: str, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """One row per token of each text: (key, _bang, _has_lower, _fc, _pos, _tok) where
    ``_tok`` holds the stripped token, its lower case and the three previous lower-case tokens.

    Per-text values (exclamations, a lower-case letter, the first contrast word) and the token
    arrays are computed once per text in a projection below the generator, so every array is
    built once, in linear time.
    """
    t = F.col(text)
    stage1 = texts.select(
        key, _exclamations(t, rules).alias("_bang"), t.rlike(r"\p{Ll}").alias("_has_lower"),
        stripped_tokens(t).alias("_stripped"))
    low = F.col("_low")
    # beside the generator, the contrast word would be searched again for every token
    stage2 = (stage1.withColumn("_low", F.transform("_stripped", F.lower))
              .withColumn("_fc", F.array_position(low, rules.contrast_word)))
    zipped = F.arrays_zip(F.col("_stripped").alias("stripped"), low.alias("low"),
                          _shifted(low, 1).alias("p1"), _shifted(low, 2).alias("p2"),
                          _shifted(low, 3).alias("p3"))
    return stage2.select(key, "_bang", "_has_lower", "_fc", F.posexplode(zipped).alias("_pos", "_tok"))


def _context_valence(v: Column, rules: ScoringRules) -> Column:
    """Valence of one matched token after caps, booster, negation and contrast rules."""
    tok = F.col("_tok")
    boost = F.lit(0.0)
    negs = F.lit(0)
    for back, factor in enumerate(rules.distance_factors, start=1):
        prev = tok[f"p{back}"]
        boost = boost + (F.when(_in_list(prev, rules.boosters), F.lit(rules.booster_step * factor))
                         .when(_in_list(prev, rules.dampeners), F.lit(-rules.booster_step * factor))
                         .otherwise(F.lit(0.0)))
        negs = negs + F.when(_in_list(prev, rules.negators), 1).otherwise(0)
    caps = F.col("_has_lower") & tok["stripped"].rlike(r"^\p{Lu}+$")
    pos = F.col("_pos") + 1
    fc = F.col("_fc")
    contrast = (F.when(fc == 0, F.lit(1.0))
                .when(pos < fc, F.lit(rules.before_contrast))
                .when(pos > fc, F.lit(rules.after_contrast))
                .otherwise(F.lit(1.0)))
    adjusted = v + F.signum(v) * (F.when(caps, rules.caps_boost).otherwise(0.0) + boost)
    return adjusted * F.pow(F.lit(rules.negation_factor), negs) * contrast


def _exclamations(text: Column, rules: ScoringRules) -> Column:
    n = F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))
    return F.least(n, F.lit(rules.max_exclamations))


def score_texts(texts: DataFrame, lexicon: DataFrame, rules: ScoringRules = DEFAULT_RULES,
                key: str = "_ck", text: str = "CONTENT") -> DataFrame:
    """Score distinct texts: ``texts`` has one row per ``key``; returns (key, _score)
    for the texts with at least one lexicon match (all others score 0.0)."""
    lex = lexicon.select(F.col("term").alias("_term"), F.col("valence").alias("_v"))
    tokens = explode_tokens(texts, key, text, rules)
    hits = tokens.join(lex, F.col("_tok.low") == F.col("_term"))
    summed = hits.groupBy(key).agg(F.sum(_context_valence(F.col("_v"), rules)).alias("_s"),
                                   F.max("_bang").alias("_bang"))
    s = F.round(F.col("_s"), rules.sum_decimals)
    s = s + F.signum(s) * rules.exclamation_step * F.col("_bang")
    score = F.round(s / F.sqrt(s * s + rules.normaliser), rules.score_decimals)
    return summed.select(key, score.alias("_score"))


def add_sentiment(articles: DataFrame, lexicon: DataFrame, rules: ScoringRules = DEFAULT_RULES,
                  text: str = "CONTENT", out: str = "SENTIMENT_SCORE") -> DataFrame:
    """Every input row, repeats kept, plus ``out``: the compound score of ``text``.

    NULL or empty text scores 0.0 without joining, so those rows never gather in one join
    partition. Distinct texts are found by a hash aggregation keyed on (key, text) and each
    is scored once; a hot repeated text is split by adaptive skew-join handling.
    """
    kept = [c for c in articles.columns if c != out]
    base = articles.select(*kept, F.col(text).alias("_text_in"))
    has_text = F.coalesce(F.length("_text_in") > 0, F.lit(False))
    keyed = base.where(has_text).withColumn("_ck", content_key(F.col("_text_in")))
    empty = base.where(~has_text).select(*kept, F.lit(0.0).alias(out))
    texts = keyed.select("_ck", F.col("_text_in").alias("_text")).distinct()
    scores = score_texts(texts, lexicon, rules, key="_ck", text="_text")
    joined = keyed.join(scores, "_ck", "left").select(*kept, F.coalesce(F.col("_score"), F.lit(0.0)).alias(out))
    return joined.unionByName(empty)


def lexicon_term_hits(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per lexicon term: matching tokens over all rows (repeats included) and rows matched."""
    keyed = articles.where(F.length("CONTENT") > 0).withColumn("_ck", content_key("CONTENT"))
    texts = keyed.groupBy("_ck").agg(F.any_value("CONTENT").alias("_text"), F.count(F.lit(1)).alias("_rows"))
    toks = (texts.select("_ck", "_rows", F.explode(stripped_tokens("_text")).alias("_t"))
            .select("_ck", "_rows", F.lower("_t").alias("term")))
    lex = lexicon.select("term")
    per_text = toks.join(lex, "term").groupBy("term", "_ck", "_rows").agg(F.count(F.lit(1)).alias("_n"))
    per_term = per_text.groupBy("term").agg(
        F.sum(F.col("_n") * F.col("_rows")).cast("bigint").alias("HITS"),
        F.sum("_rows").cast("bigint").alias("ARTICLES"))
    return (lexicon.join(per_term, "term", "left")
            .select("term", "valence", F.coalesce("HITS", F.lit(0)).cast("bigint").alias("HITS"),
                    F.coalesce("ARTICLES", F.lit(0)).cast("bigint").alias("ARTICLES")))


def guarded_scorer(scorer: Callable[[str], float | None]) -> Callable:
    """A vectorised scorer: 0.0 for NULL or empty text (``scorer`` is not called), and
    ``scorer(text)`` otherwise, text passed as is. Each distinct text in a batch is scored once."""
    import pandas as pd

    def score(texts):
        out = pd.Series(0.0, index=texts.index, dtype="float64")
        mask = texts.notna() & (texts.str.len() > 0)
        if mask.any():
            uniq = texts[mask].unique()
            table = {t: scorer(t) for t in uniq}
            out[mask] = texts[mask].map(table).astype("float64")
        return out

    return score


def register_scorer(spark: SparkSession, name: str, scorer: Callable[[str], float | None]):
    """Register the guarded scorer as a SQL function ``name`` and return the Column UDF."""
    fn = guarded_scorer(scorer)
    import pandas as pd

    def scored(texts: pd.Series) -> pd.Series:
        return fn(texts)

    scored.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    udf = F.pandas_udf(scored, T.DoubleType())
    spark.udf.register(name, udf)
    return udf


def score_with_function(articles: DataFrame, spark: SparkSession, name: str,
                        scorer: Callable[[str], float | None]) -> DataFrame:
    """Every row plus SENTIMENT_SCORE from a caller-supplied scorer registered as ``name``."""
    register_scorer(spark, name, scorer)
    return articles.withColumn("SENTIMENT_SCORE", F.call_function(name, F.col("CONTENT")))


def with_default_symbol(scored: DataFrame, default_symbol: str = "AAPL") -> DataFrame:
    """Shape scored articles to the five stored columns. A relation with no SYMBOL column gets
    ``default_symbol`` on every row; an existing SYMBOL column is kept as is, NULLs included."""
    if "SYMBOL" not in scored.columns:
        scored = scored.withColumn("SYMBOL", F.lit(default_symbol))
    return scored.select(
        F.col("TITLE").cast("string"), F.col("CONTENT").cast("string"),
        F.col("PUBLISHED_AT").cast("timestamp"), F.col("SYMBOL").cast("string"),
        F.col("SENTIMENT_SCORE").cast("double"))
