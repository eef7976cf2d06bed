"""Named queries over a folder of tables for the training-data operators.

Each takes (session, folder of <table>.parquet), reads its whole table and returns the
operator's result, with digests in place of long values where a comparison needs no more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (exact_topk, html_text, language_id, lattice_dedup, mixing, packing, phrase_dedup, quality,
                          simhash_dedup, toxicity, url_rules)
from tickwise.sources.tables import table_path

# Words of sources, in the order of their names, share the mixture by these weights in turn.
SOURCE_WEIGHTS = (5, 2, 1)
# A score from here on counts as label 1.
LABEL_FROM = 0.3
URL_RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/"))


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = _read(spark, folder, "pages").select("page_id", "url", "html")
    texts = html_text.extract_text(pages, html_text.fit_labeller())
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of all sources takes from every document."""
    plan = mixing.mix_sources(_read(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents' tokens in sequences of at most 2048."""
    return packing.pack_documents(_read(spark, folder, "documents"), tokenizer_file())


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of 0.93 or more."""
    groups = lattice_dedup.near_duplicates(_read(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _classified(scores: DataFrame, held_out) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= LABEL_FROM).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from the fit."""
    docs = _read(spark, folder, "documents")
    held_out = lambda id: F.crc32(id.cast("string")) % 4 == 2
    labels = _read(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("id"))))
    return _classified(toxicity.score_toxicity(docs, model), held_out)


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's address."""
    pages = _read(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES)).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product, in 256ths, for every 50th one."""
    # rounding down turns non-finite numbers into whole ones, so they are judged before
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _read(spark, folder, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    found = exact_topk.exact_top_k(vectors.where("id % 50 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("bigint").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from the fit."""
    docs = _read(spark, folder, "documents")
    held_out = lambda id: F.crc32(id.cast("string")) % 5 == 0
    labels = _read(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    stats = quality.document_statistics(docs)
    return _classified(quality.score_quality(stats, quality.fit_quality(stats, labels.where(~held_out(F.col("id"))))), held_out)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    groups = simhash_dedup.simhash_groups(_read(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that an earlier document holds."""
    return phrase_dedup.remove_repeats(_read(spark, folder, "documents")).drop("kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the labelled documents is held out from the fit."""
    docs = _read(spark, folder, "documents")
    held_out = lambda id: F.crc32(id.cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, language_id.fit_languages(docs.where(~held_out(F.col("doc_id")))))
    return found.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")
