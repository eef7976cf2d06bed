"""From raw documents to packed training sequences, in five stored stages.

Each stage takes (session, documents so far, folder of tables) and returns what it keeps. Its
result is written as Parquet and read again for the next one. The first stage numbers the rows in
``_row``, by which the next two tell them apart without storing copies of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import saved
from tickwise.llm.mixing import mix_sources, take_copies
from tickwise.llm.packing import pack_documents
from tickwise.llm.phrase_dedup import remove_repeats
from tickwise.llm.quality import document_statistics, fit_quality, score_quality
from tickwise.llm.queries import LABEL_FROM, SOURCE_WEIGHTS, tokenizer_file
from tickwise.llm.simhash_dedup import simhash_groups
from tickwise.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from all labels."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    stats = document_statistics(docs)
    rejected = saved(score_quality(stats, fit_quality(stats, labels)).where(F.col("score") < LABEL_FROM).select("id"), "rejected")
    return docs.join(rejected, docs["doc_id"] == rejected["id"], "left_anti").withColumn("_row", F.monotonically_increasing_id())


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row in ``_row``, so that documents without an id, or with the
    same one, are still told apart. It is a stored copy if an earlier stage didn't number them."""
    return docs if "_row" in docs.columns else saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates."""
    rows = numbered(docs)
    groups = simhash_groups(rows, id="_row", shingle=4, distance=4)
    others = saved(groups.where("_row > component_id").select(F.col("_row").alias("_other")), "others")
    return rows.join(others, F.col("_row") == F.col("_other"), "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents without any other words go.
    Shortened texts have one blank between words, all others stay as they are."""
    rows = numbered(docs)
    cut = remove_repeats(rows, id="_row").where("n_removed > 0").select(F.col("_row").alias("_cut"), F.col("kept").alias("_kept"))
    text = F.coalesce("_kept", "text")
    changed = {"text": text, "n_chars": F.when(F.col("_kept").isNotNull(), F.length("_kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)}
    return (rows.join(cut, F.col("_row") == F.col("_cut"), "left").where("_kept is null or _kept <> ''")
            .select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns]))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mixture of sources does."""
    rows = numbered(docs.drop("_row"))  # its choices follow the numbers of the rows that are left
    return take_copies(rows, mix_sources(rows, SOURCE_WEIGHTS, id="_row"), id="_row").drop("_row")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the tokens of all documents out in sequences of at most 2048."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("quality classifier", keep_good), ("SimHash near-dedup", keep_one_of_each), ("substring dedup", cut_repeats),
          ("mixing sources to target weights", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
