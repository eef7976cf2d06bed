"""Reading and writing stored tables.

A table is given by the path of its Parquet files or by its name in Spark's catalog. Paths
hold a '/', names do not: ``/data/stock_prices.parquet`` and ``market.stock_prices``. Paths are
read with the explicit schema from ``tickwise.schemas``, so no job depends on type inference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas
from tickwise.session import scratch_path


def is_path(table: str) -> bool:
    """Whether a table, or a place that holds tables, is given by path and not by name."""
    return "/" in table


def table_path(folder: str, name: str) -> str:
    """Table ``name`` in a folder of ``<name>.parquet`` tables, or in a catalog schema."""
    return f"{folder.rstrip('/')}/{name}.parquet" if is_path(folder) else f"{folder}.{name}"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table by path or name, with an explicit schema if one is given."""
    if not is_path(path):
        return conform(spark.table(path), schema) if schema is not None else spark.table(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder or catalog schema, with its declared columns."""
    return read_table(spark, table_path(folder, name), schemas.TABLES.get(name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table of that name, or a readable one at that path, exists."""
    if not is_path(path):
        return spark.catalog.tableExists(path)
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def create_table_if_missing(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; True if created."""
    if table_exists(spark, path):
        return False
    _write(spark.createDataFrame([], schema).write.mode("append"), path)
    return True


def _write(writer: DataFrameWriter, table: str) -> None:
    writer.parquet(table) if is_path(table) else writer.saveAsTable(table, format="parquet")


def create_base_tables(spark: SparkSession, folder: str) -> list[str]:
    """Create the stored tables (prices, articles, scored articles) that are missing in a
    warehouse folder or catalog schema, and the schema itself; returns the names created."""
    if not is_path(folder):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {folder}")
    created = []
    for name in ("stock_prices", "news_articles", "news_articles_sentiment"):
        if create_table_if_missing(spark, table_path(folder, name), schemas.TABLES[name]):
            created.append(name)
    return created


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types; other columns drop."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append(df: DataFrame, path: str, one_file_per_task: bool = False, rows: int | None = None) -> int:
    """Append ``df`` to a table (path or name) and return the number of rows inserted.

    Without a known ``rows`` count, the count comes from an ``Observation`` on the write
    itself, so the input is read once. ``one_file_per_task`` keeps each task's rows in a
    single file whatever the session's records-per-file limit.
    """
    obs = None
    if rows is None:
        obs = Observation("appended")
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = df.write.mode("append")
    if one_file_per_task:
        writer = writer.option("maxRecordsPerFile", 0)
    _write(writer, path)
    return int(obs.get["rows"]) if obs is not None else rows


def overwrite(df: DataFrame, path: str) -> int:
    """Replace a table (path or name) with ``df`` and return the number of rows written."""
    obs = Observation("overwritten")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    _write(observed.write.mode("overwrite"), path)
    return int(obs.get["rows"])


def merge_into(incoming: DataFrame, path: str, part: Column, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> list[int]:
    """Merge versioned rows into the table at ``path``, which the first rows create.

    ``part`` deals rows into parts by their key, such as a day or a hash bucket; it must be a
    whole number and few of them may exist. Only parts that ``incoming`` touches are read,
    combined and replaced. ``combine`` must give the same table in any order of batches and
    for repeated ones, so a rerun after a stop is harmless. Returns the parts replaced.
    """
    spark = incoming.sparkSession
    staged = scratch_path(spark, "merge")
    incoming.withColumn("_part", part.cast("int")).write.parquet(staged)
    incoming = spark.read.parquet(staged)
    touched = [r["_part"] for r in incoming.select("_part").distinct().collect()]
    if not touched:
        return touched
    current = (spark.read.parquet(path).where(F.col("_part").isin(touched)).drop("_part")
               if table_exists(spark, path) else None)
    merged = combine(current, incoming.drop("_part")).withColumn("_part", part.cast("int"))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_part").parquet(path)
    return touched


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``merge_into`` keeps at ``path``; empty before the first row arrives."""
    return spark.read.parquet(path).drop("_part") if table_exists(spark, path) else spark.createDataFrame([], schema)


def stored(df: DataFrame, name: str = "staged") -> DataFrame:
    """Write ``df`` once to a new folder in the shared working folder and return that copy.

    It outlives executors, and counting it reads no more than file footers, so a job can test
    for empty input before it writes.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
