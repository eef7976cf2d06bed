"""Landed API responses: one envelope per HTTP response, as Parquet tables or JSON lines.

An envelope carries the request (symbol, or search and page), the fetch time, the HTTP status
(NULL when no response came) and the raw body text. Bodies stay text here; the operators
decode them with explicit schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickwise import schemas


def read_landed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read landed envelopes with an explicit schema, from Parquet or from JSON lines.

    Many landing files under one folder are one multi-file scan (their union, duplicates
    kept); malformed JSON lines become NULL rows rather than failing the job.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


def read_price_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, path, schemas.PRICE_RESPONSES, fmt)


def read_news_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, path, schemas.NEWS_PAGES, fmt)
