"""CSV sinks and their reader.

Files carry one header line. NULL is an empty unquoted field and an empty string is a quoted
empty field, so both survive a round trip. Fields with commas, quotes, line breaks or
surrounding spaces are quoted, with quotes doubled inside; the writer's default trimming of
leading and trailing white space is turned off so text reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Instants are written as ISO-8601 with microseconds and an explicit offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

# An unquoted empty field reads as NULL and a quoted one as an empty string: the reader's
# NULL marker is a text that never occurs, so only the parser's own empty-field value maps
# to NULL.
_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV files under the folder ``path``, replacing earlier output there.

    ``single_file`` gathers the rows into one file. It is meant for small results such as
    per-symbol features; it adds one shuffle to a single partition and keeps every upstream
    stage parallel (unlike ``coalesce(1)``, which would pull the aggregation into one task).
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by ``write_csv`` back with a declared schema (no inference)."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
