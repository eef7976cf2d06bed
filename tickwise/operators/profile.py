"""Column profiles of stored tables: counts, NULLs, distinct values, ranges and lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = ("table_name string, column_name string, ROWS bigint, NULLS bigint, DISTINCT_VALUES bigint, "
                  "MIN_VALUE double, MAX_VALUE double, MEAN_VALUE double, MIN_LENGTH bigint, MAX_LENGTH bigint")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: rows, NULLs (NaN counts as NULL), exact distinct count of
    the remaining values, numeric min, max and mean, and string lengths in code points.

    All measures of all columns come from a single aggregation over the table; the per-column
    rows are then produced by exploding an array of structs.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    specs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, T.NumericType)
        fractional = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        value = F.when(~F.isnan(c), c) if fractional else c
        aggs.append(F.count(value).alias(f"_nn{i}"))
        # a digest stands for a long text, so counting shuffles no texts
        short = F.when(F.length(c) > 64, F.sha2(c, 256)).otherwise(c) if isinstance(f.dataType, T.StringType) else value
        aggs.append(F.count_distinct(short).alias(f"_d{i}"))
        if numeric:
            v = value.cast("double")
            aggs += [F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}"), F.avg(v).alias(f"_avg{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs += [F.min(F.length(c)).cast("bigint").alias(f"_lmin{i}"),
                     F.max(F.length(c)).cast("bigint").alias(f"_lmax{i}")]
        specs.append((i, f.name, numeric, isinstance(f.dataType, T.StringType)))
    one = df.agg(*aggs)
    none_d = F.lit(None).cast("double")
    none_l = F.lit(None).cast("bigint")
    rows = [F.struct(
        F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"),
        F.col("_rows").alias("ROWS"), (F.col("_rows") - F.col(f"_nn{i}")).alias("NULLS"),
        F.col(f"_d{i}").alias("DISTINCT_VALUES"),
        (F.col(f"_min{i}") if num else none_d).alias("MIN_VALUE"),
        (F.col(f"_max{i}") if num else none_d).alias("MAX_VALUE"),
        (F.col(f"_avg{i}") if num else none_d).alias("MEAN_VALUE"),
        (F.col(f"_lmin{i}") if st else none_l).alias("MIN_LENGTH"),
        (F.col(f"_lmax{i}") if st else none_l).alias("MAX_LENGTH")) for i, name, num, st in specs]
    return one.select(F.explode(F.array(*rows)).alias("_p")).select("_p.*")


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, stacked."""
    out = None
    for name, df in tables.items():
        p = profile_table(df, name)
        out = p if out is None else out.unionByName(p)
    return out
