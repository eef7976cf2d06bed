"""Exact top-k search with a vector-approximation file.

Every vector is stored as a cell of a grid, one byte for each component. All queries scan the
cells, in blocks of bounded size, and learn bounds on every inner product. Exact vectors are read
only for pairs that can still be among the best: first those with the highest bounds, then
those whose bound reaches the k-th best product found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved

VECTORS, QUERIES = 4096, 1024  # rows of a block on average
LEVELS = 256  # cells in each dimension


def usable(rows: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers."""
    x = F.col("vector")
    return rows.select(F.col("id").cast("bigint").alias("id"), x.cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))


def grid_of(vectors: DataFrame) -> DataFrame:
    """For each length of vectors (size), where every dimension's cells start (low) and their width."""
    spans = vectors.select(F.size("vector").alias("size"), F.posexplode("vector").alias("_at", "_x")).groupBy("size", "_at").agg(
        F.min("_x").alias("low"), F.max("_x").alias("high"))
    ordered = F.array_sort(F.collect_list(F.struct("_at", "low", ((F.col("high") - F.col("low")) / LEVELS).alias("width"))))
    return spans.groupBy("size").agg(ordered.alias("_grid")).select("size", F.col("_grid.low").alias("low"), F.col("_grid.width").alias("width"))


def bounds_in_block(cells: np.ndarray, ids: np.ndarray, weights: np.ndarray, bases: np.ndarray, query_ids: np.ndarray, k: int):
    """Positions (query, vector) that can be among a query's ``k`` best of the block, with the lower
    and upper bound of their products. A cell reaches one width up from its start."""
    start = weights @ cells.T + bases[:, None]
    slack = 1e-9 * (LEVELS * np.abs(weights).sum(1) + np.abs(bases)) + 1e-9  # covers rounding
    lower = start + (np.minimum(weights, 0).sum(1) - slack)[:, None]
    upper = start + (np.maximum(weights, 0).sum(1) + slack)[:, None]
    own = query_ids[:, None] == ids
    lower[own | ~np.isfinite(lower)] = -np.inf  # products may leave the range of numbers
    upper[~np.isfinite(upper)] = np.inf
    needed = np.partition(lower, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(weights), -np.inf)
    q, v = np.nonzero((upper >= needed[:, None]) & ~own)
    return q, v, lower[q, v], upper[q, v]


def possible_pairs(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Scan the cells of ``vectors``: (query_id, id, upper) of all pairs that the bounds leave."""
    grid = saved(grid_of(vectors), "grid")
    level = lambda x, g: F.when(g["width"] > 0, F.least(F.floor((x - g["low"]) / g["width"]), F.lit(LEVELS - 1))).otherwise(0).cast("int")
    sized = lambda rows: rows.withColumn("size", F.size("vector")).join(grid, "size")
    cell = F.unhex(F.array_join(F.zip_with("vector", F.arrays_zip("low", "width"), lambda x, g: F.lpad(F.hex(level(x, g)), 2, "0")), ""))
    cells = saved(sized(vectors).select("id", "size", cell.alias("cell")), "cells")
    # the product with a cell's start is base + weights * cell
    base = F.aggregate(F.zip_with("vector", "low", lambda x, low: x * low), F.lit(0.0), lambda a, b: a + b)
    asked = sized(queries).select("id", "size", F.zip_with("vector", "width", lambda x, w: x * w).alias("weights"), base.alias("base"))
    across, down = (max(1, -(-rows.count() // size)) for rows, size in ((cells, VECTORS), (queries, QUERIES)))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64(F.lit(own), "id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    blocks = dealt(cells, "across", across, "down", down).unionByName(dealt(asked, "down", down, "across", across), allowMissingColumns=True)

    def scan(table: pa.Table) -> pa.Table:
        held, asks = (table.filter(pc.is_valid(table[c])) for c in ("cell", "weights"))
        ids, query_ids = held["id"].to_numpy(), asks["id"].to_numpy()
        grid_cells = np.frombuffer(b"".join(held["cell"].to_pylist()), np.uint8).reshape(len(ids), -1) if len(ids) else np.zeros((0, 0))
        if not len(ids) or not len(query_ids):
            q, v, lower, upper = np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0)
        else:
            weights = asks["weights"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(query_ids), -1)
            q, v, lower, upper = bounds_in_block(grid_cells.astype(float), ids, weights, asks["base"].to_numpy(), query_ids, k)
        return pa.table({"query_id": query_ids[q], "id": ids[v], "lower": lower, "upper": upper})

    left = saved(blocks.groupBy("across", "down", "size").applyInArrow(scan, "query_id bigint, id bigint, lower double, upper double"), "bounds")
    return reaching(left, left, "lower", k)


def reaching(pairs: DataFrame, known: DataFrame, value: str, k: int) -> DataFrame:
    """Pairs whose upper bound reaches the k-th highest ``value`` of their query among ``known``."""
    best = known.withColumn("_rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(value)))).where(F.col("_rank") <= k)
    needed = best.groupBy("query_id").agg(F.min(value).alias("_needed"), F.count(F.lit(1)).alias("_found"))
    return pairs.join(needed, "query_id").where((F.col("_found") < k) | (F.col("upper") >= F.col("_needed"))).select("query_id", "id", "upper")


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, its own id aside.

    Both tables have id (bigint) and vector (array of numbers). Returns query_id, rank (from
    1), id and score (double); fewer rows if there are fewer vectors. Ties go to smaller ids.
    Rows whose id or vector is NULL, or whose vector holds NULL or non-finite components,
    take no part, nor do empty vectors, and only equally long ones meet. Repeated rows count
    each. Products of whole numbers are exact up
    to 2 ** 53.
    """
    # of equal vectors only the k + 1 smallest ids can be among the best, one of them being the query's own
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    vectors = saved(usable(vectors).withColumn("_copy", copies).where(F.col("_copy") <= k + 1).drop("_copy"), "vectors")
    queries = saved(usable(queries), "queries")
    possible = possible_pairs(queries, vectors, k).groupBy("query_id", "id").agg(F.max("upper").alias("upper"))  # rows may share an id
    pairs = saved(possible.withColumn(
        "order", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("upper"), "id"))), "pairs")
    asked = queries.select(F.col("id").alias("query_id"), F.col("vector").alias("_query"))
    product = F.aggregate(F.zip_with("_query", "vector", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    read = lambda some: some.join(vectors, "id").join(asked, "query_id").select("query_id", "id", product.alias("score"))
    first = saved(read(pairs.where(F.col("order") <= 2 * k)), "first")
    rest = read(reaching(pairs.where(F.col("order") > 2 * k), first, "score", k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
