"""All-pairs return correlation and the connected groups of highly correlated symbols.

Pairs are computed as a blocked matrix product rather than a join on the day: symbols are
hashed into blocks, each task receives the returns of two blocks, lays them out as dense
day-by-symbol matrices and computes every pair's sums with numpy. A day never fans out into
all of its pairs, and each task's memory is bounded by (days x block size).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.common import cut_lineage

PAIR_SCHEMA = "SYMBOL_A string, SYMBOL_B string, DAYS bigint, CORRELATION double"


def _pair_block(pdf: pd.DataFrame, min_days: int) -> pd.DataFrame:
    blk_a, blk_b = int(pdf["_ba"].iloc[0]), int(pdf["_bb"].iloc[0])
    wide = pdf.pivot_table(index="DAY", columns="SYMBOL", values="RETURN", aggfunc="first")
    syms = pd.Series(wide.columns)
    block_of = pdf.drop_duplicates("SYMBOL").set_index("SYMBOL")["_blk"]
    cols_a = [s for s in syms if block_of[s] == blk_a]
    cols_b = [s for s in syms if block_of[s] == blk_b]
    out = []
    xb = wide[cols_b].to_numpy(dtype="float64") if cols_b else np.empty((len(wide), 0))
    mb = ~np.isnan(xb)
    for sa in cols_a:
        xa = wide[sa].to_numpy(dtype="float64")[:, None]
        mask = mb & ~np.isnan(xa)
        n = mask.sum(axis=0)
        order_ok = np.array([sa < sb if blk_a == blk_b else True for sb in cols_b], dtype=bool)
        keep = (n >= min_days) & order_ok
        if not keep.any():
            continue
        a = np.where(mask, xa, 0.0)
        b = np.where(mask, xb, 0.0)
        with np.errstate(divide="ignore", invalid="ignore"):
            ma = a.sum(0) / n
            mb_ = b.sum(0) / n
            da = np.where(mask, xa - ma, 0.0)
            db = np.where(mask, xb - mb_, 0.0)
            sxy = (da * db).sum(0)
            sxx = (da * da).sum(0)
            syy = (db * db).sum(0)
            const_a = np.where(mask, xa, -np.inf).max(0) == np.where(mask, xa, np.inf).min(0)
            const_b = np.where(mask, xb, -np.inf).max(0) == np.where(mask, xb, np.inf).min(0)
            corr = sxy / np.sqrt(sxx * syy)
        corr = np.where(const_a | const_b, np.nan, np.clip(corr, -1.0, 1.0))
        for j in np.nonzero(keep)[0]:
            lo, hi = (sa, cols_b[j]) if sa < cols_b[j] else (cols_b[j], sa)
            out.append((lo, hi, int(n[j]), None if np.isnan(corr[j]) else float(corr[j])))
    return pd.DataFrame(out, columns=["SYMBOL_A", "SYMBOL_B", "DAYS", "CORRELATION"])


def return_correlation_pairs(returns: DataFrame, min_days: int = 20, block_size: int = 256) -> DataFrame:
    """Pearson correlation of RETURN over common DAYs for every symbol pair A < B with at least
    ``min_days`` common days; NULL when either series is constant over those days.

    Symbols are hashed into about (symbols / block_size) blocks, giving one task per pair of
    blocks; only the symbol count reaches the driver.
    """
    r = (returns.where(F.col("RETURN").isNotNull() & F.col("SYMBOL").isNotNull())
         .select("SYMBOL", "DAY", "RETURN"))
    n_symbols = r.select("SYMBOL").distinct().count()
    blocks = max(1, -(-n_symbols // block_size))
    r = (r
         .withColumn("_blk", F.pmod(F.xxhash64("SYMBOL"), F.lit(blocks)).cast("int")))
    # each row goes to the tasks of every block pair containing its block
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")
    rep = r.select("*", other)
    rep = rep.select("SYMBOL", "DAY", "RETURN", "_blk",
                     F.least("_blk", "_other").alias("_ba"), F.greatest("_blk", "_other").alias("_bb"))
    return rep.groupBy("_ba", "_bb").applyInPandas(lambda p: _pair_block(p, min_days), PAIR_SCHEMA)


def connected_groups(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (A, B) edges.

    Returns (SYMBOL, GROUP_ID, GROUP_SIZE) where GROUP_ID is the component's smallest vertex.
    Every round each vertex takes the smallest label among itself and its neighbours, then
    the label of the vertex that its label names, so labels cross long chains in few rounds.
    It ends when no label changes. Each round is stored in the shared checkpoint folder.
    """
    e = edges.select(F.col("A").alias("src"), F.col("B").alias("dst"))
    e = cut_lineage(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = cut_lineage(e.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")))
    changed = True
    while changed:
        offers = e.join(labels, e.src == labels.v).select(F.col("dst").alias("v"), "label")
        near = cut_lineage(labels.unionByName(offers).groupBy("v").agg(F.min("label").alias("label")))
        of_label = near.select(F.col("v").alias("_v"), F.col("label").alias("_label"))
        new = cut_lineage(near.join(of_label, F.col("label") == F.col("_v")).select("v", F.col("_label").alias("label")))
        changed = not new.join(labels.withColumnRenamed("label", "_old"), "v").where(F.col("label") != F.col("_old")).isEmpty()
        labels = new
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return labels.join(sizes, "label").select(F.col("v").alias("SYMBOL"), F.col("label").alias("GROUP_ID"), "GROUP_SIZE")


def correlated_symbol_groups(pairs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Components of the graph linking symbols whose correlation is at least ``threshold``."""
    edges = pairs.where(F.col("CORRELATION") >= threshold).select(F.col("SYMBOL_A").alias("A"), F.col("SYMBOL_B").alias("B"))
    return connected_groups(edges)
