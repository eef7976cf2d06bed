"""Pieces shared by the training-data operators: saved intermediates and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import scratch_path

# One word: anything but blanks, tabs and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared working folder and return the stored copy.

    The copy outlives executors, is computed once however often it is read, and tells the
    planner its true size.
    """
    path = scratch_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def link_roots(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node that is not itself the smallest.

    ``links`` holds pairs of integer ids (hi, lo), in which hi > lo. Returns (node, root);
    nodes that are their group's smallest, or have no link, have no row.

    Every step hangs each node below its smallest smaller neighbour, hands the node's other
    links on to that neighbour, and lets nodes skip to their neighbour's own neighbour, so
    chains shrink by half. It ends when nothing moves. Each table of a step is stored, so
    both sides of each join are plain scans whose large keys Spark can split.
    """
    edges = saved(links.where("hi > lo").select("hi", "lo").distinct(), "links")
    while True:
        up = saved(edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root")), "roots")
        above = up.select(F.col("node").alias("_node"), F.col("root").alias("_above"))
        passed = (edges.join(up, F.col("hi") == F.col("node")).where("lo > root")
                  .select(F.col("lo").alias("hi"), F.col("root").alias("lo"), F.lit(1).alias("moved")))
        jumped = (up.join(above, F.col("root") == F.col("_node"), "left")
                  .select(F.col("node").alias("hi"), F.coalesce("_above", "root").alias("lo"),
                          F.col("_above").isNotNull().cast("int").alias("moved")))
        step = saved(passed.unionByName(jumped).groupBy("hi", "lo").agg(F.max("moved").alias("moved")), "links")
        if not step.agg(F.max("moved")).first()[0]:
            return up
        edges = step.select("hi", "lo")
