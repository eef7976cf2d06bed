"""Allow and block rules for web addresses.

A rule names a host and the start of a path, and holds for the host and all its subdomains.
Each address is expanded into the expressions that a rule could have (host suffixes joined
with path folders); these meet the rules in an equi-join on a short hash prefix. The full
digest and the rest of the path then confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str | Column) -> Column:
    """Host (with any port) between the first '://' and the path, query or fragment, its
    letters A-Z in lower case; empty without '://' or for NULL."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: str | Column) -> Column:
    """Path after the host, up to '?' or '#'; empty without '://' or for NULL."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _folder(path: Column) -> Column:
    """The path up to and with its last '/'."""
    return F.regexp_extract(path, r"^(?s:(.*/))", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def rule_table(spark, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path start) as a table for ``judge_urls``."""
    return spark.createDataFrame([tuple(r) for r in rules], "verdict string, host string, path string")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               broadcast_bytes: int = 32 << 20) -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rules`` has verdict, host and path (the start a path must have). The rule with the
    longest text (host and path) wins; among equally long ones the longer host, then 'block'.
    Without a fitting rule, rule is NULL and verdict is ``default``. Repeated rows stay, and
    columns of ``pages`` that carry one of the four new names are replaced.

    Expressions reach only as many host labels and folders as the deepest rule has, so long
    addresses cost no more and lose nothing. Rules whose measured text takes at most
    ``broadcast_bytes`` are broadcast, so pages are shuffled only once, by row; longer rule
    lists are joined by shuffling both sides on the hash prefix.
    """
    rules = rules.select(
        "verdict", F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"),
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule")).where("rule is not null").distinct()
    labels, folders, size = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split(_folder(F.col("rule_path")), "/"))),
        F.sum(F.octet_length("rule") * 2 + 150)).first()

    added = ("host", "path", "rule", "verdict")
    rows = pages.select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*[c for c in pages.columns if c not in added]).alias("_page"),
        host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    hosts = F.array(*[F.substring_index("host", ".", -n) for n in range(1, (labels or 1) + 1)])
    starts = F.array(F.lit(""), *[F.concat(F.substring_index("path", "/", n), F.lit("/")) for n in range(1, folders or 1)])
    asked = (rows.select("*", F.explode(F.array_distinct(hosts)).alias("_host"))
             .select("*", F.explode(F.array_distinct(starts)).alias("_folder"))
             .select("_row", "_page", "host", "path", _digest(F.col("_host"), F.col("_folder")).alias("_digest"))
             .withColumn("_short", F.substring("_digest", 1, 8)))
    keyed = (rules.withColumn("rule_digest", _digest(F.col("rule_host"), _folder(F.col("rule_path"))))
             .withColumn("rule_short", F.substring("rule_digest", 1, 8)))
    found = asked.join(F.broadcast(keyed) if (size or 0) <= broadcast_bytes else keyed,
                       (F.col("_short") == F.col("rule_short")) & (F.col("_digest") == F.col("rule_digest"))
                       & F.col("path").startswith(F.col("rule_path")), "left")
    rank = F.when(F.col("rule").isNotNull(), F.struct(
        F.length("rule").alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"))
    return (found.groupBy("_row").agg(F.max(rank).alias("_best"), *[F.any_value(c).alias(c) for c in ("_page", "host", "path")])
            .select("_page.*", "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))
