"""Mixing sources to target weights by pivotal rounding of copy counts.

A source's target gives each of its documents the same fractional number of copies. Whole
copies are certain; the fractions are settled in pairs. Two documents pass words of
expectation between them, in a random direction that is fair to both, until one of them is
taken fully or not at all. The other goes on to the next pair, first within small groups,
then among the groups' last documents, and so on up a tree. So a source's words stay at
their target but for the last document of all, and every document keeps its expected share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import WORD, saved

GROUP = 64  # documents that one reduction settles, on average
# Shares of a source above which documents are settled first, so that smaller ones can make
# up for what the larger ones' last rounding leaves.
STRATA = (1 / 16, 1 / 256, 0)


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], limit: float) -> DataFrame:
    """Add ``target`` to a table (source, source_size) with one row per source.

    The sources, by code point and NULL last, weigh ``weights`` in turn and share the total
    of all sizes. A target stops at ``limit`` times its source's size, and the excess goes to
    the others by weight until none is above. The table has a row per source of the mixture,
    so one task orders it.
    """
    every = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    t = sizes.withColumn("weight", F.get(every, (F.row_number().over(order) - 1) % len(weights)))
    most = F.col("source_size") * F.lit(float(limit))
    # sources reach their limit in the order of limit / weight
    upto = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(upto), F.lit(0.0))
    t = t.withColumn("full", most * F.sum("weight").over(onward) <= left * F.col("weight"))
    rest = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(F.when(F.col("full"), most)).over(everything), F.lit(0.0)))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return t.select("source", "source_size",
                    F.when(F.col("full"), most).otherwise(rest * F.col("weight") / open_weight).alias("target"))


def _coin(*values) -> Column:
    """A number from 0 up to 1 that depends on the values alone."""
    return F.xxhash64(*values).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def _settle(seed: int):
    """The pairing step: (settled so far, document in hand) and the next document."""
    def step(acc: Column, new: Column) -> Column:
        old = acc["hand"]
        up, down = F.least(old["size"] - old["words"], new["words"]), F.least(old["words"], new["size"] - new["words"])
        gains = _coin(F.lit(seed), old["id"], new["id"]) * (up + down) < down
        old_settles = F.when(gains, old["size"] - old["words"] <= new["words"]).otherwise(old["words"] <= new["size"] - new["words"])
        done = F.when(old_settles, F.struct(old["id"].alias("id"), old["size"].alias("size"), old["copies"].alias("copies"), gains.alias("taken"))) \
            .otherwise(F.struct(new["id"].alias("id"), new["size"].alias("size"), new["copies"].alias("copies"), (~gains).alias("taken")))
        words = F.when(old_settles & gains, new["words"] - (old["size"] - old["words"])) \
            .when(old_settles, new["words"] + old["words"]) \
            .when(gains, old["words"] + new["words"]).otherwise(old["words"] - (new["size"] - new["words"]))
        hand = F.when(old_settles, F.struct(new["id"].alias("id"), new["size"].alias("size"), new["copies"].alias("copies"), words.alias("words"))) \
            .otherwise(F.struct(old["id"].alias("id"), old["size"].alias("size"), old["copies"].alias("copies"), words.alias("words")))
        return F.struct(F.array_append(acc["done"], done).alias("done"), hand.alias("hand"))
    return step


def _round(rows: DataFrame, seed: int) -> DataFrame:
    """Settle rows (source, id, size, copies, words): ``words`` of each row's ``size`` are
    expected beyond its whole copies. Returns source, id, size and copies."""
    whole = rows.where("words <= 0 or words >= size")
    settled = [whole.select("source", "id", "size", (F.col("copies") + (F.col("words") > 0).cast("int")).alias("copies"))]
    rows, level = rows.where("words > 0 and words < size"), 0
    while True:
        counts = saved(rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")), "counts")
        most = counts.agg(F.max("n")).first()[0] or 0
        if not most:
            break
        groups = F.ceil(F.col("n") / GROUP)
        key = F.pmod(F.xxhash64(F.lit(seed + level), "id", "size"), groups)
        grouped = (rows.join(counts, rows["source"].eqNullSafe(counts["source"])).select(rows["source"], "id", "size", "copies", "words", key.alias("group"))
                   .groupBy("source", "group").agg(F.sort_array(F.collect_list(F.struct("id", "size", "copies", "words"))).alias("all")))
        kind = dict(grouped.select(F.col("all")[0].alias("x")).dtypes)["x"]
        done = kind.rsplit(",", 1)[0] + ",taken:boolean>"
        start = F.struct(F.array().cast(f"array<{done}>").alias("done"), F.col("all")[0].alias("hand"))
        folded = saved(grouped.select("source", F.aggregate(F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), start, _settle(seed + level)).alias("r")), "settled")
        settled.append(folded.select("source", F.inline("r.done")).select("source", "id", "size", (F.col("copies") + F.col("taken").cast("int")).alias("copies")))
        rows, level = folded.select("source", "r.hand.*"), level + 1
        if most <= GROUP:
            taken = _coin(F.lit(seed - 1), "id", "size") * F.col("size") < F.col("words")
            settled.append(rows.select("source", "id", "size", (F.col("copies") + taken.cast("int")).alias("copies")))
            break
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def mix_sources(docs: DataFrame, weights: Sequence[float], id: str = "doc_id", text: str = "text",
                source: str = "source", limit: float = 3, seed: int = 17) -> DataFrame:
    """How often a mixture takes each document, with targets as in ``source_targets``.

    Returns one row per row of ``docs``: id, source, size (words), source_size, target (of
    its source) and copies. ``copies`` never exceeds ``limit`` rounded up. NULL is a source
    of its own; NULL and empty texts have size 0 and no copies. Reruns agree, as every random
    choice is a hash of the documents' ids and sizes. Rows that share an id are settled each
    on its own. ``limit`` should be a whole number if no document may exceed it.
    """
    units = saved(docs.select(F.col(source).alias("source"), F.col(id).alias("id"), word_count(text).alias("size")), "sizes")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, limit), "targets")
    left = targets.select("source", "source_size", F.col("target").alias("open"), F.col("source_size").alias("size_left"))
    parts, upper = [units.where("size = 0").select("source", "id", "size", F.lit(0).alias("copies"))], None
    for level, share in enumerate(STRATA):
        stratum = (units.join(left.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                   .where(F.col("size") > F.col("source_size") * F.lit(float(share))))
        if upper is not None:
            stratum = stratum.where(F.col("size") <= F.col("source_size") * F.lit(float(upper)))
        factor = F.greatest(F.lit(0.0), F.least(F.lit(float(limit)), F.col("open") / F.col("size_left")))
        stratum = (stratum.withColumn("_factor", factor)
                   .select("source", "id", "size", F.floor("_factor").cast("int").alias("copies"),
                           ((F.col("_factor") - F.floor("_factor")) * F.col("size")).alias("words")))
        part = saved(_round(saved(stratum, "stratum"), seed + 100 * level), "copies")
        parts.append(part)
        used = part.groupBy(F.col("source").alias("_source")).agg(
            F.sum(F.col("copies") * F.col("size")).alias("_taken"), F.sum("size").alias("_size"))
        left = saved(left.join(used, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", (F.col("open") - F.coalesce("_taken", F.lit(0))).alias("open"),
            (F.col("size_left") - F.coalesce("_size", F.lit(0))).alias("size_left")), "left")
        upper = share
    plan = parts[0]
    for part in parts[1:]:
        plan = plan.unionByName(part)
    of = targets.withColumnRenamed("source", "_source")
    return (plan.join(of, F.col("source").eqNullSafe(F.col("_source")))
            .select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target", "copies"))


def take_copies(docs: DataFrame, plan: DataFrame, id: str = "doc_id") -> DataFrame:
    """``docs`` with every row repeated as often as ``plan`` (of ``mix_sources``) takes it.
    Rows that share an id follow one of their decisions."""
    copies = plan.select(F.col(id).alias("_id"), F.col("copies").alias("_copies")).dropDuplicates(["_id"]).where("_copies > 0")
    return (docs.join(copies, docs[id].eqNullSafe(copies["_id"]))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*[docs[c] for c in docs.columns]))
