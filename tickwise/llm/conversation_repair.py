"""Repair of damaged conversations by a generalised LR parser over the grammar of roles.

    talk -> (nothing) | pairs | system pairs        pairs -> pair | pairs pair        pair -> user assistant

The parser follows all ways to repair a conversation at once. Their stacks share their lower
parts, and where two ways reach the same stack only the cheaper one goes on; ties go to the
audit that comes first in ASCII order. An audit names the edits in order: K keeps a turn, R
gives it the other role, D deletes it and I inserts an empty turn.

A conversation reaches the parser as one letter a turn, so its texts never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import saved

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
# The cheapest stack can follow any other after two inserted and two deleted turns, so a stack
# that costs this much more never wins.
HOPELESS = 2 * (INSERT_COST + DELETE_COST)
ROLES = {"s": "system", "u": "user", "a": "assistant"}
FAULTS = ("", "blank", "duplicate", "truncated")
SPACE = " \t\n\x0b\x0c\r"
BLOCK = 1024  # turns whose letters are joined first
BATCH = 20_000  # rows that a task hands on at once

# The parser's table: shifts by role, reductions (symbols taken, symbol put) and moves after them.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (4, "u"): 2, (5, "u"): 2, (2, "a"): 6}
REDUCE = {6: (2, "pair"), 3: (1, "pairs"), 7: (2, "pairs")}
GOTO = {(0, "pair"): 3, (1, "pair"): 3, (4, "pair"): 7, (5, "pair"): 7, (0, "pairs"): 4, (1, "pairs"): 5}
COMPLETE = {0, 4, 5}
START = (0, None)


@lru_cache(None)
def push(stack: tuple, role: str) -> tuple | None:
    """The stack after one more turn, reduced as far as possible; None if the grammar forbids it."""
    state = SHIFT.get((stack[0], role))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        taken, symbol = REDUCE[stack[0]]
        for _ in range(taken):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


@lru_cache(None)
def after_inserts(stack: tuple) -> dict[tuple, str]:
    """Every stack that inserted turns can lead to, with the fewest roles that do."""
    found, new = {stack: ""}, [stack]
    while new:
        new = [(after, found[before] + role) for before in new for role in "ua"
               if (after := push(before, role)) and after not in found]
        found.update(new)
        new = [after for after, _ in new]
    return found


@lru_cache(200_000)
def advance(tops: tuple, role: str, fault: str) -> tuple[tuple, int, dict]:
    """Read one turn with all stacks. ``tops`` holds (stack, cost above the cheapest, rank of its
    audit). Returns the new tops, what the cheapest got dearer, and for each new stack the one
    it came from, the inserted roles, the edit and the turn's new role."""
    best = {}
    for stack, cost, rank in tops:
        for ready, inserted in after_inserts(stack).items():
            edits = [("D", DELETE_COST, ready, None)]
            if fault in ("", "truncated"):
                extra = TRUNCATED_COST if fault else 0
                edits += [("K", extra, push(ready, role), None)]
                edits += [("R", extra + REROLE_COST, push(ready, r), r) for r in "ua"]
            for edit, price, after, new_role in edits:
                way = (cost + price + INSERT_COST * len(inserted), rank, "I" * len(inserted) + edit, stack, inserted, new_role)
                if after and (after not in best or way[:3] < best[after][:3]):
                    best[after] = way
    least = min(way[0] for way in best.values())
    best = {stack: way for stack, way in best.items() if way[0] - least <= HOPELESS}
    # an audit ends with a turn's own edit, so none is the start of another and ranks can stand for them
    ranks = {audit: i for i, audit in enumerate(sorted({way[1:3] for way in best.values()}))}
    tops = tuple(sorted(((stack, way[0] - least, ranks[way[1:3]]) for stack, way in best.items()), key=repr))
    return tops, least, {stack: (way[3], way[4], way[2][-1], way[5]) for stack, way in best.items()}


@dataclass
class Repair:
    """The cheapest repair: its cost, and per turn the roles inserted before it, its edit and its new role."""

    cost: int
    edits: list[tuple[str, str, str | None]]
    inserted_last: str

    @property
    def audit(self) -> str:
        return "".join("I" * len(before) + edit for before, edit, _ in self.edits) + "I" * len(self.inserted_last)


def repair(turns: list[tuple[str, str]]) -> Repair:
    """Cheapest repair of a conversation given as (role initial, fault) of its turns."""
    tops, cost, trail = ((START, 0, 0),), 0, []
    for role, fault in turns:
        tops, dearer, back = advance(tops, role, fault)
        cost += dearer
        trail.append(back)
    ends = [(above + INSERT_COST * len(roles), rank, len(roles), roles, stack) for stack, above, rank in tops
            for after, roles in after_inserts(stack).items() if after[0] in COMPLETE]
    above, _, _, inserted_last, stack = min(ends, key=lambda end: end[:3])
    edits = []
    for back in reversed(trail):
        stack, *edit = back[stack]
        edits.append(tuple(edit))
    return Repair(cost + above, edits[::-1], inserted_last)


def _turn(letter: str) -> tuple[str, str]:
    """(role initial, fault) from the letter that stands for a turn."""
    code = int(letter, 16)
    return "sua?"[code // 4], FAULTS[code % 4]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every turn of the repaired conversations, and one (without a place) for
    every conversation's figures."""
    names = ["place", "nth", "edit", "new_role", "cost", "audit", *FAULTS[1:], "illegal"]
    types = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.string()] + [pa.int64()] * 4
    for batch in batches:
        rows, ids = [], []

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            out = pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids)), *columns], [batch.schema.names[0], *names])
            rows.clear(), ids.clear()
            return out

        for i, blocks in enumerate(batch.column(1).to_pylist()):
            turns = [_turn(letter) for block in blocks for letter in block["letters"]]
            places = (block["first"] + k for block in blocks for k in range(len(block["letters"])))
            found = repair(turns)
            faults = [fault for _, fault in turns]
            illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
            rows.append((None, None, None, None, found.cost, found.audit, *map(faults.count, FAULTS[1:]), illegal))
            ids.append(i)
            place = None
            for place, (before, edit, role) in zip(places, found.edits):
                here = [("I", r) for r in before] + [(edit, role)] * (edit != "D")
                for nth, (e, r) in enumerate(here):
                    rows.append((place, nth, e, ROLES.get(r), *[None] * 6))
                    ids.append(i)
                if len(rows) >= BATCH:
                    yield flush()
            for nth, r in enumerate(found.inserted_last):
                rows.append((place, 100 + nth, "I", ROLES[r], *[None] * 6))
                ids.append(i)
        if rows:
            yield flush()


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations and repair them at the least cost.

    Returns two tables. The first has one row per conversation: its id, ``gaps`` (numbers
    missing between its first and last turn), the turns that are ``blank``, ``duplicate`` (role
    and text as in an earlier turn) or ``truncated`` (no full stop, question or exclamation mark
    at the end), where the first that applies counts, ``illegal`` (neighbours whose roles don't
    follow each other), ``cost`` and ``audit``. The second has the repaired turns: id, ``place``
    and ``nth`` (their order), ``edit``, role and text.

    Blank and duplicate turns are deleted. A truncated one stays only where deleting it would
    cost more. A role counts by its first letter. Turns without a number come first; equal
    numbers are ordered by role and text. A NULL role or text counts as one blank, a NULL id is
    an id of its own, repeated rows are duplicates, and an empty table gives empty results.
    Further columns take no part.
    """
    blank = F.lit(" ")
    plain = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"),
                         F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))
    # neighbours share a partition or lie in the next one, so these row numbers follow the order
    ordered = saved(plain.repartitionByRange("id", "turn", "role", F.substring("text", 1, 50))
                    .sortWithinPartitions("id", "turn", "role", "text")
                    .withColumn("place", F.monotonically_increasing_id()), "turns")

    end = F.rtrim("text", F.lit(SPACE))
    initial = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    said = F.md5(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("-")), F.lit("\n"), F.length("role"), F.lit("\n"), "role", "text"))
    marks = ordered.select("id", "place", initial.alias("initial"), said.alias("said"), (end == "").alias("blank"),
                           (~F.substring(end, -1, 1).isin(".", "?", "!")).alias("truncated"))
    repeated = (marks.groupBy("said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
                .where("times > 1").select("said", "first"))
    fault = F.when(F.col("blank"), 1).when(F.col("place") > F.col("first"), 2).when(F.col("truncated"), 3).otherwise(0)
    letter = F.lower(F.hex((F.col("initial") * 4 + fault).cast("bigint")))
    in_order = lambda first, letters: F.sort_array(F.collect_list(F.struct(first, letters)))
    blocks = (marks.join(repeated, "said", "left").withColumn("letter", letter)
              .groupBy("id", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.min("place").alias("first"), in_order("place", "letter").alias("letters"))
              .select("id", "first", F.array_join(F.col("letters.letter"), "").alias("letters")))
    talks = blocks.groupBy("id").agg(in_order("first", "letters").alias("blocks"))
    kind = ordered.schema["id"].dataType.simpleString()
    parsed = saved(talks.mapInArrow(_parse, f"id {kind}, place long, nth int, edit string, new_role string, cost long, "
                                            "audit string, blank long, duplicate long, truncated long, illegal long"), "repairs")

    spans = (ordered.groupBy("id", "turn").agg(F.lit(1).alias("one")).groupBy("id")
             .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")).withColumnRenamed("id", "_id"))
    summary = (parsed.where("place is null").join(spans, F.col("id").eqNullSafe(F.col("_id")))
               .select(F.col("id").alias(conversation), F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
                       "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
    kept = ordered.select("place", "role", "text")
    repaired = parsed.where("place is not null").select("id", "place", "nth", "edit", "new_role").join(kept, "place").select(
        F.col("id").alias(conversation), "place", "nth", "edit", F.coalesce("new_role", "role").alias(role),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias(text))
    return summary, repaired
