"""Packing tokenised documents into fixed-length training sequences.

Documents become pieces of at most one sequence. Only the number of pieces of each length
matters for packing, so the plan is made from that histogram: again and again, the longest
piece left opens a window, and subset-sum dynamic programming over bitsets finds the multiset
of remaining lengths that leaves the least slack. The pattern is used as often as its lengths
allow. Pieces then take their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm.common import saved

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space so long that this pattern would run out of stack on it; it is one unit anyway.
LONG_SPACE = re.compile("[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,}")


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Tokens of a byte-level BPE definition as bytes with their ids, if the ids follow the
    order of the merges; None for other tokenizers."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    if (model["type"] != "BPE" or spec.get("normalizer") or before.get("type") != "ByteLevel"
            or before["add_prefix_space"] or not before.get("use_regex", True)):
        return None
    special = {t["content"] for t in spec.get("added_tokens", [])}
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # bytes that print as one character stand for themselves, the others for 256 onwards
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes.

    Byte-level BPE definitions run in tiktoken, which gives the same ids several times faster
    than the tokenizers library. Texts with special tokens or characters that Unicode has
    assigned only lately, and other kinds of definitions, go to the library itself.
    """

    def __init__(self, definition: str):
        self.tokenizer, spec = Tokenizer.from_str(definition), json.loads(definition)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        ranks = byte_ranks(spec)
        self.fast = ranks and tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        if self.fast and not any(s in text for s in self.special) and (
                text.isascii() or not any(unicodedata.category(c) == "Cn" for c in set(text))):
            return np.frombuffer(self._fast_ids(text), np.uint32).astype("<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _fast_ids(self, text: str) -> array:
        ids, at = array("I"), 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() - (run.end() < len(text))  # the last character goes with the next word
            ids.extend(self.fast.encode_ordinary(text[at:run.start()]))
            ids.extend(self.fast._encode_single_piece(text[run.start():end]))
            at = end
        ids.extend(self.fast.encode_ordinary(text[at:]))
        return ids


def cuts(length: int) -> list[int]:
    """Lengths of the up to three parts a piece may be cut into: its two largest powers of
    two, then the rest. A window filled to a power of two needs no padding."""
    out = []
    while length and len(out) < 2:
        out.append(1 << length.bit_length() - 1)
        length -= out[-1]
    return out + [length] * bool(length)


PIECES = ("id {id}, task int, nth int, length int, doc_tokens bigint, "
          "spans array<struct<part:int,start:bigint,length:int,crc:bigint>>")


def tokenised_pieces(docs: DataFrame, tokenizer: str, id: str, text: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of all documents, each with its rank among those of its length in its task and
    the spans it can take: whole (part -1), or cut in parts 0, 1 and 2."""
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def split(batches):
        encode, task, seen = Encoder(definition), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for key, value in zip(batch["id"], batch["text"]):
                ids = encode(value.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    length = min(capacity, total - start)
                    crc = lambda a, n: zlib.crc32(ids[4 * a:4 * (a + n)])
                    spans = [{"part": -1, "start": start, "length": length, "crc": crc(start, length)}]
                    parts = cuts(length) if length < capacity else []
                    at = start
                    for part, n in enumerate(parts if len(parts) > 1 else []):
                        spans.append({"part": part, "start": at, "length": n, "crc": crc(at, n)})
                        at += n
                    rows.append((key, task, seen[length], length, total, spans))
                    seen[length] += 1
            if rows:
                key, *rest = zip(*rows)
                kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.struct(
                    [("part", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("crc", pa.int64())]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k.as_py() for k in key], batch["id"].type), *map(pa.array, rest, kinds)],
                    names=["id", "task", "nth", "length", "doc_tokens", "spans"])

    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(split, PIECES.format(id=source.schema["id"].dataType.simpleString()))


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``room`` from
    below. Longer pieces are preferred, as short ones fill later gaps more easily."""
    reach, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left -= take
            take *= 2
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            used[length] += take
            total -= length * take
    return dict(used)


def plan_windows(histogram: dict[int, int], capacity: int, slack: int = 8) -> list[tuple[int, ...]]:
    """Places for all pieces of a histogram {length: pieces}.

    Returns rows (length, part, first rank, end rank, item, per window, sequence, offset,
    span): pieces of that length with these ranks are the items from ``item`` on of a
    pattern which takes ``per window`` of them in each of its sequences. Pieces that would
    leave more than ``slack`` tokens of padding are cut (see ``cuts``), never others.
    """
    stock = {n: [(n, -1, 0, c)] for n, c in histogram.items() if c}  # spans by their length
    counts = defaultdict(int, histogram)
    places, sequence = [], 0
    while top := max((n for n, c in counts.items() if c), default=0):
        counts[top] -= 1
        use = best_fill(counts, capacity - top)
        counts[top] += 1
        use[top] = use.get(top, 0) + 1
        total = sum(n * c for n, c in use.items())
        if capacity - total > slack and total & (total - 1):
            whole = [s for s in stock[top] if s[1] < 0]
            if whole and len(cuts(top)) > 1:
                source = whole[0]
                stock[top].remove(source)
                counts[top] -= source[3] - source[2]
                for part, n in enumerate(cuts(top)):
                    stock.setdefault(n, []).append((top, part, *source[2:]))
                    counts[n] += source[3] - source[2]
                continue
            if top & (top - 1) == 0:
                use, total = {top: 1}, top
        times = min(counts[n] // c for n, c in use.items())
        offset = 0
        for n, per in use.items():
            counts[n] -= times * per
            item = 0
            while item < times * per:
                source, part, a, b = stock[n].pop()
                taken = min(b - a, times * per - item)
                places.append((source, part, a, a + taken, item, per, sequence, offset, n))
                if a + taken < b:
                    stock[n].append((source, part, a + taken, b))
                item += taken
            offset += n * per
        sequence += times
    return places


def pack_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text",
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise whole documents and lay them out in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer's JSON file. Every document ends with
    ``end_id``. Returns one row per piece: id, start (its first token within the document),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit values), doc_tokens,
    sequence_id and offset. Sequences have no gaps. NULL and empty texts give the end token
    alone, rows that share an id are packed each on its own, and an empty table gives none.

    The driver sees one count per length. Each piece is placed by its rank among pieces of
    equal length, which comes from counts per task, so no length gathers in one task.
    """
    pieces = saved(tokenised_pieces(docs, tokenizer, id, text, capacity, end_id), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        plan_windows(histogram, capacity) or [(0,) * 9],
        "of int, of_part int, first bigint, last bigint, item bigint, per int, sequence bigint, base int, span int")
    spans = (pieces.join(ranks, ["task", "length"])
             .select("id", "length", "doc_tokens", (F.col("earlier") + F.col("nth")).alias("rank"), F.explode("spans").alias("s")))
    # at most a few places for each pair of lengths, however many pieces there are
    placed = spans.join(F.broadcast(places), (F.col("length") == F.col("of")) & (F.col("s.part") == F.col("of_part"))
                        & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    item = F.col("item") + F.col("rank") - F.col("first")
    return placed.select(
        F.col("id").alias(id), F.col("s.start").alias("start"), F.col("s.length").cast("bigint").alias("length"),
        F.col("s.crc").alias("ids_crc32"), "doc_tokens",
        (F.col("sequence") + F.floor(item / F.col("per"))).cast("bigint").alias("sequence_id"),
        (F.col("base") + item % F.col("per") * F.col("span")).cast("bigint").alias("offset"))
