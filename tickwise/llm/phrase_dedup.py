"""Removal of passages that repeat across documents, by automata of recurring phrases.

1. Every document picks anchor phrases: in each window of words, the phrase with the lowest
   hash. Equal windows pick equal anchors, wherever they stand.
2. Anchors of two or more documents recur. Documents are dealt into shards, each with an
   Aho-Corasick automaton of its recurring phrases, and stream through it, which locates
   every occurrence.
3. Only windows that hold a located phrase can recur. Their hashes over all words confirm
   which do, and in which document each was first.
4. Words covered by a window that an earlier document holds are removed.
"""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import saved

SHARD_CHARS = 400_000  # phrase text that one automaton holds (about 40 bytes of memory each)
_BASE = 0x9E3779B97F4A7C15  # odd, so powers can be undone modulo 2**64


def _mix(x: np.ndarray, salt: int) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = x ^ np.uint64(salt)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Roller:
    """Polynomial hashes of all runs of a given length in a sequence of 64-bit values."""

    def __init__(self) -> None:
        self.grow(1 << 16)

    def grow(self, n: int) -> None:
        powers = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
        powers[:, 0] = 1
        self.up, self.down = np.multiply.accumulate(powers, axis=1)

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.up):
            self.grow(2 * len(values))
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=total[1:])
        return (total[ends] - total[starts]) * self.down[starts]

    def runs(self, values: np.ndarray, length: int) -> np.ndarray:
        starts = np.arange(max(0, len(values) - length + 1))
        return self.spans(values, starts, starts + length)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CHAR = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE), 0)


def word_hashes(data: bytes, roller: Roller) -> np.ndarray:
    """A 64-bit hash for each word of a UTF-8 text."""
    chars = np.frombuffer(data, np.uint8)
    edge = np.diff(np.r_[True, _SPACE[chars], True].astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    return _mix(roller.spans(_CHAR[chars], starts, ends) + (ends - starts).astype(np.uint64), 1)


def _lowest(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Lowest (or highest) value of every ``width`` consecutive ones."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(hashes: np.ndarray, roller: Roller, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that are the lowest of any window: their hashes and first words."""
    if len(hashes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    run = _mix(roller.runs(hashes, phrase), 2)
    width = window - phrase + 1
    low = _lowest(run, width)
    pad = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(run == _lowest(np.r_[pad, low, pad], width, np.maximum))
    return run[at], at


def _located(texts: list[str], starts: list[np.ndarray], known: list[np.ndarray], phrase: int):
    """Stream a shard's texts (words joined by one blank, with one at both ends) through the
    automaton of its phrases; per text, the first words of all occurrences."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for text, start, at in zip(texts, starts, known):
        for i in at:
            automaton.add_word(text[start[i] - 1:start[i + phrase]])
    automaton.make_automaton()
    for text, start in zip(texts, starts):
        yield np.searchsorted(start, np.array([end - size + 2 for end, size in automaton.iter(text)], np.int64))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 50,
                   phrase: int = 25) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts in a document
    with a smaller id.

    Returns one row per row of ``docs``: id, n_words, n_removed and kept, the remaining words
    joined by one blank, which is NULL where nothing was removed (the text stands as it is).
    ``kept_sha256`` is the digest of the remaining words in either case. Runs are judged on
    the input, not on what is left. NULL and empty texts have no words. Rows that share an id
    don't remove each other's words; rows without an id keep theirs. Documents with the very
    same words as an earlier one are settled by their digest and enter no later step.
    """
    # word positions belong to a text, so rows that share an id are told apart by a hash of theirs
    row_key = ["id", "hash"]
    docs = docs.select(F.col(id).cast("bigint").alias("id"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))

    def summarise(batches):
        roller = Roller()
        for batch in batches:
            out = []
            for value in batch["text"].cast(pa.large_binary()):
                words = (data := value.as_py() or b"").split()
                key, at = anchors(word_hashes(data, roller), roller, window, phrase) if len(words) >= window else ((), ())
                out.append((len(words), hashlib.sha256(b" ".join(words)).digest(),
                            np.asarray(key, np.uint64).view(np.int64), np.asarray(at, np.int32)))
            n, digest, keys, ats = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["hash"], pa.array(n, pa.int32()), pa.array(digest, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(ats, pa.list_(pa.int32()))],
                names=[*row_key, "n_words", "digest", "key", "at"])

    known = saved(docs.mapInArrow(summarise, "id bigint, hash bigint, n_words int, digest binary, key array<bigint>, at array<int>"), "anchors")
    first = saved(known.where(f"n_words >= {window}").groupBy("digest").agg(F.min("id").alias("first")), "first")
    known = known.join(first, "digest", "left")
    known = saved(known.select(*row_key, "n_words", "digest", (F.col("id") > F.col("first")).alias("copy"),
                               F.when(F.col("id") == F.col("first"), F.arrays_zip("key", "at")).alias("anchors")), "documents")

    phrases = known.select(*row_key, F.inline("anchors"))
    recurring = saved(phrases.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key"), "recurring")
    held = phrases.join(recurring, "key").groupBy(*row_key).agg(F.collect_set("at").alias("at"))
    held = saved(held, "held")

    def windows(batches):
        roller = Roller()
        for batch in batches:
            rows, shard, size = batch.to_pylist(), [], 0
            for i, row in enumerate(rows):
                shard.append(row)
                size += 8 * phrase * len(row["at"])
                if size >= SHARD_CHARS or i == len(rows) - 1:
                    yield from _windows_of(shard, roller)
                    shard, size = [], 0

    def _windows_of(shard, roller):
        texts, starts = [], []
        for row in shard:
            words = row["text"].encode("utf-8", "surrogatepass").split()
            texts.append(" " + b" ".join(words).decode("utf-8", "surrogatepass") + " ")
            starts.append(np.cumsum([1, *(len(w.decode("utf-8", "surrogatepass")) + 1 for w in words)]))
        found = _located(texts, starts, [row["at"] for row in shard], phrase)
        for row, seen in zip(shard, found):
            hashes = word_hashes(row["text"].encode("utf-8", "surrogatepass"), roller)
            near = np.zeros(len(hashes) + 2, np.int64)
            np.add.at(near, np.maximum(seen + phrase - window, 0), 1)
            np.add.at(near, seen + 1, -1)
            at = np.flatnonzero(np.cumsum(near)[: len(hashes) - window + 1] > 0)
            ids, hashes_of = np.full(len(at), row["id"]), np.full(len(at), row["hash"])
            one, two = (roller.spans(_mix(hashes, salt), at, at + window) for salt in (3, 4))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_mix(one, 5).view(np.int64)), pa.array(_mix(two, 6).view(np.int64)), pa.array(ids), pa.array(hashes_of), pa.array(at.astype(np.int32))],
                names=["one", "two", "id", "hash", "at"])

    seen = saved(docs.join(held, row_key).select(*row_key, "text", "at")
                 .mapInArrow(windows, "one bigint, two bigint, id bigint, hash bigint, at int"), "windows")
    owner = saved(seen.groupBy("one", "two").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
                  .select("one", "two", "first"), "owners")
    covered = (seen.join(owner, ["one", "two"]).where("id > first")
               .groupBy(*row_key).agg(F.collect_set("at").alias("at")))
    covered = saved(covered, "covered")

    def cut(batches):
        for batch in batches:
            out = []
            for value, starts in zip(batch["text"], batch["at"]):
                words = value.as_py().encode("utf-8", "surrogatepass").split()
                gone = np.zeros(len(words) + 1, np.int64)
                starts = np.array(starts.as_py(), np.int64)
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + window, -1)
                gone = np.cumsum(gone)[:-1] > 0
                kept = b" ".join(w for w, g in zip(words, gone.tolist()) if not g)
                out.append((int(gone.sum()), kept.decode("utf-8", "surrogatepass"), hashlib.sha256(kept).digest()))
            n, kept, digest = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["hash"], pa.array(n, pa.int32()), pa.array(kept, pa.string()), pa.array(digest, pa.binary())],
                names=[*row_key, "n_removed", "kept", "kept_digest"])

    shortened = (docs.join(covered, row_key).select(*row_key, "text", "at")
                 .mapInArrow(cut, "id bigint, hash bigint, n_removed int, kept string, kept_digest binary"))
    shortened = saved(shortened, "shortened").dropDuplicates(row_key)
    nothing = F.unhex(F.sha2(F.lit(b""), 256))
    return (known.join(shortened, row_key, "left").select(
        F.col("id").alias(id), F.col("n_words").cast("bigint"),
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(F.col("copy"), F.lit("")).otherwise(F.col("kept")).alias("kept"),
        F.lower(F.hex(F.when(F.col("copy"), nothing).otherwise(F.coalesce("kept_digest", "digest")))).alias("kept_sha256")))
