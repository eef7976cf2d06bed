"""Near-duplicate documents by SimHash fingerprints matched through the binary Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits. The perfect (23, 12)
Golay code maps every 23-bit word to the one codeword within 3 bits, so a segment has few
codewords around it. When two fingerprints differ in at most 4 bits, two of their segments
together differ in at most 2; the codeword pairs of those two segments, with the words one
bit away taken in on either side, then share a key. Documents that share a key are compared
by their exact bit distance.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import link_roots, saved

GOLAY_GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width; each fits a 23-bit word
MAX_DISTANCE = 4  # the largest bit distance that the keys are sure to find
SHORT_RUN = 16  # groups up to this size are compared pair by pair at once

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a whole text as a signed 64-bit integer: bit b is 1 if it is set in over
    half of the XXH64 hashes (seed 42) of the runs of ``shingle`` words, repeats included.
    A-Z count as lower case. Fewer words give one run; none (or NULL) gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(e + 1 for e in ends[: n - 1])]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[-n:])), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 255):  # so many rows that a byte holds their sum
        bits = np.unpackbits(hashes[i:i + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def add_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as a bigint column (see ``fingerprint``)."""
    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, simhash(F.col(text)))


def _syndromes() -> np.ndarray:
    """Remainder of each single bit of a 23-bit word by the generator."""
    out = []
    for bit in range(23):
        rest = 1 << bit
        for i in range(bit, 10, -1):
            if rest >> i & 1:
                rest ^= GOLAY_GENERATOR << (i - 11)
        out.append(rest)
    return np.array(out, np.int64)


def _corrections() -> np.ndarray:
    """The error pattern of at most 3 bits for each of the 2048 remainders."""
    single, table = _syndromes(), np.zeros(2048, np.int64)
    for size in (1, 2, 3):
        for bits in combinations(range(23), size):
            table[np.bitwise_xor.reduce(single[list(bits)])] = sum(1 << b for b in bits)
    return table


def codewords(words: np.ndarray, corrections: np.ndarray, single: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword nearest to each 23-bit word."""
    syndrome = np.zeros_like(words)
    for bit in range(23):
        syndrome ^= (words >> bit & 1) * single[bit]
    return (words ^ corrections[syndrome]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints (uint64): rows' positions and their keys, without repeats."""
    single, corrections = _syndromes(), _corrections()
    near = []  # per segment: the codeword of the word itself, then those one bit away
    for start, width in SEGMENTS:
        word = (prints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        flips = np.array([0, *(1 << b for b in range(width))], np.int64)
        near.append(codewords(word[:, None] ^ flips, corrections, single))
    rows, keys = [], []
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        for own, other, shift in ((a, b, 0), (b, a, 12)):
            key = pair << 24 | near[own] << shift | near[other][:, :1] << (12 - shift)
            key = np.sort(key, axis=1)
            new = np.ones(key.shape, bool)
            new[:, 1:] = key[:, 1:] != key[:, :-1]
            rows.append(np.nonzero(new)[0])
            keys.append(key[new])
    return np.concatenate(rows), np.concatenate(keys)


def _complete_runs(batches):
    """Join sorted batches so that each table holds whole runs of equal keys."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        key = table["key"].to_numpy()
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _group_run(prints: np.ndarray, ids: np.ndarray, distance: int):
    """Links that tie together the members of one large run: (hi, lo) arrays.

    Members near the one at hand leave the open set at once, so dense groups take about one
    pass over their members, and never more than one link per member."""
    order = np.argsort(ids)
    prints, ids = prints[order], ids[order]
    hi, lo = [], []
    while len(ids) > 1:
        root, todo, prints, ids = ids[0], [prints[0]], prints[1:], ids[1:]
        while todo and len(ids):
            near = np.bitwise_count(prints ^ todo.pop()) <= distance
            if near.any():
                todo.extend(prints[near])
                hi.append(ids[near])
                lo.append(np.full(near.sum(), root))
                prints, ids = prints[~near], ids[~near]
    return hi, lo


def links_of_runs(batches, distance: int):
    """Links among documents that share a key, from batches (key, fingerprint, id) sorted by key."""
    for table in _complete_runs(batches):
        key, ids = table["key"].to_numpy(), table["id"].to_numpy()
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[starts, len(key)])
        hi, lo = [], []
        at = np.repeat(sizes <= SHORT_RUN, sizes).nonzero()[0]
        ends = np.repeat(starts + sizes, sizes)
        for lag in range(1, SHORT_RUN):
            at = at[at + lag < ends[at]]
            if not len(at):
                break
            hit = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= distance]
            hi.append(np.maximum(ids[hit], ids[hit + lag]))
            lo.append(np.minimum(ids[hit], ids[hit + lag]))
        for s, n in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
            more = _group_run(prints[s:s + n], ids[s:s + n], distance)
            hi += more[0]
            lo += more[1]
        if hi:
            pairs = np.unique(np.stack([np.concatenate(hi), np.concatenate(lo)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["hi", "lo"])


def simhash_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4,
                   distance: int = 4) -> DataFrame:
    """Every document's fingerprint (bigint) and component_id, the smallest id that links of
    at most ``distance`` (up to 4) differing bits reach from it, itself included.

    Equal fingerprints are one node, so copies cost one row however many there are. Rows
    whose id is NULL belong to the group of their fingerprint but never name it. Repeated
    rows stay repeated. Columns other than ``id`` and ``text`` are not read.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")
    prints = saved(add_fingerprint(docs.select(id, text), text, shingle).select(id, "fingerprint"), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min(id).cast("bigint").alias("id")), "nodes")

    def keyed(batches):
        for batch in batches:
            values, ids = batch["fingerprint"].to_numpy(), batch["id"].to_numpy()
            for i in range(0, len(ids), 20_000):
                row, key = golay_keys(values[i:i + 20_000].view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(values[i:i + 20_000][row]), pa.array(ids[i:i + 20_000][row])],
                    names=["key", "fingerprint", "id"])

    keys = nodes.where("id is not null").mapInArrow(keyed, "key bigint, fingerprint bigint, id bigint")
    links = (keys.repartition("key").sortWithinPartitions("key")
             .mapInArrow(lambda batches: links_of_runs(batches, distance), "hi bigint, lo bigint"))
    roots = link_roots(links)
    groups = saved(nodes.join(roots, F.col("id") == F.col("node"), "left")
                   .select("fingerprint", F.coalesce("root", "id").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint").select(id, "fingerprint", "component_id")
