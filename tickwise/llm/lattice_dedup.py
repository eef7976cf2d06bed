"""Near-duplicate vectors by lattice hashing.

Random projections take a vector's direction to eight dimensions, where the E8 lattice packs
space as evenly as possible. The nearest lattice points are its cells. Close vectors share a
cell in at least one of several tables, as each also enters neighbouring cells. Vectors that
meet in a cell are compared by their exact cosine, and each pair counts once.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import link_roots, saved

TABLES = 6
CELLS = 4  # a vector enters so many neighbouring cells in each table
CELL_WIDTH = 1.2  # of unit vectors' projections; larger cells hold more vectors
SHORT_RUN = 16
BLOCK = 1024  # vectors on either side that one matrix product compares


def near_points(y: np.ndarray) -> np.ndarray:
    """Two near points of each coset of E8 (doubled coordinates): shape (rows, 4, 8).

    D8, the integer points with an even sum, and D8 shifted by a half make up E8. Rounding
    gives the nearest integers; an odd sum is mended at the coordinate where that costs
    least. The second point of a coset takes the next best choice.
    """
    out, rows = [], np.arange(len(y))
    for shift in (0.0, 0.5):
        whole = np.round(y - shift)
        rest = y - shift - whole
        order = np.argsort(-np.abs(rest), axis=1)
        step = np.where(rest >= 0, 1, -1)
        odd = whole.sum(1) % 2 != 0
        for choice in (0, 1):
            point = whole.copy()
            first, second = order[:, 0], order[:, 1]
            if choice == 0:  # even sums stay as they are
                point[rows[odd], first[odd]] += step[rows[odd], first[odd]]
            else:
                even = ~odd
                point[rows, second] += step[rows, second]
                point[rows[even], first[even]] += step[rows[even], first[even]]
            out.append(2 * (point + shift))
    return np.stack(out, axis=1).astype(np.int64)


def lattice_keys(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """Cell keys (rows, TABLES, CELLS) of vectors, whatever their lengths."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    keys = np.empty((len(vectors), TABLES, CELLS), np.int64)
    for t in range(TABLES):
        y = unit @ rng.normal(size=(vectors.shape[1], 8)) / CELL_WIDTH + rng.uniform(0, 2, 8)
        code = np.full((len(vectors), CELLS), t + 1, np.int64)
        for i, part in enumerate(np.moveaxis(near_points(y), 2, 0)):
            code = code * 1_000_003 + part + i
        keys[:, t] = code
    return keys


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest key that each pair of rows (pairs, TABLES, CELLS) shares."""
    same = (a[:, :, :, None] == b[:, :, None, :]).any(3)
    return np.where(same, a, np.iinfo(np.int64).max).min((1, 2))


def _unit(table: pa.Table, name: str) -> np.ndarray:
    flat = table[name].combine_chunks()
    flat = pa.concat_arrays(flat.chunks) if isinstance(flat, pa.ChunkedArray) else flat
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def linked(batches, threshold: float):
    """Per cell (batches sorted by label and key): how many vectors each one links with there,
    and links that tie linked vectors together. A pair counts in its first shared cell only."""
    rest = None
    for batch in chain(batches, [None]):  # None: the last run is complete as well
        if batch is not None:
            table = pa.Table.from_batches([batch])
            rest = pa.concat_tables([rest, table]) if rest is not None else table
        if rest is None or not rest.num_rows:
            continue
        label, key = rest["label"].to_numpy(), rest["key"].to_numpy()
        new = np.r_[True, (key[1:] != key[:-1]) | (label[1:] != label[:-1])]
        cut = rest.num_rows if batch is None else int(np.flatnonzero(new)[-1])
        if not cut:
            continue
        sizes = rest["vector"].slice(0, cut).combine_chunks().value_lengths().to_numpy()
        for size in np.unique(sizes):  # the vectors of a run are equally long
            own = np.flatnonzero(sizes == size)
            yield from _link_runs(rest.take(own), np.r_[np.flatnonzero(new[own]), len(own)], threshold)
        rest = rest.slice(cut)


def _link_runs(table: pa.Table, bounds: np.ndarray, threshold: float):
    ids, copies, key = (table[c].to_numpy() for c in ("id", "copies", "key"))
    vectors = _unit(table, "vector").astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = _unit(table, "keys").reshape(len(ids), TABLES, CELLS)
    starts, sizes = bounds[:-1], np.diff(bounds)
    count, hi, lo = np.zeros(len(ids), np.int64), [], []

    def add(a: np.ndarray, b: np.ndarray) -> None:
        own = _first_shared(cells[a], cells[b]) == key[a]
        np.add.at(count, a[own], copies[b[own]])
        np.add.at(count, b[own], copies[a[own]])

    ends = np.repeat(starts + sizes, sizes)
    at = np.repeat(sizes <= SHORT_RUN, sizes).nonzero()[0]
    for lag in range(1, SHORT_RUN):
        at = at[at + lag < ends[at]]
        for part in np.array_split(at, len(at) // 50_000 + 1) if len(at) else ():
            hit = part[np.einsum("ij,ij->i", vectors[part], vectors[part + lag]) >= threshold]
            add(hit, hit + lag)
            hi.append(np.maximum(ids[hit], ids[hit + lag]))
            lo.append(np.minimum(ids[hit], ids[hit + lag]))
    for s, n in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
        for i in range(s, s + n, BLOCK):
            for j in range(i, s + n, BLOCK):
                near = vectors[i:min(i + BLOCK, s + n)] @ vectors[j:min(j + BLOCK, s + n)].T >= threshold
                a, b = np.nonzero(np.triu(near, 1) if i == j else near)
                for k in range(0, len(a), 100_000):
                    add(a[k:k + 100_000] + i, b[k:k + 100_000] + j)
        left = s + np.argsort(ids[s:s + n])
        while len(left) > 1:  # spread from the smallest id; whatever is reached leaves the open set
            root, todo, left = left[0], [left[0]], left[1:]
            while todo and len(left):
                near = vectors[left] @ vectors[todo.pop()] >= threshold
                todo.extend(left[near])
                hi.append(ids[left[near]])
                lo.append(np.full(near.sum(), ids[root]))
                left = left[~near]
    some = count > 0
    pairs = np.unique(np.stack([np.concatenate(hi), np.concatenate(lo)]), axis=1) if hi else np.zeros((2, 0), np.int64)
    nothing, zero = pa.nulls(some.sum(), pa.int64()), pa.array(np.zeros(pairs.shape[1], np.int64))
    names = ["hi", "lo", "n"]
    yield pa.RecordBatch.from_arrays([pa.array(ids[some]), nothing, pa.array(count[some])], names=names)
    yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), zero], names=names)


def near_duplicates(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                    threshold: float = 0.93) -> DataFrame:
    """Links and groups of vectors with a cosine of at least ``threshold`` and equal labels.

    Returns one row per row of ``vectors``: id, n_links (other vectors linked directly) and
    component_id (the smallest id that links reach, itself included). Vectors that are NULL,
    empty, all zero or hold NULL or non-finite components, and those without a label, link
    with nothing. Vectors of unequal length don't link either.

    Equal vectors are compared once and count as often as they occur. Pairs are found with
    high probability, not certainty: about 99 in 100 at a cosine of 0.93 and more above.
    """
    x = F.col("vector")
    usable = (F.col("label").isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(x, lambda v: v != 0))
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.col(label).alias("label"))
    digest = [F.when(usable, F.xxhash64(F.lit(i), "label", "vector")).alias(f"digest{i}") for i in (1, 2)]
    rows = saved(rows.select("id", *digest, F.xxhash64("label", F.size("vector")).alias("label"), F.when(usable, x).alias("vector")), "vectors")
    same = ["digest1", "digest2"]
    nodes = saved(rows.where("digest1 is not null").groupBy(*same).agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector")), "nodes")

    def keyed(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for i in range(0, table.num_rows, 2000):
                part = table.slice(i, 2000)
                sizes = part["vector"].combine_chunks().value_lengths().to_numpy() if part.num_rows else np.zeros(0, int)
                for size in np.unique(sizes):
                    own = part.take(np.flatnonzero(sizes == size)).combine_chunks()
                    keys = lattice_keys(_unit(own, "vector"))
                    flat = np.sort(keys.reshape(len(keys), -1), axis=1)
                    row, at = np.nonzero(np.c_[np.ones(len(flat), bool), flat[:, 1:] != flat[:, :-1]])
                    out = own.take(row).append_column("key", pa.array(flat[row, at]))
                    yield from out.append_column("keys", pa.array(list(keys.reshape(len(keys), -1)[row]), pa.list_(pa.int64()))).combine_chunks().to_batches()

    cells = (nodes.select(F.col("node").alias("id"), "copies", "label", "vector")
             .mapInArrow(keyed, "id bigint, copies bigint, label bigint, vector array<double>, key bigint, keys array<bigint>"))
    found = saved(cells.repartition("label", "key").sortWithinPartitions("label", "key")
                  .mapInArrow(lambda batches: linked(batches, threshold), "hi bigint, lo bigint, n bigint"), "found")
    roots = link_roots(found.where("lo is not null"))
    counts = found.where("lo is null").groupBy(F.col("hi").alias("_linked")).agg(F.sum("n").alias("n"))
    groups = saved(nodes.select(*same, "node", "copies").join(counts, F.col("node") == F.col("_linked"), "left")
                   .join(roots.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
                   .select(*same, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                           F.coalesce("root", "node").alias("component_id")), "groups")
    return rows.join(groups, same, "left").select(
        F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
