"""Spelling variants: words one letter apart, found in tries of letter counts.

Letters are dealt into groups, and a word becomes the vector of how often it has each group. One
inserted, deleted or replaced letter adds at most one to one count and takes at most one from
another. So the words near a word lie where a depth-first search through a trie of the vectors
comes with a surplus of one and a deficit of one to spend. A leaf holds the words of equal counts,
and words of leaves found in this way are compared letter by letter.

The trie is split by its top levels into trees of bounded size. A word searches its own tree and
those whose top levels its budget reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import saved

GROUPS = 26  # letter groups, thus levels of the trie
COUNTS = 64  # counts wrap around here, which keeps neighbours neighbours in words of any length
TREE_LEAVES = 2000  # leaves of one tree; larger trees are split further down
FEW_LEAVES = 12  # leaves that are compared without going further down
PAIRS = 1 << 20  # pairs of words compared at once
WIDTH = 32  # letters of the words that are compared together
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame, id: str = "doc_id", text: str = "text", letters: str = LETTERS) -> DataFrame:
    """One row (id, word) for every run of letters in every text, with A to Z in lower case.
    NULL and empty texts have none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(letters), F.lit(0))
    # the outer explode keeps the optimiser from extracting the runs once more for a filter
    return docs.select(F.col(id), F.explode_outer(runs).alias("word")).where("word is not null")


def vector(word: str) -> str:
    """How often a word has each letter group, one character a group."""
    counts = [0] * GROUPS
    for c in word:
        counts[ord(c) % GROUPS] += 1
    return "".join(chr(48 + n % COUNTS) for n in counts)


def _shifted(digit: str, by: int) -> str:
    return chr(48 + (ord(digit) - 48 + by) % COUNTS)


def reachable(top: str) -> set[str]:
    """Top levels within a surplus of one and a deficit of one of ``top``, itself left out."""
    change = lambda levels, i, by: levels[:i] + _shifted(levels[i], by) + levels[i + 1:]
    more = [change(top, i, 1) for i in range(len(top))]
    less = [change(top, i, -1) for i in range(len(top))]
    return {*more, *less, *(change(m, i, -1) for m in more for i in range(len(top)))} - {top}


def one_edit(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def grow(leaves: list[int], vectors: list[list[int]], level: int) -> list | dict:
    """A trie over the vectors of some leaves from ``level`` on: a few leaves or a node by count."""
    if len(leaves) <= FEW_LEAVES or level == GROUPS:
        return leaves
    children: dict[str, list] = {}
    for leaf in leaves:
        children.setdefault(vectors[leaf][level], []).append(leaf)
    return {count: grow(group, vectors, level + 1) for count, group in children.items()}


def search(node: list | dict, v: list[int], level: int, surplus: int, deficit: int, found: list[int]) -> None:
    """Add the leaves of a trie whose further counts exceed ``v`` by ``surplus`` at most and
    fall short of it by ``deficit`` at most."""
    if isinstance(node, list):
        found += node
        return
    count = v[level]
    if count in node:
        search(node[count], v, level + 1, surplus, deficit, found)
    if surplus and (count + 1) % COUNTS in node:
        search(node[(count + 1) % COUNTS], v, level + 1, 0, deficit, found)
    if deficit and (count - 1) % COUNTS in node:
        search(node[(count - 1) % COUNTS], v, level + 1, surplus, 0, found)


def near_in_bulk(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``one_edit`` for many pairs of indices into an array of words."""
    lengths = np.char.str_len(words)
    # an edit leaves the first letters alone or the last ones
    ends = max(0, (int(lengths.min()) - 1) // 2)
    first = np.unique(words.astype(f"U{ends or 1}"), return_inverse=True)[1] if ends else np.zeros(len(words), int)
    last = np.unique([w[len(w) - ends:] for w in words.tolist()], return_inverse=True)[1]
    close = ((first[a] == first[b]) | (last[a] == last[b])) & (np.abs(lengths[a] - lengths[b]) < 2)
    chosen = np.flatnonzero(close)
    letters = words.astype(f"U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)
    a, b = a[chosen], b[chosen]
    swap = lengths[a] > lengths[b]
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    short, long = letters[a], letters[b]
    differ = short != long
    same_length = lengths[a] == lengths[b]
    rest = np.zeros_like(differ)
    rest[:, :-1] = short[:, :-1] != long[:, 1:]
    inserted = ~(rest & (np.arange(WIDTH) >= differ.argmax(axis=1)[:, None])).any(axis=1)
    near = np.where(same_length, differ.sum(axis=1) == 1, inserted)
    for i in np.flatnonzero(lengths[b] >= WIDTH):
        near[i] = one_edit(words[a[i]], words[b[i]])
    return chosen[near]


def _spent(v: str, top: str) -> tuple[int, int]:
    """Surplus and deficit that a visit to the tree ``top`` has used up."""
    pairs = [(a, b) for a, b in zip(v, top) if a != b]
    return sum(_shifted(a, 1) == b for a, b in pairs), sum(_shifted(a, -1) == b for a, b in pairs)


def _near_words(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of near words among a tree's own leaves, and between them and visiting ones."""
    top, level = key[0], len(key[0])
    group = group.sort_values("own", ascending=False)
    vectors, homes = group["vector"].tolist(), int(group["own"].sum())
    counts = [[ord(c) - 48 for c in v] for v in vectors]
    trie, equal = grow(list(range(homes)), counts, level), {v[level:]: [i] for i, v in enumerate(vectors[:homes])}
    budgets: dict[str, tuple[int, int]] = {}
    met: list[tuple[int, int]] = []
    for i, v in enumerate(vectors):
        surplus, deficit = budgets.get(v[:level]) or budgets.setdefault(v[:level], _spent(v, top))
        if surplus and deficit:
            found = equal.get(v[level:], [])
        else:
            search(trie, counts[i], level, 1 - surplus, 1 - deficit, found := [])
        met += [(i, j) for j in found if i >= homes or i <= j]
    sizes = group["words"].map(len).to_numpy()
    starts, words = np.cumsum(sizes) - sizes, np.array([w for ws in group["words"] for w in ws])
    left, right = np.array(met, np.int64).reshape(-1, 2).T
    total = np.cumsum(sizes[left] * sizes[right])
    near, done = [], 0
    while done < len(left):  # compare the words of so many pairs of leaves at once
        upto = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + PAIRS)))
        i, j = left[done:upto], right[done:upto]
        times = sizes[i] * sizes[j]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        wide = np.repeat(sizes[j], times)
        a, b = np.repeat(starts[i], times) + nth // wide, np.repeat(starts[j], times) + nth % wide
        once = (np.repeat(i != j, times)) | (a < b)
        a, b = a[once], b[once]
        kept = near_in_bulk(words, a, b)
        near.append(pd.DataFrame({"a": words[a[kept]], "b": words[b[kept]]}))
        done = upto
    return pd.concat(near) if near else pd.DataFrame({"a": [], "b": []}, dtype=str)


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair (a, b) of distinct ``word`` values that are one letter apart, once."""
    def with_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"word": frame["word"], "vector": frame["word"].map(vector)})

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(top, other) for top in frame["top"] for other in reachable(top) if other > top], columns=["top", "other"])

    leaves = saved(words.select("word").mapInPandas(with_vectors, "word string, vector string")
                   .groupBy("vector").agg(F.collect_list("word").alias("words")), "leaves")
    tops = leaves.select(F.explode(F.sequence(F.lit(1), F.lit(GROUPS))).alias("levels"), "vector").select(
        "levels", F.col("vector").substr(F.lit(1), F.col("levels")).alias("top"))
    largest = tops.groupBy("levels", "top").count().groupBy("levels").agg(F.max("count").alias("leaves"))
    depth = min([r["levels"] for r in largest.where(F.col("leaves") <= TREE_LEAVES).collect()], default=GROUPS)

    homes = leaves.withColumn("top", F.substring("vector", 1, depth))
    trees = saved(homes.select("top").distinct(), "trees")
    visits = trees.mapInPandas(neighbours, "top string, other string").join(trees.select(F.col("top").alias("other")), "other")
    guests = homes.join(visits, "top").select("vector", "words", F.col("other").alias("top"), F.lit(False).alias("own"))
    return homes.withColumn("own", F.lit(True)).unionByName(guests).groupBy("top").applyInPandas(_near_words, "a string, b string")


def follow(forms: DataFrame) -> DataFrame:
    """Last word of every chain of (word, form); each step doubles how far a word has come."""
    ends = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        step = saved(ends.join(further, F.col("root") == F.col("_word"), "left")
                     .select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "roots")
        if step.where("moved").isEmpty():
            return ends
        ends = step.drop("moved")


def spelling_variants(words: DataFrame, word: str | Column = "word", min_length: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Point words to the commoner spelling that they may be a variant of.

    ``words`` has one row per occurrence. Words of at least ``min_length`` letters and
    ``min_count`` occurrences count. Returns word, form (its most frequent near word, the
    smallest of equals, if that occurs ``ratio`` times as often; else NULL), root (the last form
    of the chain, or the word itself), n (occurrences), n_near (near words) and form_n. NULL
    words are left out, and an empty table gives no rows.
    """
    column = F.col(word) if isinstance(word, str) else word
    known = saved(words.select(column.alias("word")).where(F.length("word") >= min_length)
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    pairs = saved(near_pairs(known), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = known.select(F.col("word").alias("b"), (-F.col("n")).alias("less"))
    best = (both.join(counts, "b").groupBy(F.col("a").alias("word"))
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("less", "b")).alias("best")))
    common = -F.col("best.less") >= F.col("n") * ratio
    linked = saved(known.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
