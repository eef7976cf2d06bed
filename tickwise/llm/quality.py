"""Document quality from text statistics: random Fourier features, ridge and isotonic fit.

Every whole text becomes a short vector of statistics. Random Fourier features turn ridge
regression on them into an approximation of Gaussian kernel regression. Its normal equations
are sums over rows, so each partition adds up its own and only the totals are solved. The
fitted values of rows a solution hasn't seen are then calibrated to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import saved

FOLDS = 5
BINS = 2000  # of fitted values, for calibration

_CLASS = np.zeros((256, 8))  # byte classes whose shares are statistics
for _i, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:?'\"()-",
                             b"!", b"#$%&*+/<=>@[\\]^_`{}~", b"|")):
    _CLASS[list(_chars), _i] = 1


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: length, shares of kinds of characters, repetition of
    words and lines, word lengths. Empty and NULL texts have only zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * 18
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = count / len(data)
    n, kinds = len(words), share @ _CLASS
    lines = [x for x in data.split(b"\n") if x]
    sizes = np.fromiter(map(len, words), np.int64, n)
    used = share[share > 0]
    return [
        np.log1p(n), *np.sqrt(kinds), kinds[1] / (kinds[0] + kinds[1] + 1e-9), len(set(words)) / n ** 0.9,
        sum(a == b for a, b in zip(words, words[1:])) / n, sizes.mean(), sizes.std(), -(used * np.log(used)).sum(),
        len(set(lines)) / len(lines), np.log1p(n / len(lines)), share[128:].sum()]


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.hstack([np.ones((len(x), 1)), np.cos(x @ self.waves + self.phase)])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return np.interp(self.features(stats) @ self.weights, self.values, self.chances)


def isotonic(positive: np.ndarray, total: np.ndarray) -> list[tuple[int, int, float]]:
    """Rising shares of positives over ordered bins: blocks (first bin, end bin, share)."""
    blocks: list[list[float]] = []
    for i, (p, n) in enumerate(zip(positive, total)):
        blocks.append([i, i + 1, p, n])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, end, p, n = blocks.pop()
            blocks[-1][1:] = [end, blocks[-1][2] + p, blocks[-1][3] + n]
    return [(int(a), int(b), p / n) for a, b, p, n in blocks]


def document_statistics(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored table (id, stats) of every row's text statistics."""
    @F.pandas_udf("array<float>")
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(statistics(t), np.float32) for t in texts])

    return saved(docs.select(F.col(id).alias("id"), stats(F.col(text)).alias("stats")), "statistics")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["stats"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, -1)


def fit_quality(stats: DataFrame, labels: DataFrame, waves: int = 300, width: float = 4.0, ridge: float = 0.3,
                seed: int = 5) -> QualityModel | None:
    """Fit on all rows of ``stats`` (id, stats) that ``labels`` (id, label 0 or 1) labels.

    ``waves`` is the number of random features, ``width`` the kernel's in standard
    deviations. NULL labels count as missing. Returns None without any labelled row.
    """
    rows = saved(stats.join(labels.where("label is not null and id is not null").select("id", F.col("label").cast("double").alias("label")), "id")
                 .withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int")), "labelled")
    dims = len(statistics(""))
    moments = rows.agg(F.count(F.lit(1)), *[f(F.col("stats")[i]) for i in range(dims) for f in (F.avg, F.stddev_pop)]).first()
    if not moments[0]:
        return None
    rng = np.random.default_rng(seed)
    model = QualityModel(np.array(moments[1::2]), np.array(moments[2::2]) + 1e-6, rng.normal(size=(dims, waves)) / width,
                         rng.uniform(0, 2 * np.pi, waves), np.zeros(0), np.zeros(0), np.zeros(0))

    def equations(batches):
        sums = {}
        for batch in batches:
            x, y, fold = model.features(_matrix(batch)), batch["label"].to_numpy(), batch["fold"].to_numpy()
            for f in np.unique(fold):
                own = x[fold == f]
                sums[f] = sums.get(f, 0) + np.column_stack([own.T @ own, own.T @ y[fold == f]])
        for f, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(total), f, np.int32)), pa.array(range(len(total)), pa.int32()),
                                              pa.array(list(total), pa.list_(pa.float64()))], names=["fold", "line", "sums"])

    def add_up(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"fold": pdf["fold"][:1], "line": pdf["line"][:1], "sums": [np.sum(np.stack(pdf["sums"]), axis=0)]})

    kind = "fold int, line int, sums array<double>"
    totals = np.zeros((FOLDS, waves + 1, waves + 2))
    for r in rows.select("stats", "label", "fold").mapInArrow(equations, kind).groupBy("fold", "line").applyInPandas(add_up, kind).collect():
        totals[r["fold"], r["line"]] = r["sums"]
    penalty = ridge * np.eye(waves + 1)
    penalty[0, 0] = 1e-6

    def solve(t: np.ndarray) -> np.ndarray:
        return np.linalg.solve(t[:, :-1] + penalty, t[:, -1])

    model.weights = solve(totals.sum(0))
    unseen = [solve(totals.sum(0) - t) for t in totals]

    def binned(batches):
        for batch in batches:
            fold = batch["fold"].to_numpy()
            value = np.einsum("ij,ij->i", model.features(_matrix(batch)), np.stack(unseen)[fold])
            at = np.clip((value + 0.5) * BINS / 2, 0, BINS - 1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch["label"]], names=["bin", "label"])

    bins = (rows.select("stats", "label", "fold").mapInArrow(binned, "bin int, label double")
            .groupBy("bin").agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).orderBy("bin").toPandas())
    centre = ((bins["bin"] + 0.5) * 2 / BINS - 0.5).to_numpy()
    blocks = isotonic(bins["p"].to_numpy(float), bins["n"].to_numpy(float))
    model.values = np.array([centre[a:b].mean() for a, b, _ in blocks])
    model.chances = np.array([share for _, _, share in blocks])
    return model


def score_quality(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """(id, score) for every row of ``stats``; without a model every score is 0.5."""
    def scored(batches):
        for batch in batches:
            score = model.score(_matrix(batch)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score)], names=["id", "score"])

    return stats.mapInArrow(scored, f"id {stats.schema['id'].dataType.simpleString()}, score double")
