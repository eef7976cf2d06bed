"""Toxic documents by compression distance.

Two zstandard dictionaries hold the vocabulary that marks toxic and ordinary text. Each word
of a document is a window that is compressed with either. A window that gets shorter with
the toxic dictionary has toxic matter in it, also where only a part of the word is known.
Thresholds on these gains, calibrated on labelled documents, turn them into a probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.common import saved

# Text at the end of each dictionary and behind each window. It costs the same with either
# dictionary, and lets the compressor look for matches up to the window's last byte.
TAIL = b"#0123456789ABCDEFGHIJ#"
KNOWN_WORDS = 500_000  # windows whose gain a task remembers


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (features - self.mean) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


class Gains(dict):
    """Bytes that each window saves with the toxic dictionary against the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        settings = zstandard.ZstdCompressionParameters.from_level(
            9, min_match=4, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        self.by = [zstandard.ZstdCompressor(compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
            b" " + words + b" " + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress for words in (toxic, ordinary)]

    def __missing__(self, word: bytes) -> int:
        window = b"@%^~ " + word + b" " + TAIL
        gain = len(self.by[1](window)) - len(self.by[0](window))
        if len(self) < KNOWN_WORDS and len(word) < 64:
            self[word] = gain
        return gain


def features(text: str | None, gains: Gains) -> list[float]:
    """What the windows of a whole text gain: the most, the mean of the three most, the
    shares above each threshold and the mean excess; zeros without words."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    if not words:
        return [0.0] * 6
    gain = np.fromiter(map(gains.__getitem__, words), np.int64, len(words))
    return [gain.max(), np.sort(gain)[-3:].mean(), np.sqrt((gain >= 2).mean()), np.sqrt((gain >= 3).mean()),
            np.sqrt((gain >= 4).mean()), np.sqrt(np.clip(gain - 2, 0, None).mean())]


def _group_key(words: list[bytes]) -> int:
    """Near copies mostly agree in their lowest hash of four words in a row."""
    return min((zlib.crc32(b" ".join(words[i:i + 4])) for i in range(max(1, len(words) - 3))), default=0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", sample: int = 4000,
                 surprise: float = 5.0, dictionary_bytes: int = 16384) -> ToxicityModel | None:
    """Fit on at most ``sample`` documents of each label (id, label 0 or 1) in ``labels``.

    The sample is the documents with the lowest hashed ids, so reruns agree. A word belongs
    to the toxic dictionary if it is in three or more groups of toxic documents, ten times as
    often as in ordinary ones, and that by ``surprise`` standard deviations. Near copies
    count once. Returns None if a label has no document.
    """

    known = labels.where("id is not null and label in (0, 1)").select("id", F.col("label").cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    picked = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(sample) for v in (0, 1)]
    chosen = F.broadcast(saved(picked[0].unionByName(picked[1]), "sample"))  # at most 2 * sample ids
    rows = saved(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(chosen, "id"), "sample")

    def vocabulary(batches):
        for batch in batches:
            for value, label in zip(batch["text"], batch["label"]):
                words = (value.as_py() or "").lower().encode("utf-8", "surrogatepass").split()
                if own := list(set(words)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, pa.binary()), pa.array(np.full(len(own), _group_key(words))),
                         pa.array(np.full(len(own), label.as_py(), np.int32))], names=["word", "key", "label"])

    words = saved(rows.mapInArrow(vocabulary, "word binary, key bigint, label int").distinct(), "words")
    groups = {r["label"]: r["n"] for r in words.groupBy("label").agg(F.countDistinct("key").alias("n")).collect()}
    toxic, ordinary = groups.get(1, 0) or 1, groups.get(0, 0) or 1
    used = words.groupBy("word").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("o")).where("length(word) > 3 and length(word) < 64")
    p, q, both = F.col("t") / toxic, F.col("o") / ordinary, (F.col("t") + F.col("o")) / (toxic + ordinary)
    surprising = (p - (F.col("o") + 0.5) / ordinary) / F.sqrt(both * (1 - both) * (1 / toxic + 1 / ordinary) + 1e-12)
    telling = (used.where((F.col("t") >= 3) & (p > 10 * (F.col("o") + 0.5) / ordinary) & (surprising >= surprise))
               .orderBy(surprising.desc(), "word").limit(dictionary_bytes // 5).select("word").collect())
    common = used.where("o > 0").orderBy(q.desc(), "word").limit(dictionary_bytes // 5).select("word").collect()

    def joined(found, size: int) -> bytes:  # the most telling words come last, where they are cheapest to refer to
        return b" ".join(bytes(r["word"]) for r in reversed(found))[-size:]

    marks = joined(telling, dictionary_bytes)
    model = ToxicityModel(marks, joined(common, max(2048, 2 * len(marks))), np.zeros(6), np.ones(6), np.zeros(7))
    table = rows.select("label", _features_udf(model)(F.col("text")).alias("x")).toPandas()  # six numbers a document
    x, y = np.stack(table["x"]).astype(float), table["label"].to_numpy()
    model.mean, model.scale = x.mean(0), x.std(0) + 1e-6
    share = np.array([counts[v] / max(1, (y == v).sum()) for v in (0, 1)])[y]
    model.weights = _logistic((x - model.mean) / model.scale, y, share / share.mean())
    return model


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression by Newton steps; the first coefficient is the intercept."""
    x = np.column_stack([np.ones(len(x)), x])
    penalty, w = ridge * np.eye(x.shape[1]), np.zeros(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p) + 1e-9)) @ x + penalty, x.T @ (weight * (y - p)) - penalty @ w)
        w += step * min(1, 5 / (np.abs(step).max() + 1e-9))
    return w


def _features_udf(model: ToxicityModel):
    @F.pandas_udf("array<float>")
    def gained(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        gains = Gains(model.toxic, model.ordinary)
        for texts in batches:
            yield pd.Series([np.array(features(t, gains), np.float32) for t in texts])
    return gained


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, score) for every row's whole text: the probability that it is toxic. NULL and
    empty texts score as texts without any gain; without a model every score is 0."""
    def scored(batches):
        gains = Gains(model.toxic, model.ordinary) if model else None
        for batch in batches:
            if model and batch.num_rows:
                score = model.score(np.array([features(t.as_py(), gains) for t in batch["text"]], float))
            else:
                score = np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score)], names=["id", "score"])

    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return source.mapInArrow(scored, f"id {source.schema['id'].dataType.simpleString()}, score double")
