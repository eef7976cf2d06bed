"""Language of documents: known words first, ever shorter letter sequences for the others.

A word that occurred in training scores by its log frequency in each language. One that didn't
falls back to the longest of its letter sequences that did, and counts as their mean.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved

LONGEST = 5  # letters of the longest sequences
UNKNOWN = "und"
REMEMBERED = 300_000  # unseen words whose scores a task keeps
LONG_TEXT = 1 << 20
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def count_words(text: str | None) -> Counter:
    """How often each word, a run of letters in lower case, occurs in a text."""
    text = (text or "").lower()
    if len(text) < LONG_TEXT:
        return Counter(_WORD.findall(text))
    return Counter(m.group() for m in _WORD.finditer(text))


def sequences(word: str, length: int) -> Iterable[str]:
    """All letter sequences of a length in a word; its ends count as letters."""
    if length > 1:
        word = f" {word} "
    return (word[i:i + length] for i in range(len(word) - length + 1))


@dataclass
class LanguageModel:
    """Log frequencies by language (columns) of words and letter sequences (rows)."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    parts: list[str]
    part_scores: np.ndarray


class Scores(dict):
    """Row of every word in a matrix of scores; unseen words get theirs when first asked for."""

    def __init__(self, model: LanguageModel):
        self.model, self.parts = model, {part: i for i, part in enumerate(model.parts)}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update((word, i) for i, word in enumerate(self.model.words))
        self.matrix, self.used = self.model.word_scores, len(self.model.words)

    def __missing__(self, word: str) -> int:
        if self.used == len(self.matrix):
            self.matrix = np.concatenate([self.matrix, np.zeros((max(1024, self.used), len(self.model.languages)), np.float32)])
        for length in range(LONGEST, 0, -1):
            known = [self.parts[p] for p in sequences(word, length) if p in self.parts]
            if known:
                self.matrix[self.used] = self.model.part_scores[known].mean(axis=0)
                break
        self[word] = self.used
        self.used += 1
        return self[word]

    def judge(self, text: str | None) -> tuple[str, float]:
        """Likeliest language of a whole text and its probability."""
        counts = count_words(text)
        if not counts or not self.model.languages:
            return UNKNOWN, 0.0
        if self.used > len(self.model.words) + REMEMBERED:
            self.forget()
        rows = np.fromiter(map(self.__getitem__, counts), np.int64, len(counts))
        total = np.fromiter(counts.values(), np.float64, len(counts)) @ self.matrix[rows]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def _log_frequencies(counts: pd.DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Log share of each piece among those of its kind, by language; unseen ones count as half."""
    table = counts.pivot_table(index=["kind", "piece"], columns="lang", values="n", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=languages, fill_value=0).astype(float) + 0.5
    shares = np.log(table / table.groupby(level="kind").transform("sum"))
    return list(shares.index.get_level_values("piece")), shares.to_numpy(np.float32)


def fit_languages(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 4000,
                  pieces: int = 40_000) -> LanguageModel:
    """Learn from about ``sample`` documents of each language, those with the lowest hashed ids.

    The model keeps the ``pieces`` most frequent words and as many letter sequences of each
    length and language, which bounds its size. Rows without a language or text teach nothing.
    """
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    share = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1_000_000)) / 1e6
    chosen = known.join(F.broadcast(sizes), "lang").where(share * F.col("size") < sample).select("lang", "text")

    def words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            totals: dict[str, Counter] = {}
            for language, content in zip(frame["lang"], frame["text"]):
                totals.setdefault(language, Counter()).update(count_words(content))
            yield pd.DataFrame([(language, w, n) for language, c in totals.items() for w, n in c.items()], columns=["lang", "piece", "n"])

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            totals = Counter()
            for language, word, n in frame.itertuples(index=False):
                for length in range(1, LONGEST + 1):
                    for part in sequences(word, length):
                        totals[language, length, part] += n
            yield pd.DataFrame([(*key, n) for key, n in totals.items()], columns=["lang", "kind", "piece", "n"])

    counted = saved(chosen.mapInPandas(words, "lang string, piece string, n long")
                    .groupBy("lang", "piece").agg(F.sum("n").alias("n")), "words")
    split = counted.mapInPandas(parts, "lang string, kind int, piece string, n long").groupBy("lang", "kind", "piece").agg(F.sum("n").alias("n"))
    common = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "piece")
    kept = (counted.withColumn("kind", F.lit(0)).unionByName(split).withColumn("at", F.row_number().over(common))
            .where(F.col("at") <= pieces).drop("at").toPandas())
    languages = sorted(kept["lang"].unique())
    return LanguageModel(languages, *_log_frequencies(kept[kept["kind"] == 0], languages), *_log_frequencies(kept[kept["kind"] > 0], languages))


def identify_languages(docs: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return (id, lang_pred, score) for every document.

    A text that is NULL or has no letter is ``und`` with a score of 0, as is any if nothing was
    learned. Equal scores go to the first language by name. Repeated rows stay repeated.
    """
    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = Scores(model)
        for frame in frames:
            found = [scores.judge(content) for content in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(judge, f"id {kind}, lang_pred string, score double")
