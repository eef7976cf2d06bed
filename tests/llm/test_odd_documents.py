"""Rows that once stopped a job or got lost: missing and shared ids, broken pages, long blanks."""

from __future__ import annotations

import time

from tokenizers import Tokenizer

import corpus_pipeline
from tickwise.llm import packing
from tickwise.llm.html_text import blocks_of
from tickwise.llm.lattice_dedup import near_duplicates
from tickwise.llm.phrase_dedup import remove_repeats
from tickwise.llm.queries import tokenizer_file

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(start: int, n: int = 80) -> str:
    return " ".join(f"w{start + i}" for i in range(n))


def document(id, text):
    return (id, text, "en", "s", len(text))


def test_shared_and_missing_ids_keep_their_documents(spark):
    rows = [document(None, sentence(0)), document(None, sentence(1000)), document(None, sentence(2000)), document(7, sentence(3000)),
            document(7, sentence(4000, 60)), document(7, sentence(4000, 60))]
    docs = spark.createDataFrame(rows, DOCUMENT)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert sorted(r["text"] for r in kept.collect()) == sorted({r[1] for r in rows})
    left = corpus_pipeline.cut_repeats(spark, kept, "")
    assert left.columns == docs.columns and sorted(r["text"] for r in left.collect()) == sorted({r[1] for r in rows})
    mixed = corpus_pipeline.mix(spark, left, "")
    assert mixed.columns == docs.columns and mixed.count() >= 4


def test_stages_hand_on_row_numbers_instead_of_storing_copies(spark):
    docs = spark.createDataFrame([(*document(7, sentence(1000 * i)), i) for i in range(4)], DOCUMENT + ", _row long")
    assert corpus_pipeline.numbered(docs) is docs
    left = corpus_pipeline.cut_repeats(spark, corpus_pipeline.keep_one_of_each(spark, docs, ""), "")
    assert sorted(r["_row"] for r in left.collect()) == [0, 1, 2, 3]
    assert corpus_pipeline.mix(spark, left, "").columns == docs.columns[:-1]


def test_repeats_of_rows_that_share_an_id(spark):
    shared = sentence(0, 60)
    docs = spark.createDataFrame([(1, shared), (2, "a b " + shared), (2, sentence(500, 70) + " " + shared + " end"), (2, "short"), (2, None)], "doc_id long, text string")
    got = sorted((r["n_words"], r["n_removed"]) for r in remove_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (60, 0), (62, 60), (131, 60)]


def test_long_white_space_is_tokenised(monkeypatch):
    with open(tokenizer_file(), encoding="utf-8") as f:
        definition = f.read()
    encode, library = packing.Encoder(definition), Tokenizer.from_str(definition)
    assert len(encode(" " * 2_000_000)) == len(encode(" " * 2_000_000 + "a")) and encode("\n " * 1_000_000)
    monkeypatch.setattr(packing, "LONG_SPACE", packing.re.compile(packing.LONG_SPACE.pattern.replace("10000", "3")))
    for space in ("   ", "\n\n\n \t", " " * 50, "   \n"):
        for text in (f"one{space}two", f"{space}two.", f"one.{space}", f"a{space}b{space}\n") :
            text = text + "x" * 10_000
            assert encode(text) == packing.np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text[:40])


def test_broken_pages_take_linear_time():
    started = time.time()
    for page in ("<a " * 350_000, "<x>" * 350_000, "<p>text</p>" + "<!" * 500_000, '<a b="' * 170_000, "<div><p>" * 100_000 + "</b></q>" * 1000):
        blocks_of(page)
    assert time.time() - started < 60
    assert [text for _, text, _ in blocks_of("<p>One &lt; two</p>three <b")] == ["One < two", "three"]


def test_vectors_of_unequal_length(spark):
    rows = [(1, "a", [1.0, 0.0]), (2, "a", [1.0, 0.0, 0.0]), (3, "a", [1.0, 0.01]), (4, "a", [1.0, 0.0, 0.01]), (5, "b", [1.0])]
    got = near_duplicates(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 1), (3, 1, 1), (2, 1, 2), (4, 1, 2), (5, 0, 5)}
