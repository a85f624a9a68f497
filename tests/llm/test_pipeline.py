"""Stages of the corpus pipeline on documents whose ids don't tell them apart."""

from __future__ import annotations

import pytest

from starloom.llm import exact, mixing, quality, similar

TEXTS = {name: " ".join(f"{name}{n}" for n in range(40)) for name in "abcd"}


@pytest.fixture(scope="module")
def unnamed(spark):
    """Made-up documents: a repeated id with two texts, one of them a copy, and null ids."""
    rows = [(5, "a"), (5, "b"), (9, "a"), (None, "c"), (None, "d"), (None, "d")]
    return spark.createDataFrame([(i, TEXTS[name], "s") for i, name in rows], "doc_id long, text string, source string")


def kept(df):
    return sorted((r.text[0], r.doc_id) for r in df.collect())


def test_copies_go_and_every_text_stays(unnamed):
    assert kept(exact.without_copies(unnamed)) == [("a", 9), ("b", 5), ("c", None), ("d", None)]


def test_one_row_of_each_class_stays(unnamed):
    found = similar.one_of_each_class(unnamed)
    assert found.columns == unnamed.columns
    assert [text for text, _ in kept(found)] == ["a", "b", "c", "d"]


def test_the_mix_takes_rows_without_ids(unnamed):
    assert [text for text, _ in kept(mixing.mixed_documents(unnamed))] == ["a", "a", "b", "c", "d", "d"]


def test_a_bad_text_takes_no_good_one_with_the_same_id_along(spark):
    """Made-up texts: words are good, symbols are bad, and id 1000 has one of each."""
    good, bad = "plain words in a row make a text. " * 10, "#$%& |||| 0000 ##$$ " * 15
    rows = [(n, good if n % 2 else bad) for n in range(400)] + [(1000, good), (1000, bad)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'h' as host", "'p' as path")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "int(doc_id % 2) as quality")
    found = quality.without_bad(docs, labels).collect()
    assert len(found) == 201 and all(r.text == good for r in found)
    assert sum(r.doc_id == 1000 for r in found) == 1
