"""Bitmaps that stand for sets of keys."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import common, exact
from starloom.llm.shingles import NgramHasher


def test_a_bitmap_grows_with_its_keys_up_to_a_bound():
    assert common.bits_for(0) == common.bits_for(1000) == 23
    for keys in (2_000_000, 10**7, 10**8):
        assert 8 * keys <= 2 ** common.bits_for(keys) <= 16 * keys
    assert common.bits_for(10**12) == common.MOST_BITS


@pytest.mark.parametrize("bits", [3, 23, 30])
def test_a_sieve_of_any_size_keeps_what_belongs(spark, bits):
    rows = spark.range(500).select("id", F.xxhash64("id").alias("key"))
    kept = common.sift(rows, F.col("key"), common.sieve(rows.where("id % 50 = 0"), "key", bits), bits)
    found = {r.id for r in kept.collect()}
    assert found >= set(range(0, 500, 50))
    assert bits == 3 or len(found) == 10


def test_a_full_bitmap_changes_no_result(spark, monkeypatch):
    docs = spark.createDataFrame([(n, f"text {n % 70}") for n in range(100)], "doc_id long, text string")
    found = lambda: sorted(map(tuple, exact.exact_duplicates(docs).collect()))
    expected = sorted((n, n % 70 + 70, 2) for n in range(100) if n % 70 < 30)
    assert found() == expected
    monkeypatch.setattr(exact, "bits_for", lambda keys: 3)
    assert found() == expected


def test_rows_are_left_out_by_ids_of_any_width(spark):
    rows = spark.createDataFrame([(n if n else None, f"text {n}") for n in [*range(50), 7, 8]], "doc_id int, text string")
    gone = spark.range(0, 50, 7)
    expected = sorted(f"text {n}" for n in [*range(50), 7, 8] if n % 7 or not n)
    assert sorted(r.text for r in common.without(rows, gone, "doc_id").collect()) == expected


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([f"{n} " + "some words of a text " * 100 for n in range(2000)])
    tracemalloc.start()
    found = sum(len(grams) for grams in NgramHasher(5)(texts))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Five words in a circle start five n-grams, and the number one more.
    assert found == 2000 * 6
    assert most < 20e6
