"""What a chain of filters removes, and what each would do in any other place of the chain."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import join_groups, written

# What a byte tells: part of a word, first byte of a code point, capital letter, symbol.
IN_WORD, POINT, CAPITAL, SYMBOL = 1, 2, 4, 8
BYTES = np.array([
    IN_WORD * (b not in b" \t\n\v\f\r") + POINT * (b & 0xC0 != 0x80) + CAPITAL * (65 <= b <= 90) + SYMBOL * (b in b"#$%&*|")
    for b in range(256)], dtype=np.uint8)
# Bytes of a text that are looked at together.
STRETCH = 1 << 20


def measured(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, different words, capitals, code points and symbols of a text in UTF-8, in one pass.

    Two states are enough, in a word and between words, and a byte's entry in
    ``BYTES`` names the next one. Where the state changes, a word starts or
    ends; each word goes into a hash table that compares the bytes of words
    with equal hashes.
    """
    seen: set[bytes] = set()
    words = capitals = points = symbols = 0
    start, inside = 0, 0
    for at in range(0, len(text), STRETCH):
        kinds = BYTES[np.frombuffer(text, dtype=np.uint8, count=min(STRETCH, len(text) - at), offset=at)]
        capitals += np.count_nonzero(kinds & CAPITAL)
        points += np.count_nonzero(kinds & POINT)
        symbols += np.count_nonzero(kinds & SYMBOL)
        state = kinds & IN_WORD
        turns = (np.flatnonzero(np.diff(state, prepend=np.uint8(inside))) + at).tolist()
        if inside:  # the word that the last stretch left open
            turns.insert(0, start)
        inside = int(state[-1])
        if inside:
            start = turns.pop()
        words += len(turns) // 2
        seen.update([text[a:b] for a, b in zip(turns[::2], turns[1::2], strict=True)])
    if inside:
        words += 1
        seen.add(text[start:])
    return words, len(seen), capitals, points, symbols


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["words", "different", "capitals", "points", "symbols"]
    for batch in batches:
        rows, hashes = np.zeros((len(batch), len(names)), dtype=np.int64), []
        for i, value in enumerate(batch.column("text")):
            text = value.as_buffer().to_pybytes()
            rows[i] = measured(text)
            hashes.append(hashlib.sha256(text).digest())
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*[batch.column(c) for c in kept], *[pa.array(rows[:, k]) for k in range(len(names))],
                               pa.array(hashes, pa.binary())], [*kept, *names, "hash"])


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per document: ``id``, ``part``, ``words``, ``different`` (words), ``capitals``, ``points``, ``symbols``
    and ``copy``, whether a document with a smaller id has the same text.

    Null texts and parts count as empty ones. Equal rows are no copies of each
    other, as neither has the smaller id, and a row with a null id is no copy.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = written(rows.mapInArrow(_measures, f"id {kind}, part string, words long, different long, capitals long, "
                                                 "points long, symbols long, hash binary"), "measures")
    groups = counted.groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return join_groups(counted, groups, "hash", "n", F.xxhash64("id")).withColumn(
        "copy", F.coalesce(F.col("id") > F.col("first"), F.lit(False))).drop("hash", "first", "n")


def outcomes(spark: SparkSession, filters: str) -> DataFrame:
    """For each set of filters that a document may fail, what becomes of it at each step of each order.

    One row per ``failures`` (the letters of the set), ``filter_order`` and ``step``,
    with 1 or 0 in ``kept``, ``removed``, ``redundant`` and ``unique_fails``.
    ``shapley`` counts the orders in which the step's filter is the one that
    removes such a document. The table depends on the number of filters alone.
    """
    rows = []
    for failures in ("".join(c) for n in range(len(filters) + 1) for c in combinations(filters, n)):
        share = factorial(len(filters)) // max(1, len(failures))
        for order in permutations(filters):
            gone = False
            for step, letter in enumerate(order, 1):
                fails = letter in failures
                rows.append((failures, "".join(order), step, int(not gone and not fails), int(fails and not gone),
                             int(fails and gone), int(failures == letter), share * fails))
                gone |= fails
    return spark.createDataFrame(rows, "failures string, filter_order string, step int, kept long, removed long, "
                                       "redundant long, unique_fails long, shapley long")


def audit(docs: DataFrame, filters: dict[str, Column], part_col: str = "part", lost: Sequence[str] = ("good", "toxic")) -> DataFrame:
    """Counts per part, order of the filters and step, over documents.

    ``filters`` gives each filter's letter its condition of failure (null:
    passes). A step's filter removes what fails it and is still there
    (``removed``); ``redundant`` counts what fails it but went earlier,
    ``unique_fails`` what fails nothing else, and ``kept`` what is left after
    the step. ``<name>_lost`` counts the removed documents whose boolean
    column ``name`` of ``lost`` is true. ``shapley`` is what the filter removes
    in all orders together, so divided by their number it is the filter's fair
    share. Documents are counted by the set of filters they fail first; an
    empty table gives no rows.
    """
    failures = F.concat(*[F.when(fails, F.lit(letter)).otherwise(F.lit("")) for letter, fails in filters.items()])
    counts = docs.groupBy(F.col(part_col).alias("part"), failures.alias("failures")).agg(
        F.count("*").alias("n"), *[F.count(F.when(F.col(c), 1)).alias(c) for c in lost])
    told = F.broadcast(outcomes(docs.sparkSession, "".join(filters)))
    number = ["kept", "removed", "redundant", "unique_fails"]
    return counts.join(told, "failures").groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.col("n") * F.col(c)).alias(c) for c in number],
        *[F.sum(F.col(c) * F.col("removed")).alias(f"{c}_lost") for c in lost],
        F.sum(F.col("n") * F.col("shapley")).alias("shapley"))
