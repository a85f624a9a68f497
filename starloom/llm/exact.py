"""Exact duplicates, found by refining groups: length, hash of the beginning, hash of the whole text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import ROW, bits_for, join_groups, sieve, sift, texts, with_row_keys, without, written


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix: int = 256) -> DataFrame:
    """One row per text that occurs more than once: ``id``, ``keep_id``, ``group_size``.

    Texts are equal when they are identical; null counts as the empty text. The
    row with the largest id stays. A row that repeats, id included, counts as
    often as it occurs. An empty table has no duplicates.

    A first pass keeps each text's length and a hash of its first ``prefix``
    characters. Lengths that occur once drop out, then beginnings that occur
    once. Only the texts left are hashed as a whole. Survivors are recognised
    by a bitmap that grows with the table, so no text is shuffled.
    """
    docs = texts(docs, id_col, text_col)
    length = F.octet_length("text").cast("long")
    start = F.xxhash64(length, F.substring("text", 1, prefix))
    brief = written(docs.select(length.alias("length"), start.alias("start")), "beginnings")
    # A beginning that repeats has two rows or more.
    bits = bits_for(brief.count() // 2)
    lengths = brief.groupBy("length").count().where("count > 1").select(F.xxhash64("length").alias("key"))
    starts = (sift(brief, F.xxhash64("length"), sieve(lengths, "key", bits), bits)
              .groupBy("start").count().where("count > 1"))
    alike = sift(docs.select("id", "text", start.alias("start")), F.col("start"), sieve(starts, "start", bits), bits)
    hashed = written(alike.select("id", F.sha2("text", 256).alias("hash")), "hashes")
    groups = hashed.groupBy("hash").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    found = join_groups(hashed, groups, "hash", "group_size", F.xxhash64("id"))
    return found.where("keep_id is not null").select("id", "keep_id", "group_size")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text stays under a larger id; all columns are kept.

    Of rows with equal ids and texts one stays. Ids may repeat or be null (the
    smallest of all): rows are told apart all the same, and no text is lost.
    """
    keyed = with_row_keys(docs, id_col)
    keyed = keyed.withColumn(ROW, F.struct(F.col(id_col).alias("id"), F.col(ROW).alias("row")))
    gone = exact_duplicates(keyed, ROW, text_col).where("id != keep_id").select("id")
    return without(keyed, gone, ROW).drop(ROW)
