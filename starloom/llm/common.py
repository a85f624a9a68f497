"""Shared steps of the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import work_dir

# Groups joined by broadcast: the largest ones, so any other group holds at
# most one row in LARGEST.
LARGEST = 1000

# Bits of the largest bitmap that is broadcast: 128 MB.
MOST_BITS = 30

# A column that tells rows apart, whatever their ids.
ROW = "_row"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id`` and ``text`` (null: empty); other columns, whatever their names, are left behind."""
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once: written as Parquet to the cluster's shared folder and read back.

    The copy survives lost executors and cuts the lineage.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, id_col: str) -> DataFrame:
    """``docs`` with a value of its own for each row in ``ROW``.

    That is the id, as long as all rows have one and no two the same. Otherwise
    the rows are numbered in a written copy, so that the numbers never change.
    """
    if docs.groupBy(id_col).count().where((F.col("count") > 1) | F.col(id_col).isNull()).isEmpty():
        return docs.withColumn(ROW, F.col(id_col))
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def without(rows: DataFrame, gone: DataFrame, id_col: str) -> DataFrame:
    """``rows`` whose ``id_col`` isn't an ``id`` of ``gone``.

    Rows that a bitmap of the ids in ``gone`` doesn't know stay where they are.
    Only the others, hardly more than those that go, are shuffled to meet them.
    """
    # Numbers of another type have other hashes.
    gone = written(gone.select(F.col("id").cast(rows.schema[id_col].dataType).alias("_gone")), "gone")
    bits = bits_for(gone.count())
    marks = sieve(gone.select(F.xxhash64("_gone").alias("key")), "key", bits)
    known = sifted(rows, F.xxhash64(id_col), marks, bits)
    return known.where("not _maybe").drop("_maybe").unionByName(
        known.where("_maybe").drop("_maybe").join(gone, F.col(id_col) == F.col("_gone"), "left_anti"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: Column) -> DataFrame:
    """Left join of ``rows`` to ``groups``, which has one row per ``key`` and its number of rows in ``size``.

    A key may hold a large part of all rows. The ``LARGEST`` biggest groups are
    broadcast (that many rows at most), and their rows are dealt out by
    ``spread`` while the others meet their group in a shuffle.
    """
    values = [c for c in groups.columns if c != key]
    top = groups.orderBy(F.col(size).desc(), key).limit(LARGEST).select(
        F.col(key).alias("_top"), *[F.col(c).alias(f"_top_{c}") for c in values])
    rest = groups.select(F.col(key).alias("_key"), F.lit(0).alias("_found"), *[F.col(c).alias(f"_rest_{c}") for c in values])
    first = rows.join(F.broadcast(top), F.col(key) == F.col("_top"), "left")
    found = F.col("_top").isNotNull()
    # Rows that have their group already get a key of their own kind, which matches nothing.
    dealt = first.withColumns({
        "_deal": F.when(found, spread.cast("string").cast(groups.schema[key].dataType)).otherwise(F.col(key)),
        "_done": found.cast("int"),
    })
    both = dealt.join(rest, (F.col("_deal") == F.col("_key")) & (F.col("_done") == F.col("_found")), "left")
    return both.select(*[F.col(c) for c in rows.columns],
                       *[F.coalesce(f"_top_{c}", f"_rest_{c}").alias(c) for c in values])


def bits_for(keys: int) -> int:
    """The size of a bitmap, as a power of two, of which ``keys`` hashes fill at most an eighth.

    Beyond 2**27 keys it stays at ``MOST_BITS`` and fills up: more rows pass
    the sieve than belong, which costs time but changes no result.
    """
    return min(MOST_BITS, max(23, (8 * keys).bit_length()))


def sieve(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """A bitmap of the hashes in column ``key``: at most ``2**bits / 32768`` rows of 4 KB."""
    slot = F.pmod(F.col(key), F.lit(1 << bits)) + 1
    return keys.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))


def sift(rows: DataFrame, key: Column, kept: DataFrame, bits: int) -> DataFrame:
    """The rows whose hash ``key`` may be in the sieve ``kept``; a few others pass too."""
    return _in_sieve(rows, key, kept, bits, "inner").where("_maybe").drop("_maybe")


def sifted(rows: DataFrame, key: Column, kept: DataFrame, bits: int) -> DataFrame:
    """All ``rows``, with ``_maybe``: whether the hash ``key`` may be in the sieve ``kept``."""
    return _in_sieve(rows, key, kept, bits, "left")


def _in_sieve(rows: DataFrame, key: Column, kept: DataFrame, bits: int, how: str) -> DataFrame:
    slot = F.pmod(key, F.lit(1 << bits)) + 1
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    bit = F.element_at(F.array(*[F.lit(1 << i) for i in range(8)]), (at % 8 + 1).cast("int"))
    return (rows.join(F.broadcast(kept), F.bitmap_bucket_number(slot) == F.col("_bucket"), how)
            .withColumn("_maybe", F.coalesce(byte.bitwiseAND(bit) > 0, F.lit(False))).drop("_bucket", "_bits"))
