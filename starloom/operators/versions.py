"""Versions of keys in a change log.

"Latest" follows capture order: the newest check wins, then the last position
inside it. ``last_updated`` is never compared, so a late row captured after a
newer version still wins, exactly as a reader of the packets would see it.

All operators here shuffle on the table key only. Top-1 per key is written as
``row_number() == 1`` so Spark plans a partial ``WindowGroupLimit`` before the
exchange: each map task keeps one row per key, whatever the number of versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.time import ts_lit
from starloom.schemas import CHECKED_AT, ROW_SEQ


def up_to(log: DataFrame, hi) -> DataFrame:
    """Rows captured at or before ``hi`` (all rows when ``hi`` is None)."""
    return log if hi is None else log.where(F.col(CHECKED_AT) <= ts_lit(hi))


def in_window(log: DataFrame, lo, hi) -> DataFrame:
    """Rows captured in the run window ``(lo, hi]``; an absent bound is open."""
    out = up_to(log, hi)
    return out if lo is None else out.where(F.col(CHECKED_AT) > ts_lit(lo))


def distinct_captures(log: DataFrame, key: str) -> DataFrame:
    """Drop exact repeats of captured rows.

    A captured row is identified by its key, check and position; rows equal in
    those three are copies, so de-duplicating on them equals a whole-row
    distinct while shuffling three columns instead of all.
    """
    return log.dropDuplicates([key, CHECKED_AT, ROW_SEQ])


def capture_order_desc() -> list[Column]:
    return [F.col(CHECKED_AT).desc(), F.col(ROW_SEQ).desc()]


def latest_row_versions(log: DataFrame, key: str, hi=None) -> DataFrame:
    """One row per key: its latest capture as of ``hi``, all columns."""
    w = Window.partitionBy(key).orderBy(*capture_order_desc())
    return (
        up_to(log, hi)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def newest_by_source_time(log: DataFrame, key: str) -> DataFrame:
    """One row per key: the greatest ``last_updated``, then the latest capture."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).desc() for c in ("last_updated", CHECKED_AT, ROW_SEQ)])
    return log.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def version_history(log: DataFrame, key: str, hi=None) -> DataFrame:
    """Every capture up to ``hi`` with ``version_rank``: its rank among the
    captures of its key in capture order, from 1. Exact repeats count once."""
    w = Window.partitionBy(key).orderBy(F.col(CHECKED_AT), F.col(ROW_SEQ))
    return distinct_captures(up_to(log, hi), key).withColumn(
        "version_rank", F.row_number().over(w).cast("int")
    )


def latest_for_keys(log: DataFrame, key: str, keys: DataFrame, hi=None, keys_column: str | None = None) -> DataFrame:
    """The latest capture of each requested key.

    ``keys`` is a DataFrame, so the request list can be as large as the log.
    The semi join runs before the window, so only requested keys are ranked;
    repeated and null ids in the request collapse in the semi join.
    """
    kc = keys_column or key
    wanted = keys.select(F.col(kc).alias(key)).where(F.col(key).isNotNull())
    return latest_row_versions(up_to(log, hi).join(wanted, key, "left_semi"), key)


def snapshot_as_of(log: DataFrame, key: str, source_columns: list[str], t) -> DataFrame:
    """The source table as the poll saw it at ``t``: latest capture per key,
    without the capture columns."""
    return latest_row_versions(log, key, t).select(*source_columns)


def first_captures(log: DataFrame, source_columns: list[str], hi=None) -> DataFrame:
    """Distinct versions (rows equal in all source columns, of which the key is
    the first) with their first capture: ``first_checked_at`` and ``first_row_seq``.

    Rows are dealt out by key before they are grouped. So no task that reads
    the log sorts it, as few versions are captured twice, and what follows per
    key, such as picking its current version, needs no further shuffle.
    """
    first = F.min(F.struct(F.col(CHECKED_AT), F.col(ROW_SEQ)))
    return (
        up_to(log, hi)
        .repartition(source_columns[0])
        .groupBy(*source_columns)
        .agg(first.alias("_first"))
        .select(
            *source_columns,
            F.col(f"_first.{CHECKED_AT}").alias("first_checked_at"),
            F.col(f"_first.{ROW_SEQ}").alias("first_row_seq"),
        )
    )
