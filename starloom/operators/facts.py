"""The sales fact: deltas, serial record ids and the current-version view.

A *version* of an order is a set of log rows equal in all source columns; the
same version may be captured again by a later check. The fact holds one row
per version (an updated order gains a row), numbered by a serial id that keeps
increasing across loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_from_text
from starloom.functions.time import date_part, time_part
from starloom.operators.versions import first_captures, in_window
from starloom.schemas import SOURCES, WAREHOUSE

SALES = SOURCES["sales_order"]
FACT = WAREHOUSE["fact_sales_order"]
# Columns of a fact delta: the fact without its serial id.
DELTA_COLUMNS = FACT.columns[1:]
# Default width of the id ranges that serial numbering counts separately.
SERIAL_BUCKET_WIDTH = 1 << 16


def fact_columns(agreed_dates_as_text: bool = True) -> list[Column]:
    """Source columns of ``sales_order`` reshaped into the fact delta's columns.

    Timestamps split into a date and a ``HH:mm:ss.ffffff`` time of day;
    ``staff_id`` becomes ``sales_staff_id``. Agreed dates stay the stored text
    unless ``agreed_dates_as_text`` is off, when valid text becomes a date.
    """
    def agreed(c: str) -> Column:
        return F.col(c) if agreed_dates_as_text else date_from_text(c).alias(c)

    return [
        F.col("sales_order_id"),
        date_part("created_at").alias("created_date"),
        time_part("created_at").alias("created_time"),
        date_part("last_updated").alias("last_updated_date"),
        time_part("last_updated").alias("last_updated_time"),
        F.col("staff_id").alias("sales_staff_id"),
        F.col("counterparty_id"),
        F.col("units_sold"),
        F.col("unit_price"),
        F.col("currency_id"),
        F.col("design_id"),
        agreed("agreed_payment_date"),
        agreed("agreed_delivery_date"),
        F.col("agreed_delivery_location_id"),
    ]


def version_hash() -> Column:
    """Tells the versions of an order apart: a hash of all source columns, and of which are null."""
    return F.xxhash64(*SALES.columns, *[F.col(c).isNull() for c in SALES.columns])


def fact_delta(sales_order: DataFrame, lo=None, hi=None) -> DataFrame:
    """One row per distinct order version captured in ``(lo, hi]``, in the
    fact delta's shape (agreed dates as stored text)."""
    return in_window(sales_order, lo, hi).select(*SALES.columns).distinct().select(*fact_columns())


def versions(sales_order: DataFrame, hi=None) -> DataFrame:
    """Distinct order versions up to ``hi`` with their first capture."""
    return first_captures(sales_order, SALES.columns, hi)


def assign_serial_ids(df: DataFrame, group: str, order_key: str, tie: str | list[str],
                      start: int | Column = 0, id_column: str = "sales_record_id",
                      bucket_width: int = SERIAL_BUCKET_WIDTH) -> DataFrame:
    """Number rows 1, 2, 3 ... (plus ``start``) in order of ``(group, order_key, tie)``.

    A global ``row_number()`` would move every row into one task, and a single
    group (the first, backfill check) may hold a third of the data. Rows are
    therefore split into buckets of ``order_key // bucket_width`` within each
    group: the bucket counts (one row per bucket) give each bucket's offset
    through two small windows (per group, then over group totals, which are as
    many as there are checks), and rows are numbered inside their bucket. The
    join back and the numbering share one hash partitioning on the bucket.
    The result equals a global numbering by ``(group, order_key, tie)``.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_key) / F.lit(bucket_width)).cast("long"))
    counts = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    in_group = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before_in_group", F.coalesce(F.sum("_n").over(in_group), F.lit(0)))
    totals = counts.groupBy(group).agg(F.sum("_n").alias("_group_n"))
    across = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before_group", F.coalesce(F.sum("_group_n").over(across), F.lit(0)))
    offsets = counts.join(totals, group).select(
        group, "_bucket", (F.col("_before_group") + F.col("_before_in_group")).alias("_offset")
    )
    ties = [tie] if isinstance(tie, str) else list(tie)
    within = Window.partitionBy(group, "_bucket").orderBy(order_key, *ties)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        bucketed.join(offsets, [group, "_bucket"])
        .withColumn(id_column, (start_col + F.col("_offset") + F.row_number().over(within)).cast("long"))
        .drop("_bucket", "_offset")
    )


def fact_record_ids(sales_order: DataFrame, hi=None, start: int = 0) -> DataFrame:
    """Serial ids of all versions up to ``hi``, numbered by first capture time,
    then order id, then position."""
    numbered = assign_serial_ids(
        versions(sales_order, hi), "first_checked_at", "sales_order_id", "first_row_seq", start
    )
    return numbered.select("sales_record_id", "sales_order_id", "last_updated", "first_checked_at")


def fact_current(fact: DataFrame) -> DataFrame:
    """The current version of each order: greatest last-updated date, then
    time, then record id."""
    w = Window.partitionBy("sales_order_id").orderBy(
        F.col("last_updated_date").desc(), F.col("last_updated_time").desc(),
        F.col("sales_record_id").desc(),
    )
    return fact.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
