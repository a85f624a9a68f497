"""Incremental extraction: rows whose ``last_updated`` falls in ``[lo, hi)``.

Against a live source this is a filtered scan (``spark.read.jdbc`` with the
predicate pushed into the database, split on the key with
``partitionColumn``); here the same filter runs against any DataFrame of
source rows, including the change logs read as a source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import ts_lit
from starloom.schemas import source

# The first extract starts here when no watermark has been committed.
DEFAULT_WATERMARK = dt.datetime(2020, 1, 1)


def extract_window(rows: DataFrame, table: str, lo=DEFAULT_WATERMARK, hi=None) -> DataFrame:
    """Source columns of rows with ``lo <= last_updated < hi``; an absent bound
    is open. Rows equal in every source column count once, so windows that
    tile a range return each of its rows exactly once."""
    t = source(table)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("last_updated") >= ts_lit(lo))
    if hi is not None:
        cond = cond & (F.col("last_updated") < ts_lit(hi))
    return rows.where(cond).select(*t.columns).distinct()


def jdbc_source(spark: SparkSession, url: str, table: str, lo, hi, properties: dict | None = None,
                num_partitions: int | None = None, key_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Rows of a source database table changed in ``[lo, hi)``.

    The window predicate is pushed into the database; with ``key_bounds`` and
    ``num_partitions`` the scan is split on the table key across tasks.
    """
    t = source(table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", t.name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if key_bounds and num_partitions:
        reader = (reader.option("partitionColumn", t.key).option("lowerBound", key_bounds[0])
                  .option("upperBound", key_bounds[1]).option("numPartitions", num_partitions))
    return extract_window(reader.load(), table, lo, hi)
