"""The calendar dimension: one row per day of an inclusive range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import day_name, iso_weekday, month_name

DEFAULT_START = dt.date(2020, 1, 1)
DEFAULT_END = dt.date(2030, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
             pad_names: bool = True) -> DataFrame:
    """``dim_date`` rows from ``start`` to ``end`` inclusive.

    Days are generated by ``explode(sequence(...))`` from one seed row, so the
    calendar never passes through the driver; weekday is ISO (Monday 1).
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_id")
    )
    d = F.col("date_id")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        iso_weekday(d).alias("day_of_week"),
        day_name(d, pad_names).alias("day_name"),
        month_name(d, pad_names).alias("month_name"),
        F.quarter(d).alias("quarter"),
    )
