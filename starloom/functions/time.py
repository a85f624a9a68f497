"""Timestamp literals and the split of timestamps into date and time of day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time of day as stored in the warehouse: always six fraction digits.
TIME_OF_DAY_FORMAT = "HH:mm:ss.SSSSSS"
# Timestamps as text in packets and reports: always six fraction digits.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def ts_lit(value: str | dt.datetime | None) -> Column | None:
    """A timestamp-without-time-zone literal, or None for an absent bound."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_part(ts: str | Column) -> Column:
    """The calendar date of a timestamp."""
    return F.to_date(ts)


def time_part(ts: str | Column) -> Column:
    """The time of day of a timestamp as ``HH:mm:ss.ffffff``."""
    return F.date_format(ts, TIME_OF_DAY_FORMAT)
