"""Building the star schema for a run window from the change logs.

``star_dimensions`` gives the dimensions as of a check; ``rejection_reasons``
decides which fact versions the warehouse accepts; and ``build_star`` composes
both for one run covering everything up to ``hi`` (the initial load), which the
reports read.

What is returned are lazy DataFrame plans. Only the ids that no dimension holds
are looked up at once, and up to a checked number pass through the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.currency import currency_names
from starloom.functions.dates import date_from_text, is_invalid_date_text
from starloom.operators import dimensions as D
from starloom.operators.calendar import DEFAULT_END, DEFAULT_START, dim_date
from starloom.operators.checks import AGREED_DATE_COLUMNS, reference_flags
from starloom.operators.facts import (
    DELTA_COLUMNS, assign_serial_ids, fact_columns, fact_current, versions,
)
from starloom.operators.versions import latest_row_versions, up_to
from starloom.schemas import FACT_REFERENCES, SOURCES, WAREHOUSE
from starloom.sources.logs import Logs


def rejection_reasons(rows: DataFrame, valid_dims: dict[str, DataFrame],
                      calendar_start: dt.date = DEFAULT_START,
                      calendar_end: dt.date = DEFAULT_END, referring: DataFrame | None = None) -> DataFrame:
    """Add ``reasons``: why the warehouse would reject each fact version.

    ``rows`` are in the fact delta's shape (agreed dates as text). Reasons are
    ``type:<column>`` for an agreed date that is not a valid date,
    ``null:<column>`` for a null required column, and ``foreign_key:<column>``
    for a reference missing from the valid dimensions or the calendar. An
    empty array means the version is accepted. ``referring`` may name rows that
    hold the same references and are cheaper to read (see ``reference_flags``).
    """
    flagged = reference_flags(rows, valid_dims, calendar_start, calendar_end, referring)
    reasons: list[Column] = []
    for c in AGREED_DATE_COLUMNS:
        reasons.append(F.when(is_invalid_date_text(c), F.lit(f"type:{c}")))
    for c in DELTA_COLUMNS:
        reasons.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
    for c, _, _ in FACT_REFERENCES:
        reasons.append(F.when(~F.col(f"_ref_{c}"), F.lit(f"foreign_key:{c}")))
    flags = [f"_ref_{c}" for c, _, _ in FACT_REFERENCES]
    return flagged.withColumn(
        "reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull())
    ).drop(*flags)


@dataclass
class Star:
    """A star schema as lazy DataFrames.

    ``judged`` holds every fact version (delta shape, agreed dates as text)
    with its first capture and its rejection ``reasons``.
    """

    dims: dict[str, DataFrame]
    valid_dims: dict[str, DataFrame]
    dim_date: DataFrame
    judged: DataFrame

    @property
    def numbered(self) -> DataFrame:
        """All versions numbered by first capture; rejected ones keep their id."""
        return assign_serial_ids(self.judged, "first_checked_at", "sales_order_id", "first_row_seq")

    @property
    def fact(self) -> DataFrame:
        """The accepted fact versions with serial ids and typed agreed dates."""
        return _typed(self.numbered.where(F.size("reasons") == 0), with_id=True)

    @property
    def fact_current(self) -> DataFrame:
        """The current accepted version of every order, with its serial id."""
        return fact_current(self.fact)

    def current_facts(self) -> DataFrame:
        """The current accepted version of every order, without serial ids.

        Within one order, serial ids follow first capture, so ordering by
        ``last_updated`` and then first capture picks the same version as
        ``fact_current`` without numbering the whole fact.
        """
        w = Window.partitionBy("sales_order_id").orderBy(
            F.col("last_updated").desc(), F.col("first_checked_at").desc(), F.col("first_row_seq").desc())
        accepted = self.judged.where(F.size("reasons") == 0)
        return _typed(accepted.withColumn("_rn", F.row_number().over(w)).where("_rn = 1"), with_id=False)


def _typed(rows: DataFrame, with_id: bool) -> DataFrame:
    cols = [date_from_text(c).alias(c) if c in AGREED_DATE_COLUMNS else F.col(c) for c in DELTA_COLUMNS]
    return rows.select(*(["sales_record_id"] if with_id else []), *cols)


def star_dimensions(logs: Logs, hi=None, names: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five dimensions as of ``hi`` (every key), each source's latest
    versions computed once and shared between the dimensions that use them."""
    names = names if names is not None else currency_names(logs.spark)
    latest = {t: latest_row_versions(logs[t], SOURCES[t].key, hi)
              for t in ["address", "counterparty", "currency", "department", "design", "staff"]}
    address = latest["address"]
    parent = address.select([F.col(c).alias(f"p_{c}") for c in address.columns])
    counterparty = latest["counterparty"].join(parent, F.col("legal_address_id") == F.col("p_address_id"), "left")
    dept = latest["department"].select([F.col(c).alias(f"p_{c}") for c in latest["department"].columns])
    staff = latest["staff"].join(dept, F.col("department_id") == F.col("p_department_id"), "left")
    return {
        "dim_counterparty": D.counterparty_shape(counterparty),
        "dim_currency": latest["currency"].join(F.broadcast(names), "currency_code", "left").select(
            *WAREHOUSE["dim_currency"].columns),
        "dim_design": latest["design"].select(*WAREHOUSE["dim_design"].columns),
        "dim_location": address.select(F.col("address_id").alias("location_id"),
                                       *WAREHOUSE["dim_location"].columns[1:]),
        "dim_staff": D.staff_shape(staff),
    }


def required_present(name: str, df: DataFrame) -> DataFrame:
    """Rows of a dimension whose required columns are all present (for
    dimensions built from latest versions, whose keys are unique)."""
    t = WAREHOUSE[name]
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in t.required]))


def build_star(logs: Logs, hi=None, names: DataFrame | None = None,
               calendar_start: dt.date = DEFAULT_START, calendar_end: dt.date = DEFAULT_END) -> Star:
    """The warehouse as one run covering every capture up to ``hi``."""
    spark: SparkSession = logs.spark
    dims = star_dimensions(logs, hi, names)
    valid = {name: required_present(name, df) for name, df in dims.items()}
    rows = versions(logs["sales_order"], hi).select(
        *fact_columns(), "last_updated", "first_checked_at", "first_row_seq")
    captures = up_to(logs["sales_order"], hi).select(*fact_columns())
    judged = rejection_reasons(rows, valid, calendar_start, calendar_end, captures)
    return Star(dims, valid, dim_date(spark, calendar_start, calendar_end), judged)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


__all__ = ["Star", "build_star", "rejection_reasons", "star_dimensions"]
