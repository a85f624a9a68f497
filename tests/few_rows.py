"""Change logs of a few rows each, made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from starloom.schemas import SOURCE_ORDER, source


def check(n: int) -> dt.datetime:
    """The n-th check, a quarter of an hour after the one before."""
    return dt.datetime(2025, 3, 1) + dt.timedelta(minutes=15 * n)


def filled(kind: T.DataType, name: str, key: int):
    """A value for a column that a test doesn't care about."""
    if name.startswith("agreed_") and name.endswith("_date"):
        return "2025-04-01"
    return {"bigint": 1, "int": 5, "string": f"{name} {key}", "boolean": True, "decimal(10,2)": Decimal("2.50"),
            "timestamp_ntz": dt.datetime(2025, 2, 1)}[kind.simpleString()]


def row(table: str, key: int, n: int, **values) -> dict:
    """A row of a log: ``key`` as the n-th check captured it."""
    t = source(table)
    made = {f.name: filled(f.dataType, f.name, key) for f in t.log_schema}
    return made | {t.key: key, "checked_at": check(n), "row_seq": key, "last_updated": check(n)} | values


# What an order refers to, captured by the first check.
PARENTS = {name: [row(name, 1, 0)] for name in ("address", "counterparty", "currency", "department", "design", "staff")}
PARENTS["currency"][0]["currency_code"] = "GBP"


def write_logs(spark, folder: str, tables: dict[str, list[dict]], mode: str = "append") -> str:
    """Adds a file to each log; a log that ``tables`` leaves out gets one without rows."""
    for name in SOURCE_ORDER:
        t = source(name)
        rows = [tuple(r[c] for c in t.log_schema.names) for r in tables.get(t.name, [])]
        spark.createDataFrame(rows, t.log_schema).coalesce(1).write.mode(mode).parquet(f"{folder}/{t.log_name}.parquet")
    return folder
