"""English names of ISO 4217 currency codes.

The names come from the public ISO 4217 list (alphabetic code and entity
name), shipped beside this module as ``iso_4217.csv``. Callers may pass their
own list as a DataFrame with columns ``currency_code`` and ``currency_name``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NAMES_SCHEMA = T.StructType([
    T.StructField("currency_code", T.StringType(), False),
    T.StructField("currency_name", T.StringType(), False),
])


def iso_4217_pairs() -> list[tuple[str, str]]:
    """(code, name) pairs of the shipped ISO 4217 list."""
    text = resources.files("starloom.functions").joinpath("iso_4217.csv").read_text(encoding="utf-8")
    rows = [line.split(",", 1) for line in text.splitlines()[1:] if line.strip()]
    return [(code, name) for code, name in rows]


def currency_names(spark: SparkSession) -> DataFrame:
    """The ISO 4217 list as a small DataFrame (about 180 rows)."""
    return spark.createDataFrame(iso_4217_pairs(), NAMES_SCHEMA)
