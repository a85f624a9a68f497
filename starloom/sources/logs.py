"""Reading the change logs.

A change log holds every captured version of one source table. The logs are
stored as Parquet with the declared schema of ``starloom.schemas``; reading
with that schema (never inferring one) keeps types stable across packets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import SOURCE_ORDER, source


def log_path(root: str, table: str) -> str:
    """Location of a table's change log under ``root``."""
    return f"{root.rstrip('/')}/{source(table).log_name}.parquet"


def read_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The change log of ``table`` (source or log name) with its declared schema."""
    t = source(table)
    return spark.read.schema(t.log_schema).parquet(log_path(root, table))


class Logs:
    """The change logs of all source tables under one folder.

    Each access builds a fresh lazy scan, so filters written after it are
    pushed into the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getitem__(self, table: str) -> DataFrame:
        return read_log(self.spark, self.root, table)

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in SOURCE_ORDER}
