"""Deletions at the source as part of the change history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.time import ts_lit
from starloom.operators.tracing import deleted_rows
from starloom.operators.versions import latest_row_versions
from starloom.schemas import CHECKED_AT, source
from starloom.sources.files import exists
from starloom.sources.logs import Logs

SCHEMA = "table_name string, key_value long, deleted_at timestamp_ntz, last_updated timestamp_ntz"


class Deletions:
    """Recorded deletions, under ``root``; nothing in the logs is removed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def recorded(self) -> DataFrame:
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], SCHEMA)
        return self.spark.read.schema(SCHEMA).parquet(self.root)

    def capture(self, logs: Logs, held: dict[str, DataFrame], hi) -> DataFrame:
        """Record the ids of each table in ``held`` that its source no longer holds at ``hi``; returns all recorded at ``hi``."""
        found = reduce(lambda a, b: a.unionByName(b), [deleted_rows(logs[t], t, ids, hi) for t, ids in held.items()])
        known = self.recorded().where(F.col("deleted_at") == ts_lit(hi)).select("table_name", "key_value")
        new = found.join(known, ["table_name", "key_value"], "left_anti").withColumn("deleted_at", ts_lit(hi))
        new.select("table_name", "key_value", "deleted_at", "last_updated").write.mode("append").parquet(self.root)
        return self.recorded().where(F.col("deleted_at") == ts_lit(hi))

    def current_rows(self, logs: Logs, table: str, as_of=None) -> DataFrame:
        """The latest row of each key as of a time, without keys deleted by then and not captured since."""
        t = source(table)
        gone = self.recorded().where(F.col("table_name") == t.name)
        gone = gone if as_of is None else gone.where(F.col("deleted_at") <= ts_lit(as_of))
        gone = gone.groupBy(F.col("key_value").alias("_key")).agg(F.max("deleted_at").alias("_gone"))
        rows = latest_row_versions(logs[table], t.key, as_of)
        return rows.join(gone, (F.col(t.key) == F.col("_key")) & (F.col(CHECKED_AT) <= F.col("_gone")), "left_anti")
