"""A table replaced by whole snapshots, with the current one named by a pointer log.

Each publication writes a new snapshot folder, never the one readers are
using, and then appends one pointer record (a single file). Readers follow the
newest pointer, so a reader sees the old or the new snapshot, never a mix.
For catalogs that support ``MERGE``, ``DataFrame.mergeInto`` replaces this.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.warehouse import run_id
from starloom.sources.files import exists

POINTER_SCHEMA = "snapshot long, folder string"


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _pointers(self) -> DataFrame:
        return self.spark.read.schema(POINTER_SCHEMA).parquet(f"{self.root}/_current")

    def current_folder(self) -> str | None:
        """Folder of the newest published snapshot (the latest ``as_of``, then
        the latest publication)."""
        if not exists(self.spark, f"{self.root}/_current"):
            return None
        rows = self._pointers().orderBy(F.col("snapshot").desc(), F.col("folder").desc()).limit(1).collect()
        return rows[0]["folder"] if rows else None

    def publish(self, df: DataFrame, as_of) -> str:
        """Write ``df`` as a new snapshot for ``as_of`` and make it current.

        Every publication writes a folder of its own, so a snapshot that is
        being read is never overwritten; an unfinished write is never pointed at.
        """
        sid = run_id(as_of)
        folder = f"snapshot={sid}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        self.spark.createDataFrame([(sid, folder)], POINTER_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_current")
        return folder

    def current(self) -> DataFrame:
        folder = self.current_folder()
        if folder is None:
            raise ValueError(f"no snapshot published under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{folder}")
