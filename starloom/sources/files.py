"""Asking the cluster's file system about paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever file system ``path`` names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The names of files and folders that match a pattern such as ``/data/part=*``, without their paths."""
    at = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(at)
    return sorted(status.getPath().getName() for status in found or [])


class Staged:
    """Rows computed once and kept in a new folder under ``root``, until ``remove`` deletes that folder.

    Unlike a cached DataFrame, the copy has as many parts as its size asks for,
    survives lost executors, and isn't computed again when a table that it was
    made from is written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/{uuid.uuid4().hex}"

    def write(self, rows: DataFrame) -> DataFrame:
        rows.write.mode("error").parquet(self.path)
        return self.spark.read.schema(rows.schema).parquet(self.path)

    def remove(self) -> None:
        at = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        at.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(at, True)
