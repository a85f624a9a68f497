"""Reading Parquet files of which some may not have the declared column types."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REJECTED = "reason string, row string"


def _fits(found: T.DataType, declared: T.DataType) -> bool:
    """Whether every value of a stored type is one of the declared type, and Parquet readers widen it."""
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    if isinstance(declared, T.LongType):
        return isinstance(found, T.IntegralType)
    return found == declared


def misfits(found: T.StructType, declared: T.StructType) -> tuple[str, ...]:
    """The declared columns that a file stores with a type that doesn't fit."""
    return tuple(f.name for f in declared if f.name in found.names and not _fits(found[f.name].dataType, f.dataType))


def _common_schema(spark: SparkSession, files: list[str]) -> T.StructType | None:
    """The schema that all files share, their columns taken together, or None if types differ."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*files).schema
    except Py4JJavaError as error:
        if "[CANNOT_MERGE_SCHEMAS]" not in error.java_exception.toString():
            raise
        return None


def read_declared(spark: SparkSession, files: list[str], declared: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of ``files`` in the ``declared`` schema, and those of files that don't fit it.

    The latter keep all their columns, as JSON in ``row``; ``reason`` names the
    columns at fault. A column that a file lacks is null, and one that isn't
    declared is left out. The types are read from all files at once; only if
    they differ is each file looked at. A file that can't be read at all raises.
    """
    if not files:
        return spark.createDataFrame([], declared), spark.createDataFrame([], REJECTED)
    shared = _common_schema(spark, files)
    if shared is not None:
        groups = {misfits(shared, declared): {shared.json(): files}}
    else:
        with ThreadPoolExecutor(max_workers=8) as pool:
            schemas = list(pool.map(lambda file: spark.read.parquet(file).schema, files))
        groups = {}
        for file, schema in zip(files, schemas):
            groups.setdefault(misfits(schema, declared), {}).setdefault(schema.json(), []).append(file)
    fitting = [file for alike in groups.pop((), {}).values() for file in alike]
    rows = spark.read.schema(declared).parquet(*fitting) if fitting else spark.createDataFrame([], declared)
    rejected = [spark.read.parquet(*alike).select(F.lit("type:" + ",".join(columns)).alias("reason"), F.to_json(F.struct("*")).alias("row"))
                for columns, by_schema in groups.items() for alike in by_schema.values()]
    return rows, reduce(lambda a, b: a.unionByName(b), rejected, spark.createDataFrame([], REJECTED))
