"""Reconciling two warehouses table by table.

Rows of both sides are tagged and grouped by key and all columns; a key is
differing when it is on one side only or its rows differ. The comparison is
one aggregation per table (no full outer join), so it scales like a
``groupBy`` and tolerates skewed keys through partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.facts import fact_current
from starloom.plans.warehouse import Warehouse
from starloom.schemas import CHANGING_DIMENSIONS, WAREHOUSE


def compare(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row: rows on each side and the number of differing keys."""
    cols = left.columns
    tagged = left.withColumn("_side", F.lit(1)).unionByName(right.select(*cols).withColumn("_side", F.lit(2)))
    by_row = tagged.groupBy(*cols).agg(
        F.bit_or("_side").alias("_sides"),
        F.sum(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("_n1"),
        F.sum(F.when(F.col("_side") == 2, 1).otherwise(0)).alias("_n2"),
    )
    by_key = by_row.groupBy(key).agg(
        F.sum("_n1").alias("_n1"), F.sum("_n2").alias("_n2"),
        F.max((F.col("_sides") != 3) | (F.col("_n1") != F.col("_n2"))).alias("_differs"),
    )
    return by_key.agg(
        F.sum("_n1").alias("rows_incremental"), F.sum("_n2").alias("rows_rebuild"),
        F.sum(F.when(F.col("_differs"), 1).otherwise(0)).alias("differing"),
    )


def reconcile(incremental: Warehouse, rebuild: Warehouse) -> DataFrame:
    parts = []
    for name in CHANGING_DIMENSIONS:
        key = WAREHOUSE[name].key
        parts.append(compare(incremental.dimension(name), rebuild.dimension(name), key)
                     .withColumn("table_name", F.lit(name)))
    parts.append(compare(fact_current(incremental.fact()), fact_current(rebuild.fact()), "sales_order_id")
                 .withColumn("table_name", F.lit("fact_current")))
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select(
        "table_name", F.coalesce(F.col("rows_incremental"), F.lit(0)).cast("long").alias("rows_incremental"),
        F.coalesce(F.col("rows_rebuild"), F.lit(0)).cast("long").alias("rows_rebuild"),
        F.col("differing").cast("long").alias("differing"),
    )
