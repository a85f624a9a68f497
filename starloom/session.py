"""Session settings and the shared working folder.

Jobs that materialise intermediate state (checkpoints, warehouse snapshots of
examples, streaming checkpoints) place it under the folder the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so work
written there survives the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC so timestamps without time zone never
# shift, adaptive execution so shuffles coalesce and skewed partitions split,
# and Parquet timestamps read without time zone.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``RECOMMENDED_CONF`` to a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if the session sets one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the shared checkpoint folder.

    Raises if the session names no checkpoint folder: a machine-local default
    would not be visible to other executors.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/starloom/{purpose}-{uuid.uuid4().hex[:12]}"
