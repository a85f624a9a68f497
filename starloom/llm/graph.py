"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import join_groups, written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is linked with directly or not, for every id in ``links`` (``a``, ``b``).

    Links are turned by two steps, until nothing changes: each id links its
    larger neighbours to its smallest one, then its smaller ones likewise. The
    number of rounds grows with the logarithm of the longest chain.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _turned(both, "b > a")
        links = written(_turned(links, "b < a"), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())


def _turned(links: DataFrame, which: str) -> DataFrame:
    """Each id's neighbours ``which``, and for smaller ones the id itself, linked to the smallest of its neighbours and itself."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), F.count("*").alias("size"))
    turned = join_groups(links, least, "a", "size", F.xxhash64("b")).where(which).select(F.col("b").alias("a"), F.col("least").alias("b"))
    if which == "b < a":
        turned = turned.unionByName(least.select("a", F.col("least").alias("b")))
    return turned.where("a != b").distinct()
