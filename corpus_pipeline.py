"""From raw documents to training tokens, in stages.

Bad documents go first, then copies and near copies; what is left is mixed to
target weights and encoded. ``run(spark, folder)`` applies the stages to the
folder's ``documents``; each writes its result, which the next one reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, exact, mixing, quality, similar
from starloom.llm.common import table, written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the folder's ``labels``, doesn't reject."""
    return quality.without_bad(docs, table(spark, sf_dir, "labels"), host_col="source", path_col="lang")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class that links of similar five-word sequences connect."""
    return similar.one_of_each_class(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, at most three times."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``tokens`` and the ``text`` decoded from them."""
    ranks = byte_bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        F.col("id").alias("doc_id"), "tokens", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
