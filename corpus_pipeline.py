"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written and read back as
the next stage's documents. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import packing, quality_rules, secret_scan, simhash
from shelfwise.llm.components import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the rules learned from the folder's labels reject."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets in the texts by a mask."""
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts and joins the documents into sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [("quality rules", keep_good), ("near duplicates", drop_near_duplicates), ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents of `folder`, after every stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
