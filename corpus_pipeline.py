"""Turns raw documents into packed training sequences.

Documents of poor quality go, one of each group of near-duplicates stays,
secrets are blanked, and what is left is packed. Each stage is written to the
session's shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerflow.llm import credentials, packing, quality_rules, simhash
from brokerflow.llm.word_pieces import WORD_TOKENIZER, tokenizer_file
from brokerflow.sources.store import new_store


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs, new_store(spark, "quality"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, new_store(spark, "near-duplicates"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return credentials.redact(docs, new_store(spark, "secrets"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("secret scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    store = new_store(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
