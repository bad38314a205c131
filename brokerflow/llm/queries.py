"""The corpus operators with production settings, over the tables of one folder.

Each function takes ``(spark, tables_dir)`` and covers the whole table that it
reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brokerflow.llm import byte_pieces, credentials, domain_scores, packing, page_text, personal_data, quality_rules, simhash
from brokerflow.llm import token_counts as counting
from brokerflow.llm.word_pieces import WORD_TOKENIZER, tokenizer_file
from brokerflow.sources.store import new_store


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = packing.packed_documents(documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER))
    return packing.piece_checksums(pieces)


def domain_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more each document is like the well-written, harmless ones than like the whole corpus."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    wanted = labels.where("quality = 1 AND toxic = 0")
    return domain_scores.score(documents(spark, tables_dir), wanted, tokenizer_file(WORD_TOKENIZER))


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level ids and of the text decoded from them."""
    return byte_pieces.encoding_digests(documents(spark, tables_dir), tokenizer_file(byte_pieces.BYTE_TOKENIZER))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash and the component of near-duplicates that it belongs to."""
    return simhash.near_duplicates(documents(spark, tables_dir))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets and linked credential parts in each document."""
    return credentials.report(documents(spark, tables_dir))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether it keeps within its group's limits."""
    return quality_rules.report(documents(spark, tables_dir))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    return counting.count_tokens(documents(spark, tables_dir), tokenizer_file(WORD_TOKENIZER))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.report(documents(spark, tables_dir))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return page_text.extract(pages, new_store(spark, "page-text"))
