"""Readers for the input tables.

Every table is read with its declared schema, so no job pays for schema
inference and a drifted file fails loudly instead of changing types.  A
table is either ``<root>/<name>.parquet`` (one file or a folder of part
files) or ``<root>/<name>`` (a folder, possibly partitioned).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from brokerflow.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    candidate = os.path.join(root, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in root:
        return candidate
    return os.path.join(root, name)


def stream_path(root: str, name: str) -> str:
    """Location of table ``name`` for a file stream.

    A stream takes a folder or a pattern, not one file; as a pattern that only
    fits the table itself, the location serves for a file and a folder alike.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
