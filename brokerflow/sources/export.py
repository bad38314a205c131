"""Archive export: parsed rows and batch metadata as JSON Lines per date."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerflow.schemas import MEASURES

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("broker_code", T.StringType()),
        T.StructField("broker_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASURES],
        T.StructField("crawl_timestamp", T.StringType()),
        T.StructField("crawl_date", T.StringType()),
    ]
)


def export_json(parsed: DataFrame, summary: DataFrame, out: str, broker_code: str | None = None) -> None:
    """Write parsed rows and a manifest per crawl date under ``out``.

    ``out/data/crawl_date=D/`` holds UTF-8 JSON Lines of that date's rows;
    ``out/manifest/crawl_date=D/`` holds one JSON object with the date's
    batch summary.  ``broker_code`` restricts the export to one broker.
    """
    rows = parsed.select(*[f.name for f in EXPORT_SCHEMA.fields])
    if broker_code is not None:
        rows = rows.where(F.col("broker_code") == broker_code)
    rows.write.mode("overwrite").option("encoding", "UTF-8").partitionBy("crawl_date").json(os.path.join(out, "data"))
    (
        summary.repartition("crawl_date")
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .partitionBy("crawl_date")
        .json(os.path.join(out, "manifest"))
    )


def read_export(spark: SparkSession, out: str) -> DataFrame:
    """The exported data files read back with their declared schema."""
    return spark.read.schema(EXPORT_SCHEMA).json(os.path.join(out, "data")).select(
        "broker_code", "broker_name", "symbol", *MEASURES, "crawl_date", "crawl_timestamp"
    )
