"""Move facts from the old layout (with a side column) to the current one.

The old key included ``table_type`` (buy or sell).  Dropping it is only
safe when no (broker_code, symbol, trade_date) repeats; otherwise nothing is
written.  On success the facts are rewritten and the rollups and insight
history are emptied so the next refresh rebuilds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerflow.operators.quality import duplicate_keys
from brokerflow.schemas import TRADE_FACTS
from brokerflow.sources import sinks
from brokerflow.sources.store import TableStore

RESULT_SCHEMA = "status string, legacy_rows bigint, duplicate_keys bigint, rows_written bigint"


def migrate_legacy_trades(legacy: DataFrame, store: TableStore) -> DataFrame:
    """Check the narrowed key, then rewrite the facts; one status row."""
    spark = legacy.sparkSession
    counts = legacy.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    dups = duplicate_keys(legacy).agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if dups > 0:
        return spark.createDataFrame([("failed", counts, dups, 0)], RESULT_SCHEMA)
    facts = legacy.drop("table_type").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    sinks.load_facts(store, facts.select(*TRADE_FACTS.fieldNames()))
    written = sinks.read_facts(store).count()
    for name in (*sinks.ROLLUP_TABLES.values(), sinks.INSIGHTS):
        if store.exists(name):
            store.write(spark.createDataFrame([], store.read(name).schema), name)
    return spark.createDataFrame([("migrated", counts, 0, written)], RESULT_SCHEMA)
