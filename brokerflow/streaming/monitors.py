"""Streaming monitors: broker coverage per crawl date and run state.

Both keep their state in Spark's state store (a streaming aggregation in
update mode) and publish changed keys into a keyed table through
``foreachBatch``.  Their state is bounded by dates x roster brokers and by
the number of runs, never by the payload volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerflow.operators.payloads import parse_trade_rows
from brokerflow.operators.quality import COVERAGE_THRESHOLD
from brokerflow.operators.runs import fold_runs
from brokerflow.schemas import RUN_EVENTS
from brokerflow.sources.store import TableStore
from brokerflow.streaming.ingest import payload_stream

COVERAGE = "coverage"
COVERAGE_COLUMNS = "crawl_date string, delivered bigint, roster_size bigint, coverage double, passed boolean"
RUN_STATE = "run_state"


def merge_by_key(store: TableStore, name: str, rows: DataFrame, keys) -> None:
    """Upsert ``rows`` into a small keyed table (staged full rewrite)."""
    out = rows
    if store.exists(name):
        old = store.read(name).select(*rows.columns)
        out = rows.unionByName(old.join(rows.select(*keys), list(keys), "left_anti"))
    store.replace_table(out, name)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_coverage_monitor(
    spark: SparkSession,
    source: str,
    brokers: DataFrame,
    store: TableStore,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
    threshold: float = COVERAGE_THRESHOLD,
) -> None:
    """Keep per-date coverage of roster brokers up to date as files land.

    A roster code delivered on a date when a payload of that date with a
    matching code (ignoring case) gave at least one parsed row.  Late files
    count for their own date whenever they land; delivered sets only grow,
    so a verdict can turn from failed to passed but never back.
    """
    roster = brokers.select(F.upper("code").alias("_u"), "code")
    roster_size = brokers.select("code").distinct().count()
    landed = payload_stream(spark, source, glob, max_files)
    rows = (
        parse_trade_rows(landed)
        .select("crawl_date", F.upper("broker_code").alias("_u"))
        .join(roster, "_u")
        .select("crawl_date", "code")
    )
    # every landed date appears, with an empty set when nobody delivered
    dates = landed.select("crawl_date", F.lit(None).cast("string").alias("code"))
    delivered = rows.unionByName(dates).groupBy("crawl_date").agg(F.collect_set("code").alias("codes"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        n = F.size("codes").cast("bigint")
        cov = F.when(F.lit(roster_size) > 0, n / F.lit(roster_size)).cast("double")
        out = batch.select(
            "crawl_date",
            n.alias("delivered"),
            F.lit(roster_size).cast("bigint").alias("roster_size"),
            cov.alias("coverage"),
            F.coalesce(cov >= threshold, F.lit(False)).alias("passed"),
        )
        merge_by_key(store, COVERAGE, out, ["crawl_date"])

    _run(delivered, publish, checkpoint)


def run_state_stream(spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RUN_EVENTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_state_monitor(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep one current record per run as run events arrive.

    The fold is order-insensitive (min, max and max_by), so arrival order
    and repeated events do not change the result.
    """
    folded = fold_runs(run_state_stream(spark, source, glob, max_files))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        merge_by_key(store, RUN_STATE, batch, ["run_id"])

    _run(folded, publish, checkpoint)
