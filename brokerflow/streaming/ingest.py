"""Restartable streaming load of landed payload files into the facts.

Landed payload files are read as a file stream with a declared schema and
merged into the fact store one micro-batch at a time (``foreachBatch``).
Progress lives in the checkpoint folder, so a stopped query resumes with
the files it has not committed.

The given fact table stays as it is: only trade dates that payloads touch are
written to the store, and all others are read where they lie.

Order independence: the stored facts carry the ordering of the payload row
that wrote them (crawl time, payload id, item position).  A payload row
always replaces a row that did not come from a payload; among payload rows
the greatest ordering wins, whichever micro-batch it arrived in.  Merging is
a ``max_by`` per key, so replaying a micro-batch, or a file delivered twice,
changes nothing, and the final table equals one batch upsert of all files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brokerflow.operators.payloads import parse_trade_rows, validate_trades
from brokerflow.schemas import BROKER_PAYLOADS, FACT_KEY, MEASURES, MONEY, TRADE_FACTS
from brokerflow.sources.sinks import fact_layout
from brokerflow.sources.store import TableStore

STREAM_FACTS = "trade_facts"
QUARANTINE = "rejected_rows"
ORDER = {"_from_payload": T.BooleanType(), "_ts": T.TimestampNTZType(), "_pid": T.LongType(), "_pos": T.IntegerType()}
MERGED = T.StructType([*TRADE_FACTS, *(T.StructField(name, kind) for name, kind in ORDER.items())])


def payload_stream(spark: SparkSession, source: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed payload files under ``source`` as a stream."""
    reader = spark.readStream.schema(BROKER_PAYLOADS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _unordered(facts: DataFrame) -> DataFrame:
    """Facts that did not come from a landed payload, in the columns of merged ones."""
    return facts.select(
        *TRADE_FACTS.fieldNames(),
        F.lit(False).alias("_from_payload"),
        F.lit(None).cast("timestamp_ntz").alias("_ts"),
        F.lit(None).cast("bigint").alias("_pid"),
        F.lit(None).cast("int").alias("_pos"),
    )


def _candidates(validated: DataFrame, load_time) -> DataFrame:
    valid = validated.where(F.col("reject_reason").isNull())
    ts = F.col("crawl_timestamp").try_cast("timestamp_ntz")
    return valid.select(
        "broker_code",
        "symbol",
        F.try_to_date(F.col("crawl_date"), "yyyy-MM-dd").alias("trade_date"),
        *[F.col(m).cast(MONEY).alias(m) for m in MEASURES],
        ts.alias("crawl_timestamp"),
        F.lit(load_time).cast("timestamp_ntz").alias("created_at"),
        F.lit(True).alias("_from_payload"),
        ts.alias("_ts"),
        F.col("payload_id").alias("_pid"),
        F.col("position").alias("_pos"),
    )


def _pick(rows: DataFrame, stored_flag: str = "_stored") -> DataFrame:
    """Per key: the values of the greatest ordering; stored created_at kept."""
    values = (*MEASURES, "crawl_timestamp", *ORDER)
    order = F.struct(*ORDER)
    return rows.groupBy(*FACT_KEY).agg(
        F.max_by(F.struct(*values), order).alias("_w"),
        F.max_by("created_at", F.col(stored_flag)).alias("created_at"),
    ).select(*FACT_KEY, *[F.col(f"_w.{c}").alias(c) for c in values], "created_at")


def merge_batch(store: TableStore, batch: DataFrame, epoch_id: int, load_time: dt.datetime, facts: DataFrame) -> None:
    """Merge one micro-batch of payload rows into the stream fact store.

    The touched dates of ``facts`` take part in every merge.  Where a date was
    merged before, they repeat rows that the store holds and change nothing.
    """
    mark = store.staging_mark()
    # parse the micro-batch once; quarantine and merge both read the copy
    validated = store.stage(validate_trades(parse_trade_rows(batch)), "stream_batch")
    # one folder per epoch: a replayed epoch overwrites its own quarantine
    store.write(validated.where(F.col("reject_reason").isNotNull()), f"{QUARANTINE}/epoch={epoch_id}")
    cand = _candidates(validated, load_time)
    touched = cand.select("trade_date").distinct()
    if touched.count() > 0:
        cols = MERGED.fieldNames()
        stored = _unordered(facts)
        if store.exists(STREAM_FACTS):
            stored = stored.unionByName(store.read(STREAM_FACTS, MERGED))
        stored = stored.join(F.broadcast(touched), "trade_date", "left_semi")
        rows = stored.withColumn("_stored", F.lit(1)).unionByName(cand.select(*cols).withColumn("_stored", F.lit(0)))
        store.replace_partitions(fact_layout(_pick(rows).select(*cols)), STREAM_FACTS, ["trade_date"])
    store.release_staged(mark)


def run_ingest(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    facts: DataFrame,
    glob: str | None = None,
    max_files: int | None = None,
    load_time: dt.datetime | None = None,
    then: Callable[[DataFrame], None] | None = None,
) -> None:
    """Merge every landed file not yet committed over ``facts``, then stop.

    ``then`` is called with each micro-batch once it is merged, and again if the
    micro-batch is replayed.
    """
    load_time = load_time or dt.datetime.now()

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_batch(store, batch, epoch, load_time, facts)
        if then:
            then(batch)

    query = (
        payload_stream(spark, source, glob, max_files)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream_facts(store: TableStore, facts: DataFrame) -> DataFrame:
    """``facts`` with the merged trade dates in the place of their own."""
    facts = facts.select(*TRADE_FACTS.fieldNames())
    if not store.exists(STREAM_FACTS):
        return facts
    merged = store.read(STREAM_FACTS, TRADE_FACTS)
    dates = F.broadcast(merged.select("trade_date").distinct())
    return facts.join(dates, "trade_date", "left_anti").select(*TRADE_FACTS.fieldNames()).unionByName(merged)
