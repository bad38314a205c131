"""Streams: restart from checkpoints, late and repeated files, final equality
with the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from brokerflow.operators import payloads, quality, runs
from brokerflow.operators.dimensions import broker_dimension
from brokerflow.sources import sinks
from brokerflow.sources.store import TableStore, new_store
from brokerflow.sources.tables import read_table
from brokerflow.streaming import ingest, monitors
from support import bag, diff


def _land(df, folder, name):
    """Land one file of rows into the landing folder (made by the test)."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_parts", name))
    part = [f for f in os.listdir(os.path.join(folder, "_parts", name)) if f.endswith(".parquet")][0]
    os.rename(os.path.join(folder, "_parts", name, part), os.path.join(folder, f"{name}.parquet"))


def _payloads_in_landing_order(spark, folder):
    p = read_table(spark, folder, "broker_payloads")
    days = sorted(r[0] for r in p.select(F.to_date("landed_at")).distinct().collect())
    return p, days


def test_payload_ingest_restarts_and_equals_batch_upsert(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    facts = read_table(spark, src, "trade_facts")
    p, days = _payloads_in_landing_order(spark, src)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = new_store(spark, "stream-ingest-test")
    checkpoint = store.path("_checkpoint")
    half = len(days) // 2
    for i, d in enumerate(days[:half]):
        _land(p.where(F.to_date("landed_at") == d), landing, f"landed-{i:03d}")
    ingest.run_ingest(spark, landing, store, checkpoint, facts, max_files=1)
    # a restart: more files land, one of them a repeat of an earlier delivery
    for i, d in enumerate(days[half:], start=half):
        _land(p.where(F.to_date("landed_at") == d), landing, f"landed-{i:03d}")
    _land(p.where(F.to_date("landed_at") == days[0]), landing, "redelivered")
    ingest.run_ingest(spark, landing, store, checkpoint, facts, max_files=2)

    batch_store = new_store(spark, "batch-upsert-test")
    sinks.load_facts(batch_store, facts)
    conformed = payloads.conform_trades(payloads.validate_trades(payloads.parse_trade_rows(p)))
    sinks.upsert_facts(batch_store, conformed, F.lit(None).cast("timestamp_ntz"))
    key_and_values = ["broker_code", "symbol", "trade_date", "netval", "bval", "sval", "bavg", "savg", "crawl_timestamp"]
    got = ingest.read_stream_facts(store, facts).select(*key_and_values).collect()
    want = sinks.read_facts(batch_store).select(*key_and_values).collect()
    assert bag(got) == bag(want), diff(got, want)


def test_coverage_monitor_equals_gate(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    p, days = _payloads_in_landing_order(spark, src)
    brokers = broker_dimension(read_table(spark, src, "broker_roster"))
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = new_store(spark, "coverage-test")
    checkpoint = store.path("_checkpoint")
    for i, d in enumerate(days):
        _land(p.where(F.to_date("landed_at") == d), landing, f"landed-{i:03d}")
        if i in (1, len(days) // 2):
            monitors.run_coverage_monitor(spark, landing, brokers, store, checkpoint, max_files=1)
    monitors.run_coverage_monitor(spark, landing, brokers, store, checkpoint, max_files=1)
    got = store.read(monitors.COVERAGE).select("crawl_date", "delivered", "roster_size", "coverage", "passed").collect()
    summary = quality.batch_summary(p, payloads.parse_trade_rows(p), brokers)
    gate = quality.coverage_gate(summary).join(summary, "crawl_date")
    want = gate.select("crawl_date", "delivered", "roster_size", "coverage", "passed").collect()
    assert bag(got) == bag(want), diff(got, want)


def test_run_state_equals_fold_whatever_the_order(spark):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    events = read_table(spark, src, "run_events")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    checkpoint = store.path("_checkpoint")
    newest_first = events.withColumn("_k", F.pmod(F.hash("run_id", "event_time"), F.lit(3)))
    for k in (2, 0):
        _land(newest_first.where(F.col("_k") == k).drop("_k"), landing, f"events-{k}")
    monitors.run_state_monitor(spark, landing, store, checkpoint, max_files=1)
    _land(newest_first.where(F.col("_k") == 1).drop("_k"), landing, "events-1")
    _land(events, landing, "events-again")
    monitors.run_state_monitor(spark, landing, store, checkpoint, max_files=1)
    cols = ["run_id", "crawl_date", "crawl_start", "crawl_end", "status", *runs.RUN_VALUES]
    got = store.read(monitors.RUN_STATE).select(*cols).collect()
    want = runs.fold_runs(events).select(*cols).collect()
    assert bag(got) == bag(want), diff(got, want)


def test_registered_streams_read_files_folders_and_empty_folders(spark, small, tmp_path):
    from brokerflow.plans import jobs

    split, empty = tmp_path / "split", tmp_path / "empty"
    for folder in (split, empty):
        folder.mkdir()
        for name in ("trade_facts", "broker_roster"):
            (folder / f"{name}.parquet").symlink_to(f"{small}/{name}.parquet")
    for name in ("broker_payloads", "run_events"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(str(split / f"{name}.parquet"))
        (empty / f"{name}.parquet").mkdir()
    for job in (jobs.payload_stream_ingest, jobs.stream_coverage_monitor, jobs.stream_run_state):
        columns = [c for c in job(spark, small).columns if c != "created_at"]
        one, parts = (job(spark, str(folder)).select(columns) for folder in (small, split))
        assert one.count() > 0 and one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()
    assert jobs.stream_coverage_monitor(spark, str(empty)).isEmpty()
    assert jobs.stream_run_state(spark, str(empty)).isEmpty()
