"""End-to-end jobs on the small tables: daily run, export, migration."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from brokerflow.operators import payloads
from brokerflow.plans import jobs
from brokerflow.sources.tables import read_table
from support import bag, diff


def test_daily_run_statuses(spark, small):
    got = {r.crawl_date: (r.status, r.reason) for r in jobs.daily_run(spark, small).collect()}
    assert got[dt.date(2026, 6, 20)] == ("skipped", "closed")
    assert got[dt.date(2026, 6, 17)] == ("skipped", "done")
    assert got[dt.date(2026, 6, 19)][0] in ("success", "partial_failure")
    assert {s for s, _ in got.values()} <= {"skipped", "success", "partial_failure"}


def test_export_round_trip(spark, small):
    got = jobs.export_json(spark, small).collect()
    parsed = payloads.parse_trade_rows(read_table(spark, small, "broker_payloads")).select(
        "broker_code", "broker_name", "symbol", "netval", "bval", "sval", "bavg", "savg", "crawl_date", "crawl_timestamp"
    )
    want = parsed.collect()
    assert bag(got) == bag(want), diff(got, want)


def test_migration_refuses_repeated_keys_and_empties_rollups(spark, small):
    from brokerflow.operators.insights import INSIGHT_COLUMNS
    from brokerflow.plans import refresh
    from brokerflow.plans.migrate import migrate_legacy_trades
    from brokerflow.operators.runs import fold_runs
    from brokerflow.sources import sinks
    from brokerflow.sources.store import new_store

    legacy, log = read_table(spark, small, "legacy_trades"), fold_runs(read_table(spark, small, "run_events"))
    store = new_store(spark, "migrate-test")
    refresh.refresh_all(read_table(spark, small, "trade_facts"), log, store)
    before = sinks.read_rollup(store, "pair").count()
    keys = ["broker_code", "symbol", "trade_date"]
    repeated = legacy.groupBy(keys).count().where("count > 1").count()
    refused = migrate_legacy_trades(legacy, store).first()
    assert repeated > 0 and tuple(refused) == ("failed", legacy.count(), repeated, 0)
    assert not store.exists(sinks.FACTS) and sinks.read_rollup(store, "pair").count() == before > 0

    unique = legacy.where("table_type = 'buy'")
    done = migrate_legacy_trades(unique, store).first()
    assert tuple(done) == ("migrated", unique.count(), 0, unique.count())
    values = [*keys, "netval", "bval", "sval", "bavg", "savg", "crawl_timestamp"]
    assert bag(sinks.read_facts(store).select(values).collect()) == bag(unique.select(values).collect())
    for grain in sinks.ROLLUP_TABLES:
        assert sinks.read_rollup(store, grain).isEmpty()
    assert store.read(sinks.INSIGHTS).select(*INSIGHT_COLUMNS).isEmpty()
    # the next refresh builds them from the migrated facts
    refresh.refresh_all(sinks.read_facts(store), log, store, force=True)
    assert not sinks.read_rollup(store, "pair").isEmpty()


def test_stored_results_of_the_odd_tables(spark, odd):
    """Nulls, repeated rows and repeated keys give the same counts stored and computed."""
    refreshed = {row.period: row for row in jobs.refresh_all(spark, odd).collect()}
    assert refreshed.keys() == {row.period for row in jobs.eligible_periods(spark, odd).collect()}
    stored = {(row.rollup, row.period): row.row_count for row in jobs.publish_rollups(spark, odd).collect()}
    for grain in ("broker", "ticker", "pair"):
        counts = getattr(jobs, f"{grain}_rollup")(spark, odd).groupBy("period").count().collect()
        assert {row[0]: row[1] for row in counts} == {period: row[f"{grain}_rows"] for period, row in refreshed.items()}
        assert {row[0]: row[1] for row in counts} == {period: n for (name, period), n in stored.items() if name == grain}
    documents = jobs.result_documents(spark, odd)
    assert documents.count() == jobs.broker_summary(spark, odd).count() > 0


def test_refresh_stores_the_same_movers_and_rollups_as_the_queries(spark, small):
    from brokerflow.operators import insights, rollups, runs
    from brokerflow.plans.refresh import refresh_all
    from brokerflow.sources import sinks
    from brokerflow.sources.store import new_store

    facts = read_table(spark, small, "trade_facts")
    log = runs.fold_runs(read_table(spark, small, "run_events"))
    store = new_store(spark, "refresh-equality")
    refresh_all(facts, log, store)
    assert bag(sinks.read_insights(store).collect()) == bag(insights.top_movers(facts, log).collect())
    for grain in ("broker", "ticker"):
        want = rollups.rollup(facts, log, grain)
        got = sinks.read_rollup(store, grain).select(*want.columns)
        assert bag(got.collect()) == bag(want.collect()), grain
    want = rollups.share_of_volume(facts, log)
    got = sinks.read_rollup(store, "pair").select(*want.columns)
    assert bag(got.collect()) == bag(want.collect())


def test_daily_run_rerun_changes_nothing(spark, small):
    from brokerflow.plans import daily
    from brokerflow.sources import sinks
    from brokerflow.sources.store import new_store

    store = new_store(spark, "daily-rerun")
    sinks.load_facts(store, read_table(spark, small, "trade_facts"))
    store.write(read_table(spark, small, "symbol_master"), sinks.SYMBOLS)
    store.write(read_table(spark, small, "run_events"), daily.RUN_LOG)
    args = (read_table(spark, small, "broker_payloads"), read_table(spark, small, "broker_roster"), read_table(spark, small, "market_holidays"), store)
    first = {r.crawl_date: r.status for r in daily.daily_run(*args).collect()}
    facts = sinks.read_facts(store).drop("created_at").collect()
    rejected = store.read(daily.REJECTED).collect()
    symbols = store.read(sinks.SYMBOLS).collect()
    second = {r.crawl_date: (r.status, r.reason) for r in daily.daily_run(*args).collect()}
    assert bag(sinks.read_facts(store).drop("created_at").collect()) == bag(facts)
    assert bag(store.read(sinks.SYMBOLS).collect()) == bag(symbols)
    assert bag(store.read(daily.REJECTED).collect()) == bag(rejected)
    for day, status in first.items():
        if status == "success":
            assert second[day] == ("skipped", "done")


def test_runs_that_fail_stay_visible(spark, small):
    log = {r.crawl_date: r for r in jobs.daily_run_log(spark, small).collect()}
    results = {r.crawl_date: r for r in jobs.daily_run(spark, small).where("reason IS NULL").collect()}
    assert log.keys() == results.keys()
    for day, r in results.items():
        assert (log[day].total_rows, log[day].successful_brokers) == (r.valid_rows, r.delivered)
        share = f"{100 * r.delivered / r.roster_size:.1f}% ({r.delivered}/{r.roster_size} brokers)"
        failed = ("failed", f"Low success rate: {share}")
        assert (log[day].status, log[day].error_message) == (("success", None) if r.status == "success" else failed)
    assert "Low success rate: 78.9% (71/90 brokers)" in {r.error_message for r in log.values()}


def test_a_crash_during_the_load_is_logged(spark, small, monkeypatch):
    from brokerflow.operators.runs import fold_runs
    from brokerflow.plans import daily
    from brokerflow.sources.store import new_store

    def broken(batch):
        raise RuntimeError("no space left")

    monkeypatch.setattr(daily, "parse_trade_rows", broken)
    store = new_store(spark, "daily-crash")
    store.write(read_table(spark, small, "run_events").limit(0), daily.RUN_LOG)
    tables = [read_table(spark, small, name) for name in ("broker_payloads", "broker_roster", "market_holidays")]
    with pytest.raises(RuntimeError):
        daily.daily_run(*tables, store)
    log = fold_runs(store.read(daily.RUN_LOG)).collect()
    assert log and {(r.status, r.error_message) for r in log} == {("failed", "no space left")}


def test_upsert_writes_only_touched_dates(spark, small):
    from brokerflow.schemas import MEASURES
    from brokerflow.sources import sinks
    from brokerflow.sources.store import new_store
    from pyspark.sql import functions as F

    facts = read_table(spark, small, "trade_facts")
    first = facts.orderBy("trade_date", "broker_code", "symbol").first()
    batch = facts.where((F.col("trade_date") == first.trade_date) & (F.col("symbol") == first.symbol)).withColumn("netval", F.lit(7).cast("decimal(15,4)"))
    store = new_store(spark, "overlay")
    merged = sinks.overlay_facts(store, facts, store.stage(batch, "batch"), F.lit(None).cast("timestamp_ntz"))
    folders = [name for name in os.listdir(store.path(sinks.FACTS)) if name.startswith("trade_date")]
    assert folders == [f"trade_date={first.trade_date}"]
    keys = ["broker_code", "symbol", "trade_date"]
    want = facts.join(batch.select(keys), keys, "left_anti").unionByName(batch)
    columns = [*keys, *MEASURES, "created_at"]
    assert bag(merged.select(columns).collect()) == bag(want.select(columns).collect())
