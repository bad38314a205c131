"""Rollups kept up to date load by load equal those computed from all facts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from brokerflow.operators import payloads, rollups, runs
from brokerflow.plans import incremental
from brokerflow.schemas import TRADE_FACTS
from brokerflow.sources.store import new_store
from brokerflow.sources.tables import read_table

NOW = "2026-07-01 00:00:00"


def test_loads_equal_recomputation(spark, small, monkeypatch):
    facts, log = read_table(spark, small, "trade_facts"), runs.fold_runs(read_table(spark, small, "run_events"))
    landed = read_table(spark, small, "broker_payloads")
    now = F.lit(NOW).cast("timestamp_ntz")
    store = new_store(spark, "incremental")
    batch = store.stage(payloads.conform_trades(payloads.validate_trades(payloads.parse_trade_rows(landed))), "batch")
    stored = incremental.IncrementalRollups(store, facts, log)

    def check():
        for grain in ("broker", "ticker", "pair"):
            found, expected = stored.rollup(grain), rollups.rollup(stored.facts(), log, grain)
            assert found.columns == expected.columns and found.dtypes == expected.dtypes
            assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), grain

    day = lambda text: batch.where(F.col("trade_date") == F.lit(text).cast("date"))
    stored.load(day("2026-06-18"), now)
    check()
    # a load that breaks off before it is entered changes nothing, and can be repeated
    before = stored.rollup("pair").collect()
    with monkeypatch.context() as broken:
        broken.setattr(incremental.IncrementalRollups, "_finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stored.load(day("2026-06-22"), now)
    assert incremental.IncrementalRollups(store, facts, log).rollup("pair").collect() == before
    stored.load(day("2026-06-22"), now)
    # repeating a load changes nothing
    after = sorted(stored.rollup("pair").collect(), key=repr)
    stored.load(day("2026-06-22"), now)
    assert sorted(stored.rollup("pair").collect(), key=repr) == after
    stored.load(batch.limit(0), now)
    incremental.load_by_date(stored, batch.where("trade_date > '2026-06-22'"), now)
    check()


def test_a_load_writes_what_it_changes(spark):
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(3)]
    made = lambda net, symbols, dates: spark.createDataFrame(
        [("AA", f"S{i}", d, D(net), D(6), D(1), D(2), D(3), None, None) for i in range(symbols) for d in dates], TRADE_FACTS
    )
    log = spark.createDataFrame([], "crawl_date date, status string")
    store = new_store(spark, "parts")
    stored = incremental.IncrementalRollups(store, made(5, 40, days), log)
    written = []
    for net, symbols in ((7, 1), (8, 40), (9, 1)):
        stored.load(made(net, symbols, days[2:]), F.lit(NOW).cast("timestamp_ntz"))
        written.append(store.read(f"pair/load={len(written) + 1}").count())
        for grain in ("broker", "ticker", "pair") if len(written) > 1 else ():
            found, expected = stored.rollup(grain), rollups.rollup(stored.facts(), log, grain)
            assert sorted(found.collect(), key=repr) == sorted(expected.collect(), key=repr), grain
    # a pair is in two periods; after more changes than rows, the rollups are stored whole again
    assert written == [2, 80, 80]
