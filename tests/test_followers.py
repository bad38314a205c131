"""Similarity, track records and recrawl changes on hand-worked tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from brokerflow.operators import followers, quality
from brokerflow.schemas import TRADE_FACTS
from brokerflow.sources.store import new_store

DAYS = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(5)]


def facts_of(spark, rows):
    """Facts from (broker, symbol, day, net, buy, buy price); None stays null."""
    number = lambda x: None if x is None else D(x)
    made = [(b, s, d, number(n), number(x), D(0), number(p), D(0), None, None) for b, s, d, n, x, p in rows]
    return spark.createDataFrame(made, TRADE_FACTS)


def test_similarity(spark):
    nets = {"AA": [3, 4, None], "BB": [3, 4, 5], "CC": [-3, -4, None], "DD": [0, None, None]}
    rows = [(b, "S", d, n, 0, 0) for b, values in nets.items() for d, n in zip(DAYS, values)]
    rows.append(("EE", "T", DAYS[0], 1, 0, 0))
    found = {(r.broker_a, r.broker_b): (r.common_rows, r.similarity) for r in followers.broker_similarity(facts_of(spark, rows)).collect()}
    # 25 / (5 * sqrt(50)) = 0.7071068
    assert found == {
        ("AA", "BB"): (3, D("0.707107")),
        ("AA", "CC"): (3, D(-1)),
        ("BB", "CC"): (3, D("-0.707107")),
        ("AA", "DD"): (3, None),
        ("BB", "DD"): (3, None),
        ("CC", "DD"): (3, None),
    }


def test_track_record(spark):
    # the symbol costs 100, 200, 100, 300 and has no price on the last date
    rows = [("MM", "S", d, 0, 10, p) for d, p in zip(DAYS, [100, 200, 100, 300, 0])]
    rows += [("AA", "S", DAYS[0], 1, 0, 0), ("AA", "S", DAYS[1], 1, 0, 0), ("AA", "S", DAYS[3], 5, 0, 0), ("BB", "S", DAYS[0], -1, 0, 0)]
    found = {(r.broker_code, r.horizon): tuple(r)[2:] for r in followers.broker_track_record(facts_of(spark, rows), (1, 2)).collect()}
    assert found == {
        # bought at 200 and sold at 100, bought at 100 and sold at 300
        ("AA", 1): (2, 1, pytest.approx((-0.5 + 2) / 2)),
        ("AA", 2): (1, 1, pytest.approx(0.5)),
    }


def test_recrawl_changes(spark):
    stored = [("AA", "SAME", DAYS[0], None, 1, 1), ("AA", "NEW", DAYS[0], None, 1, 1), ("AA", "GONE", DAYS[0], 1, 1, 1)]
    stored += [("AA", "OLD", DAYS[1], 1, 1, 1), ("BB", "OLD", DAYS[0], 1, 1, 1)]
    crawled = [("AA", "SAME", DAYS[0], None, 1, 1), ("AA", "NEW", DAYS[0], 2, 1, 1), ("AA", "MORE", DAYS[0], 1, 1, 1), ("CC", "MORE", DAYS[0], 1, 1, 1)]
    rows = quality.recrawl_changes(facts_of(spark, stored), facts_of(spark, crawled)).collect()
    assert {(r.broker_code, r.symbol): (r.change, r.old_netval, r.new_netval) for r in rows} == {
        ("AA", "NEW"): ("changed", None, 2),
        ("AA", "MORE"): ("added", None, 1),
        ("AA", "GONE"): ("dropped", 1, None),
    }


def test_backtest_keeps_only_the_movers_on_the_way(spark):
    rows = [(b, f"S{i}", d, i + 1, 10, 5) for b in ("A", "B", "C") for i in range(40) for d in DAYS]
    store = new_store(spark, "backtest")
    assert followers.follow_movers_backtest(facts_of(spark, rows), store).count() == len(DAYS) - 2
    assert spark.read.parquet(store.path("_staging/*")).count() == 20 * len(DAYS)
