"""Streaks, histories and concentration on a hand-worked table, and extreme prices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from brokerflow.operators import rollups, trends
from brokerflow.schemas import TRADE_FACTS

DAYS = [dt.date(2026, 1, d) for d in (5, 6, 7, 8, 9)]


def facts_of(spark, rows):
    """Facts from (broker, symbol, day, net, buy, sell, buy price)."""
    made = [(b, s, d, D(n), D(x), D(y), D(price), D(0), None, None) for b, s, d, n, x, y, price in rows]
    return spark.createDataFrame(made, TRADE_FACTS)


@pytest.fixture(scope="module")
def facts(spark):
    nets = {"AA": [1, 2, -1, 3, 4], "BB": [1, 1, 1, 0, 5]}
    rows = [("X", s, d, n, 10, 5, 100) for s, values in nets.items() for d, n in zip(DAYS, values)]
    return facts_of(spark, [r for r in rows if (r[1], r[2]) != ("AA", DAYS[4])])


@pytest.fixture(scope="module")
def windows(spark):
    rows = [("5d", d, DAYS[0], DAYS[4]) for d in DAYS] + [("2d", d, DAYS[3], DAYS[4]) for d in DAYS[3:]]
    return spark.createDataFrame(rows, "period string, trade_date date, period_start date, period_end date")


def test_streaks(facts, windows):
    found = {(r.period, r.symbol): tuple(r)[3:] for r in trends.accumulation_streaks(facts, windows).collect()}
    assert found == {
        ("5d", "AA"): (2, DAYS[0], DAYS[1]),
        ("5d", "BB"): (3, DAYS[0], DAYS[2]),
        ("2d", "AA"): (1, DAYS[3], DAYS[3]),
        ("2d", "BB"): (1, DAYS[4], DAYS[4]),
    }


def test_history_fills_missing_dates_with_zero(facts):
    rows = {r.symbol: r for r in trends.broker_symbol_history(facts, days=3).collect()}
    assert rows["AA"].trade_dates == rows["BB"].trade_dates == DAYS[2:]
    assert rows["AA"].netval == [-1, 3, 0] and rows["AA"].bval == [10, 10, 0] and rows["BB"].netval == [1, 0, 5]


def test_concentration(spark):
    pairs = [("5d", "X", f"S{i}", D(v), D(0)) for i, v in enumerate([50, 20, 10, 10, 5, 4, 1])] + [("5d", "Y", "S0", D(0), D(0))]
    pairs = spark.createDataFrame(pairs, "period string, broker_code string, symbol string, bval_sum decimal(18,4), sval_sum decimal(18,4)")
    found = {r.broker_code: tuple(r)[2:] for r in trends.broker_concentration(pairs).collect()}
    assert found == {"X": (100, 95, 95), "Y": (0, 0, None)}


def test_a_price_that_does_not_fit_leaves_other_rows_intact(spark, windows):
    rows = [("X", "AA", DAYS[0], 1, "99999999999", 0, 0), ("X", "AA", DAYS[1], 1, "0.0001", 0, 900), ("X", "BB", DAYS[0], 1, 10, 0, 100)]
    pairs = rollups.finish(rollups.period_state(facts_of(spark, rows), windows, ("broker_code", "symbol")), "pair")
    assert {r.symbol: r.weighted_bavg for r in pairs.collect()} == {"AA": None, "BB": 100}
