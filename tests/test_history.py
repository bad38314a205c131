"""Versions of facts, realised profit and flow alerts against plain replays."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from brokerflow.functions import layout
from brokerflow.operators import lots, payloads, versions
from brokerflow.schemas import FACT_KEY, MEASURES, TRADE_FACTS
from brokerflow.sources import sinks
from brokerflow.sources.store import new_store
from brokerflow.sources.tables import read_table
from brokerflow.streaming import alerts
from test_streaming import _land


def facts_of(spark, rows):
    """Facts from dictionaries; measures that are left out are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in TRADE_FACTS.fieldNames()) for row in rows], TRADE_FACTS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_equal_a_replay_of_the_landings(spark, scale):
    src = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    facts, landed = read_table(spark, src, "trade_facts"), read_table(spark, src, "broker_payloads")
    found = versions.fact_versions(facts, versions.landed_states(landed), new_store(spark, "versions")).cache()
    times = sorted(row[0] for row in landed.select("landed_at").distinct().collect() if row[0])
    for moment in (times[0] - dt.timedelta(seconds=1), times[len(times) // 3], times[-1]):
        batch = payloads.conform_trades(payloads.validate_trades(payloads.parse_trade_rows(landed.where(F.col("landed_at") <= moment))))
        expected = sinks.merge_facts(facts, batch, F.lit(None).cast("timestamp_ntz")).select(*FACT_KEY, *MEASURES).distinct()
        known = versions.facts_at(found, moment).distinct()
        assert known.exceptAll(expected).isEmpty() and expected.exceptAll(known).isEmpty()
    rows = defaultdict(list)
    for row in found.where("known_from IS NOT NULL OR known_until IS NOT NULL").orderBy("version").collect():
        rows[tuple(row[:3])].append(row)
    assert rows
    for row in rows.values():
        assert [r.version for r in row] == list(range(1, len(row) + 1)) and row[-1].known_until is None
        assert all(a.known_until == b.known_from and a[6:] != b[6:] for a, b in zip(row, row[1:]))


def test_reports_show_what_was_known_then(spark):
    day, time = dt.date(2026, 3, 2), lambda hour: dt.datetime(2026, 3, 3, hour)
    rows = [("AA", "X", day, 1, None, time(9)), ("AA", "X", day, 2, time(9), None)]
    kinds = "broker_code string, symbol string, trade_date date, version int, known_from timestamp_ntz, known_until timestamp_ntz"
    held = spark.createDataFrame(rows, kinds).withColumns({m: F.col("version").cast("decimal(15,4)") for m in MEASURES})
    asked = spark.createDataFrame([("AA", "X", day, time(h)) for h in (8, 9, 10)] + [("BB", "X", day, time(9))], "broker_code string, symbol string, trade_date date, made_at timestamp_ntz")
    assert [r.version for r in versions.as_known(asked, held).orderBy("broker_code", "made_at").collect()] == [1, 2, 2, None]


def profit_by_lots(days):
    held, cost, proceeds = [], Fraction(0), Fraction(0)
    for _, row in sorted(days.items()):
        value = lambda name: Fraction(row[name] or 0)
        if value("bval") > 0 and value("bavg") > 0:
            held.append([value("bval") / value("bavg"), value("bavg")])
        left = value("sval") / value("savg") if value("sval") > 0 and value("savg") > 0 else 0
        while left > 0 and held:
            part = min(left, held[0][0])
            cost, proceeds = cost + part * held[0][1], proceeds + part * value("savg")
            left, held[0][0] = left - part, held[0][0] - part
            if not held[0][0]:
                held.pop(0)
    return cost, proceeds


def test_profit_equals_a_loop_over_lots(spark):
    rng = random.Random(1)
    money = lambda: rng.choice([None, Decimal(0), Decimal(-1), *(Decimal(rng.randint(1, 10**6)) / 10**4 for _ in range(9))])
    days = [dt.date(2026, 1, 1) + dt.timedelta(i) for i in range(30)]
    rows = [
        {"broker_code": b, "symbol": s, "trade_date": day, **{m: money() for m in MEASURES}}
        for b in ("AA", "aa", "B") for s in "XYZW" for day in rng.sample(days, rng.randint(1, 30))
    ]
    rows.append({"broker_code": "C", "symbol": "X", "trade_date": days[0], "sval": Decimal(5), "savg": Decimal(2)})
    pairs = defaultdict(dict)
    for row in rows:
        pairs[row["broker_code"], row["symbol"]][row["trade_date"]] = defaultdict(lambda: None, row)
    expected = {pair: sums for pair, days in pairs.items() if any(sums := profit_by_lots(days))}
    found = {(r.broker_code, r.symbol): r for r in lots.fifo_profit(facts_of(spark, rows + rows[:20])).collect()}
    assert found.keys() == expected.keys() and len(found) > 8
    for pair, (cost, proceeds) in expected.items():
        assert found[pair].cost == pytest.approx(float(cost)) and found[pair].proceeds == pytest.approx(float(proceeds))
        assert found[pair].profit == pytest.approx(float(proceeds - cost), abs=1e-9)


def test_profit_is_dealt_to_more_tasks_as_facts_grow(spark, monkeypatch):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    facts = read_table(spark, src, "trade_facts")
    monkeypatch.setattr(layout, "TASK_ROWS", 200)
    assert lots.fifo_profit(facts).rdd.getNumPartitions() == -(-facts.count() // 200)


def plain_alerts(facts, holidays):
    """Alerts by walking through each pair's trade dates."""
    rows = {tuple(r[:3]): r.netval for r in facts.select(*FACT_KEY, "netval").collect()}
    days = sorted({day for *_, day in rows if day and day.weekday() < 5 and day not in holidays})
    found = set()
    for broker, symbol in {key[:2] for key in rows}:
        streak = []
        for day in [*days, None]:
            value = rows.get((broker, symbol, day)) or 0
            if value > 0:
                streak.append((day, value))
                continue
            if len(streak) >= 3:
                found.add((broker, symbol, streak[0][0], streak[2][0], sum(v for _, v in streak[:3])))
            streak = []
    return found


def test_alerts_follow_the_landings(spark):
    """After every landing, late and repeated ones and a restart included, alerts equal those of all facts so far."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    facts, landed = read_table(spark, src, "trade_facts"), read_table(spark, src, "broker_payloads")
    # without these dates, the second of which lands late
    missing = dt.date(2026, 6, 16), dt.date(2026, 3, 3)
    conformed = lambda dates: payloads.conform_trades(payloads.validate_trades(payloads.parse_trade_rows(landed.where(F.col("crawl_date").isin(dates)))))
    # made up for this test: the days around the late date repeat it, so that its landing completes streaks
    around = dt.date(2026, 3, 2), dt.date(2026, 3, 4)
    facts = facts.where(~F.col("trade_date").isin(*missing, *around))
    for day in around:
        facts = facts.unionByName(conformed(["2026-03-03"]).withColumn("trade_date", F.lit(day)), allowMissingColumns=True)
    holidays = read_table(spark, src, "market_holidays")
    closed = {row[0] for row in holidays.select("holiday_date").collect()}
    folder, store = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_store(spark, "alerts")
    facts = store.stage(facts.select(*TRADE_FACTS.fieldNames()), "facts")
    dates = ["2026-06-17", "2026-06-18", "2026-06-19", "2026-03-03", "2026-06-18", "2026-06-20"]
    seen = []
    for i, date in enumerate(dates):
        _land(landed.where(F.col("crawl_date") == date), folder, f"landed-{i}")
        alerts.run_flow_alerts(spark, folder, store, store.path("_checkpoint"), facts, holidays)
        if i in (1, 2, 3, 5):
            merged = sinks.merge_facts(facts, conformed(dates[: i + 1]), F.lit(None).cast("timestamp_ntz"))
            found = [tuple(row) for row in alerts.read_alerts(store).collect()]
            assert len(found) == len(set(found)) and set(found) == plain_alerts(merged, closed)
            seen.append(set(found))
    third = {a for a in seen[1] - seen[0] if a[3] == dt.date(2026, 6, 19)}
    assert third and seen[1] != seen[2]
