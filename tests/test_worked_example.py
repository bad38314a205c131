"""A hand-worked two-day example: Friday 2025-12-19 and Monday 2025-12-22.

Expected values were worked out by hand from the rollup rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from brokerflow.operators import insights, periods, rollups, views
from brokerflow.operators.dimensions import broker_dimension
from brokerflow.plans.refresh import refresh_all
from brokerflow.schemas import RUN_EVENTS, TRADE_FACTS
from brokerflow.sources import sinks
from brokerflow.sources.store import TableStore, new_store

FRI, MON = dt.date(2025, 12, 19), dt.date(2025, 12, 22)

ROWS = [
    ("AD", "BBNI", FRI, 100, 100, 0, 5000, 0),
    ("AD", "BBNI", MON, 150, 200, 50, 4000, 5000),
    ("YP", "BBNI", MON, -150, 0, 150, 0, 4500),
    ("YP", "BBRI", FRI, 30, 30, 0, 0, 0),
    ("YP", "BBRI", MON, 60, 60, 0, 3000, 0),
    ("CC", "TLKM", FRI, -20, 0, 20, 0, 2500),
]


@pytest.fixture(scope="module")
def facts(spark):
    rows = [(b, s, d, *[D(v) for v in vals], None, None) for b, s, d, *vals in ROWS]
    return spark.createDataFrame(rows, TRADE_FACTS)


@pytest.fixture(scope="module")
def runs(spark):
    from brokerflow.operators.runs import fold_runs

    t = dt.datetime(2025, 12, 19, 13, 0)
    events = [
        (1, FRI, t, "running", None, None, None, None),
        (1, FRI, t + dt.timedelta(minutes=3), "success", 6, 3, 0, None),
        (2, MON, t + dt.timedelta(days=3), "running", None, None, None, None),
        (2, MON, t + dt.timedelta(days=3, minutes=3), "success", 3, 2, 1, None),
    ]
    return fold_runs(spark.createDataFrame(events, RUN_EVENTS))


@pytest.fixture(scope="module")
def brokers(spark):
    t = dt.datetime(2025, 1, 1)
    return broker_dimension(spark.createDataFrame([("AD", "Alpha", t), ("YP", "Yield", t), ("CC", "Cirrus", t)], "code string, name string, updated_at timestamp_ntz"))


def test_only_today_and_2d_are_eligible(facts, runs):
    got = {r.period: (r.period_start, r.period_end, r.date_count) for r in periods.eligible_periods(facts, runs).collect()}
    assert got == {"today": (MON, MON, 1), "2d": (FRI, MON, 2)}


def test_pair_rollup_shares_and_ranks(facts, runs):
    pairs = rollups.rollup(facts, runs, "pair").where("period = '2d'")
    tickers = rollups.rollup(facts, runs, "ticker").where("period = '2d'")
    got = {
        (r.broker_code, r.symbol): (r.netval_sum, r.bval_sum, r.sval_sum, r.weighted_bavg, r.weighted_savg, r.pct_of_symbol_volume)
        for r in rollups.with_share(pairs, tickers).collect()
    }
    assert got == {
        ("AD", "BBNI"): (D("250"), D("300"), D("50"), D("4285.7143"), D("5000"), D("70")),
        # value without a price raises the price: 90 bought, only 60 priced at 3000
        ("YP", "BBRI"): (D("90"), D("90"), D("0"), D("4500"), D("0"), D("100")),
        ("CC", "TLKM"): (D("-20"), D("0"), D("20"), D("0"), D("2500"), D("100")),
        ("YP", "BBNI"): (D("-150"), D("0"), D("150"), D("0"), D("4500"), D("30")),
    }


def test_ticker_rollup(facts, runs):
    r = rollups.rollup(facts, runs, "ticker").where("period = '2d' AND symbol = 'BBNI'").first()
    assert (r.total_netval, r.total_bval, r.total_sval, r.weighted_bavg, r.weighted_savg, r.trade_count) == (
        D("100"), D("300"), D("200"), D("4285.7143"), D("4615.3846"), 3
    )


def test_top_movers_and_top_brokers(facts, runs, brokers):
    movers = insights.top_movers(facts, runs).where("insight_type = 'top_netval_5d'").orderBy("rank").collect()
    assert [(m.rank, m.broker_code, m.symbol, m.netval) for m in movers] == [
        (1, "AD", "BBNI", D("250")),
        (2, "YP", "BBRI", D("90")),
        (3, "CC", "TLKM", D("-20")),
        (4, "YP", "BBNI", D("-150")),
    ]
    assert {m.insight_date for m in movers} == {MON}
    top = insights.top_brokers(rollups.rollup(facts, runs, "broker"), brokers).where("period = '2d'").orderBy("rank")
    assert [(r.broker_code, r.total_netval) for r in top.collect()] == [("AD", D("250")), ("YP", D("-60")), ("CC", D("-20"))]


def test_daily_totals_of_monday(facts):
    r = rollups.daily_totals(facts).where(F.col("trade_date") == MON).first()
    assert (r.total_market_bval, r.total_market_sval, r.total_market_volume, r.active_symbols, r.active_brokers) == (
        D("260"), D("200"), D("460"), 2, 2
    )


def test_drilldown_null_price_sorts_first_then_shows_zero(facts, runs):
    pairs = rollups.rollup(facts, runs, "pair").where("period = '2d' AND broker_code = 'YP'")
    page = views.sorted_page(pairs, sort="bavg", order="desc", page=1, limit=20).orderBy("position").collect()
    assert [(r.symbol, r.bavg) for r in page] == [("BBNI", D("0")), ("BBRI", D("4500"))]


def test_refresh_replaces_periods_and_keep_stale_keeps_old_rows(spark, facts, runs):
    friday_runs = runs.where(F.col("crawl_date") == FRI)
    fresh = new_store(spark, "example-fresh")
    stale = new_store(spark, "example-stale")
    for store, keep in ((fresh, False), (stale, True)):
        refresh_all(facts.where(F.col("trade_date") == FRI), friday_runs, store, keep_stale=keep)
        refresh_all(facts, runs, store, keep_stale=keep)

    def today_stats(store):
        brokers_today = sinks.read_rollup(store, "broker").where("period = 'today'")
        eligible = brokers_today.select("period", "period_start", "period_end").groupBy("period").agg(
            F.min("period_start").alias("period_start"), F.max("period_end").alias("period_end")
        )
        r = rollups.market_stats(brokers_today, eligible).first()
        return r.date_label, r.total_bval, r.total_sval

    assert today_stats(fresh) == ("2025-12-22", D("260"), D("200"))
    assert today_stats(stale) == ("2025-12-19 to 2025-12-22", D("260"), D("220"))


def test_keeping_old_rows_copies_no_rollup(spark, facts, runs, monkeypatch):
    store, staged, stage = new_store(spark, "example-stale"), [], TableStore.stage
    monkeypatch.setattr(TableStore, "stage", lambda self, df, name: staged.append(name) or stage(self, df, name))
    refresh_all(facts.where(F.col("trade_date") == FRI), runs.where(F.col("crawl_date") == FRI), store, keep_stale=True)
    refresh_all(facts, runs, store, keep_stale=True)
    assert staged and not set(staged) & set(sinks.ROLLUP_TABLES.values())
    whole = {(r.period, r.symbol): r.total_bval + r.total_sval for r in sinks.read_rollup(store, "ticker").collect()}
    for r in sinks.read_rollup(store, "pair").collect():
        share = whole[r.period, r.symbol] and 100 * (r.bval_sum + r.sval_sum) / whole[r.period, r.symbol]
        assert r.pct_of_symbol_volume == (pytest.approx(share, abs=D("0.0001")) if share else None)


def test_consistency_audit_flags_periods_after_a_failed_day(spark, facts):
    from brokerflow.operators import quality
    from brokerflow.operators.runs import fold_runs

    t = dt.datetime(2025, 12, 19, 13, 0)
    # Monday's run failed: today is Friday while 2d still ends on Monday
    events = [
        (1, FRI, t, "running", None, None, None, None),
        (1, FRI, t + dt.timedelta(minutes=3), "success", 6, 3, 0, None),
        (2, MON, t + dt.timedelta(days=3), "running", None, None, None, None),
        (2, MON, t + dt.timedelta(days=3, minutes=3), "failed", 3, 1, 2, "too few brokers"),
    ]
    log = fold_runs(spark.createDataFrame(events, RUN_EVENTS))
    eligible = periods.eligible_periods(facts, log)
    got = {r.check_name: (r.passed, r.violations) for r in quality.consistency_audit(eligible, rollups.daily_totals_with_latest(facts, log), log).collect()}
    assert got == {
        "today_matches_latest": (True, 0),
        "no_period_after_latest": (False, 1),
        "daily_totals_has_latest": (True, 0),
    }
    nothing = fold_runs(spark.createDataFrame(events[:1], RUN_EVENTS))
    got = {r.check_name: (r.passed, r.violations) for r in quality.consistency_audit(periods.eligible_periods(facts, nothing), rollups.daily_totals(facts), nothing).collect()}
    assert all(v == (True, 0) for v in got.values())


def test_publish_counts_match_the_rollups(spark, facts, runs):
    store = new_store(spark, "example-publish")
    counts = refresh_all(facts, runs, store)
    got = {r.period: (r.broker_rows, r.ticker_rows, r.pair_rows, r.date_count) for r in counts.collect()}
    assert got == {"today": (2, 2, 3, 1), "2d": (3, 3, 4, 2)}
    stored = sinks.read_rollup(store, "pair").where("period = '2d'")
    assert stored.count() == 4
    totals = store.read(sinks.DAILY_TOTALS).collect()
    assert [(r.trade_date, r.total_market_volume) for r in totals] == [(MON, D("460"))]


def test_period_labels(facts, runs):
    labels = ["today", "7d", "5", "d5", "0d", "invalid", "2d"]
    got = {}
    for r in periods.period_dates(facts, runs, labels).collect():
        got.setdefault(r.period, []).append((r.rank, r.trade_date))
    assert {k: sorted(v) for k, v in got.items()} == {
        "today": [(1, MON)],
        "7d": [(1, MON), (2, FRI)],
        "2d": [(1, MON), (2, FRI)],
    }
    eligible = {r.period for r in periods.eligible_periods(facts, runs, labels).collect()}
    assert eligible == {"today", "2d"}
    assert {r.period for r in periods.eligible_periods(facts, runs, labels, force=True).collect()} == {"today", "2d", "7d"}


def test_sorted_page_ascending_and_later_pages(facts, runs):
    pairs = rollups.rollup(facts, runs, "pair").where("period = '2d'")
    asc = views.sorted_page(pairs, sort="bavg", order="asc", page=1, limit=20).where("broker_code = 'YP'").orderBy("position")
    # null prices sort last when ascending, then show as 0
    assert [(r.position, r.symbol, r.bavg) for r in asc.collect()] == [(1, "BBRI", D("4500")), (2, "BBNI", D("0"))]
    second = views.sorted_page(pairs, sort="netval", order="desc", page=2, limit=1).where("broker_code = 'YP'")
    assert [(r.position, r.symbol) for r in second.collect()] == [(2, "BBNI")]
    with pytest.raises(ValueError):
        views.sorted_page(pairs, limit=101)
    with pytest.raises(ValueError):
        views.sorted_page(pairs, sort="volume")


def test_page_counts_second_page(facts, runs):
    pairs = rollups.rollup(facts, runs, "pair").where("period = '2d'")
    got = {(r.kind, r.key_value): (r.total, r.pages, r.first_shown, r.last_shown) for r in views.page_counts(pairs, page=2, limit=1).collect()}
    assert got[("broker", "YP")] == (2, 2, 2, 2)
    assert got[("symbol", "BBNI")] == (2, 2, 2, 2)
    assert got[("symbol", "TLKM")] == (1, 1, 2, 1)
