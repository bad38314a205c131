"""Leaderboards checked against exact brute force in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from functools import partial

from brokerflow.functions import layout
from brokerflow.operators import insights, runs
from brokerflow.sources.store import new_store
from brokerflow.sources.tables import read_table
from support import bag, diff

LISTS = (("top_netval_5d", 5), ("top_netval_month", 30))


def _price(value: Fraction | None, qty: Fraction) -> Decimal:
    if qty == 0:
        return Decimal("0.0000")
    q = value / qty
    return (Decimal(q.numerator) / Decimal(q.denominator)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def _movers(rows, dates_in_window, top_n=20):
    acc = defaultdict(lambda: [None, None, None, Fraction(0), Fraction(0)])
    for r in rows:
        if r["trade_date"] not in dates_in_window:
            continue
        a = acc[(r["symbol"], r["broker_code"])]
        for i, m in enumerate(("netval", "bval", "sval")):
            if r[m] is not None:
                a[i] = (a[i] or 0) + r[m]
        if r["bavg"] is not None and r["bavg"] > 0 and r["bval"] is not None:
            a[3] += Fraction(r["bval"]) / Fraction(r["bavg"])
        if r["savg"] is not None and r["savg"] > 0 and r["sval"] is not None:
            a[4] += Fraction(r["sval"]) / Fraction(r["savg"])
    out = []
    for (sym, code), (net, b, s, bq, sq) in acc.items():
        out.append((sym, code, net, b, s, _price(b and Fraction(b), bq), _price(s and Fraction(s), sq)))
    # net descending with null first, then symbol and code ascending
    out.sort(key=lambda x: (x[2] is not None, -(x[2] or 0), x[0].encode(), x[1].encode()))
    return out[:top_n]


def brute_history(rows):
    dates = sorted({r["trade_date"] for r in rows}, reverse=True)
    result = []
    for i, d in enumerate(dates):
        for kind, days in LISTS:
            window = set(dates[i : i + days])
            for rank, m in enumerate(_movers(rows, window), start=1):
                result.append((d, kind, rank, *m))
    return result


def test_backfill_matches_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    facts = read_table(spark, folder, "trade_facts")
    got = insights.backfill_insights(facts, new_store(spark, "history-test")).collect()
    want = brute_history([r.asDict() for r in facts.collect()])
    assert bag(got) == bag(want), diff(got, want)


def test_top_movers_is_the_latest_day_of_the_history_lists(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    facts = read_table(spark, folder, "trade_facts")
    log = runs.fold_runs(read_table(spark, folder, "run_events"))
    latest = insights.top_movers(facts, log).drop("insight_date").collect()
    newest = facts.agg({"trade_date": "max"}).first()[0]
    history = insights.backfill_insights(facts, new_store(spark, "history-test")).where(f"insight_date = DATE'{newest}'").drop("insight_date").collect()
    assert bag(latest) == bag(history)


def test_history_keeps_only_the_ranking_on_the_way(spark, small):
    facts, store = read_table(spark, small, "trade_facts"), new_store(spark, "history-test")
    assert insights.backfill_insights(facts, store, top_n=3).count() > 0
    kept = spark.read.parquet(store.path("_staging/*")).count()
    assert kept <= facts.select("trade_date").distinct().count() * len(LISTS) * 3


def test_history_does_not_depend_on_how_pairs_are_blocked(spark, small, monkeypatch):
    facts = read_table(spark, small, "trade_facts")
    expected = insights.backfill_insights(facts, new_store(spark, "history-test")).collect()
    monkeypatch.setattr(layout, "TASK_ROWS", 1000)
    monkeypatch.setattr(insights, "_best_pairs", partial(insights._best_pairs, block_cells=5000))
    assert bag(insights.backfill_insights(facts, new_store(spark, "history-test")).collect()) == bag(expected)
