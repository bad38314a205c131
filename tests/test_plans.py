"""Physical plan properties: no Python per row, pruned scans, pruned dates."""

from __future__ import annotations

import contextlib
import io

import pytest

from brokerflow.operators import periods, rollups, runs
from brokerflow.plans import jobs
from brokerflow.sources import sinks
from brokerflow.sources.store import new_store
from brokerflow.sources.tables import read_table

READ_ONLY_JOBS = [
    "parse_trade_rows",
    "validate_trades",
    "conform_trades",
    "read_payloads",
    "batch_summary",
    "top_movers",
    "latest_insights",
    "top_brokers",
    "broker_summary",
    "ticker_drilldown",
    "sorted_page",
    "pivot_matrix",
    "pivot_totals",
    "result_documents",
    "report_columns",
    "next_trading_day",
    "session_gap_audit",
    "daily_totals",
    "consistency_audit",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan, name


def test_fact_scan_reads_only_needed_columns(spark, small):
    plan = _plan(jobs.top_movers(spark, small))
    assert "crawl_timestamp" not in plan and "created_at" not in plan


def test_period_dates_prune_store_partitions(spark, small):
    store = new_store(spark, "plan-dpp")
    sinks.load_facts(store, read_table(spark, small, "trade_facts"))
    facts = sinks.read_facts(store)
    log = runs.fold_runs(read_table(spark, small, "run_events"))
    state = rollups.period_state(facts, periods.period_windows(facts, log), rollups.GRAIN_KEYS["pair"])
    state.count()
    assert "dynamicpruning" in _plan(state).lower()
