"""Every query that SQL can state, checked against its SQL statement.

The Spark job and the DuckDB query read the same tables; results must be
equal as multisets of rows (exact decimals, dates and text).
"""

from __future__ import annotations

import pytest

from brokerflow.operators import dimensions, insights, periods, pivot, quality, rollups, runs, sessions, views
from brokerflow.plans import jobs
from support import bag, diff, sql_rows

CASES = {
    "run_log": (jobs.run_log, runs.RUN_LOG_SQL),
    "latest_success_date": (jobs.latest_success_date, runs.LATEST_SUCCESS_DATE_SQL),
    "last_successful_run": (jobs.last_successful_run, runs.LAST_SUCCESSFUL_RUN_SQL),
    "pending_dates": (jobs.pending_dates, runs.PENDING_DATES_SQL),
    "trade_date_count": (jobs.trade_date_count, periods.TRADE_DATE_COUNT_SQL),
    "period_dates": (jobs.period_dates, periods.PERIOD_DATES_SQL),
    "eligible_periods": (jobs.eligible_periods, periods.ELIGIBLE_PERIODS_SQL),
    "scan_trades": (jobs.scan_trades, periods.SCAN_TRADES_SQL),
    "calendar_period_filter": (jobs.calendar_period_filter, periods.CALENDAR_PERIOD_FILTER_SQL),
    "broker_rollup": (jobs.broker_rollup, rollups.BROKER_ROLLUP_SQL),
    "ticker_rollup": (jobs.ticker_rollup, rollups.TICKER_ROLLUP_SQL),
    "pair_rollup": (jobs.pair_rollup, rollups.PAIR_ROLLUP_SQL),
    "share_of_volume": (jobs.share_of_volume, rollups.SHARE_OF_VOLUME_SQL),
    "daily_totals": (jobs.daily_totals, rollups.DAILY_TOTALS_SQL),
    "market_stats": (jobs.market_stats, rollups.MARKET_STATS_SQL),
    "top_movers": (jobs.top_movers, insights.TOP_MOVERS_SQL),
    "latest_insights": (jobs.latest_insights, insights.LATEST_INSIGHTS_SQL),
    "top_brokers": (jobs.top_brokers, insights.TOP_BROKERS_SQL),
    "broker_drilldown": (jobs.broker_drilldown, views.BROKER_DRILLDOWN_SQL),
    "ticker_drilldown": (jobs.ticker_drilldown, views.TICKER_DRILLDOWN_SQL),
    "sorted_page": (jobs.sorted_page, views.SORTED_PAGE_SQL),
    "page_counts": (jobs.page_counts, views.PAGE_COUNTS_SQL),
    "broker_summary": (jobs.broker_summary, views.BROKER_SUMMARY_SQL),
    "ticker_summary": (jobs.ticker_summary, views.TICKER_SUMMARY_SQL),
    "upsert_brokers": (jobs.upsert_brokers, dimensions.UPSERT_BROKERS_SQL),
    "list_brokers": (jobs.list_brokers, dimensions.LIST_BROKERS_SQL),
    "search_brokers": (jobs.search_brokers, dimensions.SEARCH_BROKERS_SQL),
    "search_symbols": (jobs.search_symbols, dimensions.SEARCH_SYMBOLS_SQL),
    "list_tickers": (jobs.list_tickers, dimensions.LIST_TICKERS_SQL),
    "duplicate_keys": (jobs.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    "flag_trading_days": (jobs.flag_trading_days, sessions.FLAG_TRADING_DAYS_SQL),
    "next_trading_day": (jobs.next_trading_day, sessions.NEXT_TRADING_DAY_SQL),
    "previous_trading_day": (jobs.previous_trading_day, sessions.PREVIOUS_TRADING_DAY_SQL),
    "trading_days_in_range": (jobs.trading_days_in_range, sessions.TRADING_DAYS_IN_RANGE_SQL),
    "session_gap_audit": (jobs.session_gap_audit, sessions.SESSION_GAP_AUDIT_SQL),
    "pivot_matrix": (jobs.pivot_matrix, pivot.PIVOT_MATRIX_SQL),
    "select_pairs": (jobs.select_pairs, pivot.SELECT_PAIRS_SQL),
    "pivot_totals": (jobs.pivot_totals, pivot.PIVOT_TOTALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, name, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    want = sql_rows(folder, sql)
    assert bag(got) == bag(want), diff(got, want)
