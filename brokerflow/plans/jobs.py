"""Entry points: one job per query, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables (see
``brokerflow.sources.tables``).  Jobs that write (stores, exports, streams)
create a fresh store under the session's ``spark.checkpoint.dir`` and return
what they stored, read back.  Parameters fixed here (search terms, as-of
dates, page choices) are the defaults a dashboard request would carry; the
operators take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerflow.operators import (
    activity,
    dimensions,
    followers,
    groups,
    influence,
    insights,
    lots,
    names,
    payloads,
    periods,
    pivot,
    quality,
    regimes,
    reports,
    rollups,
    runs,
    sessions,
    trends,
    versions,
    views,
)
from brokerflow.plans import daily, incremental, migrate, refresh
from brokerflow.sources import export, sinks
from brokerflow.sources.store import TableStore, new_store
from brokerflow.sources.tables import Tables, stream_path
from brokerflow.streaming import alerts, ingest, monitors

SEARCH_TERM = "ka"
CALENDAR_AS_OF = "2026-06-19"
RANGE_START, RANGE_END = "2025-11-01", "2026-06-30"


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _runs(t: Tables) -> DataFrame:
    return runs.fold_runs(t.run_events)


def _brokers(t: Tables) -> DataFrame:
    return dimensions.broker_dimension(t.broker_roster)


def _parsed(t: Tables) -> DataFrame:
    return payloads.parse_trade_rows(t.broker_payloads)


def _conformed(t: Tables) -> DataFrame:
    return payloads.conform_trades(payloads.validate_trades(_parsed(t)))


def _pairs_with_share(t: Tables) -> DataFrame:
    return rollups.pair_share(rollups.rollup(t.trade_facts, _runs(t), "pair"))


def _stored(spark: SparkSession, rows: DataFrame, name: str, partition_by=()) -> DataFrame:
    """``rows`` written to a fresh store as table ``name`` and read back."""
    store = new_store(spark, name)
    store.write(rows, name, partition_by)
    return store.read(name, rows.schema)


def _finished(store: TableStore, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to ``store`` and read back, without the steps staged on the way."""
    store.write(rows, name)
    store.release_staged()
    return store.read(name, rows.schema)


def _quarantined(spark: SparkSession, rows: DataFrame, refused, name: str) -> DataFrame:
    """``rows`` as stored once; the refused ones are also kept by crawl date in ``quarantine``."""
    store = new_store(spark, name)
    checked = store.stage(rows, name)
    store.write(checked.where(refused), "quarantine", ["crawl_date"])
    return checked


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# ---- ingest ---------------------------------------------------------------


def read_payloads(spark, root):
    status = payloads.body_status(_t(spark, root).broker_payloads)
    return _quarantined(spark, status, F.col("body_status") != "ok", "read_payloads")


def parse_trade_rows(spark, root):
    return _parsed(_t(spark, root))


def validate_trades(spark, root):
    checked = payloads.validate_trades(_parsed(_t(spark, root)))
    checked = _quarantined(spark, checked, F.col("reject_reason").isNotNull(), "validate_trades")
    return checked.select("payload_id", "position", "broker_code", "symbol", "crawl_date", "reject_reason")


def conform_trades(spark, root):
    return _conformed(_t(spark, root))


def rejected_rows_report(spark, root):
    return payloads.rejected_rows_report(payloads.validate_trades(_parsed(_t(spark, root))))


def distinct_symbols(spark, root):
    return payloads.distinct_symbols(_parsed(_t(spark, root)))


def batch_summary(spark, root):
    t = _t(spark, root)
    return quality.batch_summary(t.broker_payloads, _parsed(t), _brokers(t))


def coverage_gate(spark, root):
    return quality.coverage_gate(batch_summary(spark, root))


# ---- stores -----------------------------------------------------------------


def upsert_trades(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "upsert_trades")
    batch = store.stage(_conformed(t), "batch")
    return sinks.overlay_facts(store, t.trade_facts, batch, F.lit(_now()).cast("timestamp_ntz"))


def upsert_symbols(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "upsert_symbols")
    seen = dimensions.batch_symbol_dates(payloads.distinct_symbols(_parsed(t)))
    return sinks.replace_dimension(store, sinks.SYMBOLS, dimensions.merge_symbols(t.symbol_master, seen))


def upsert_brokers(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "upsert_brokers")
    return sinks.replace_dimension(store, sinks.BROKERS, _brokers(t))


def list_brokers(spark, root):
    return dimensions.list_brokers(_brokers(_t(spark, root)))


def export_json(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "export_json")
    parsed = _parsed(t)
    summary = quality.batch_summary(t.broker_payloads, parsed, _brokers(t))
    out = store.path("export")
    export.export_json(parsed, summary, out)
    return export.read_export(spark, out)


def publish_rollups(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "publish_rollups")
    facts, log = t.trade_facts, _runs(t)
    windows = store.stage(periods.period_windows(facts, log), "windows")
    eligible = windows.select("period").distinct()
    grains = rollups.rollups_from_pairs(store.stage(rollups.period_state(facts, windows, rollups.GRAIN_KEYS["pair"]), "state"))
    grains["pair"] = rollups.with_share(grains["pair"], grains["ticker"])
    sinks.publish_rollups(store, grains, eligible)
    sinks.publish_daily_totals(store, rollups.daily_totals_with_latest(facts, log))
    store.release_staged()
    counts = [
        sinks.read_rollup(store, g).groupBy("period").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(g).alias("rollup"), "period", "row_count"
        )
        for g in ("broker", "ticker", "pair")
    ]
    totals = store.read(sinks.DAILY_TOTALS).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("daily_totals").alias("rollup"), F.lit("all").alias("period"), "row_count"
    )
    out = counts[0].unionByName(counts[1]).unionByName(counts[2]).unionByName(totals)
    return out.select("rollup", "period", F.col("row_count").cast("bigint").alias("row_count"))


def replace_insights(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "replace_insights")
    movers = insights.top_movers(t.trade_facts, _runs(t))
    sinks.replace_insights(store, movers)
    sinks.replace_insights(store, movers)
    return sinks.read_insights(store)


def migrate_legacy_trades(spark, root):
    return migrate.migrate_legacy_trades(_t(spark, root).legacy_trades, new_store(spark, "migrate"))


def duplicate_keys(spark, root):
    return quality.duplicate_keys(_t(spark, root).legacy_trades)


# ---- jobs -------------------------------------------------------------------


def refresh_all(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "refresh_all")
    return refresh.refresh_all(t.trade_facts, _runs(t), store)


def incremental_refresh(spark, root):
    """Pair rollups after loading the landed dates one by one, each accounted for by what it changes."""
    t = _t(spark, root)
    store = new_store(spark, "incremental_refresh")
    batch = store.stage(_conformed(t), "batch")
    stored = incremental.IncrementalRollups(store, t.trade_facts, _runs(t))
    incremental.load_by_date(stored, batch, F.lit(_now()).cast("timestamp_ntz"))
    return stored.rollup("pair")


def refresh_keep_stale(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "refresh_keep_stale")
    log = _runs(t)
    refresh.refresh_all(t.trade_facts, log, store, keep_stale=True)
    batch = store.stage(_conformed(t), "batch")
    facts = sinks.overlay_facts(store, t.trade_facts, batch, F.lit(_now()).cast("timestamp_ntz"))
    refresh.refresh_all(facts, log, store, keep_stale=True)
    return sinks.read_rollup(store, "pair").select(
        "period",
        "broker_code",
        "symbol",
        "period_start",
        "period_end",
        "netval_sum",
        "bval_sum",
        "sval_sum",
        "weighted_bavg",
        "weighted_savg",
        "pct_of_symbol_volume",
    )


def _daily_run(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "daily_run")
    store.write(t.symbol_master, sinks.SYMBOLS)
    store.write(t.run_events, daily.RUN_LOG)
    return daily.daily_run(t.broker_payloads, t.broker_roster, t.market_holidays, store, facts=t.trade_facts), store


def daily_run(spark, root):
    return _daily_run(spark, root)[0]


def daily_run_log(spark, root):
    """The records of the runs that the daily job opens."""
    store = _daily_run(spark, root)[1]
    log = runs.fold_runs(store.read(daily.RUN_LOG))
    opened = log.join(_t(spark, root).run_events.select("run_id").distinct(), "run_id", "left_anti")
    return opened.select("crawl_date", "status", *runs.RUN_VALUES)


def recrawl_changes(spark, root):
    t = _t(spark, root)
    batch = new_store(spark, "recrawl_changes").stage(_conformed(t), "batch")
    return quality.recrawl_changes(t.trade_facts, batch)


def facts_as_known(spark, root):
    """Every state of the facts with the time from when until when it was known."""
    t = _t(spark, root)
    return versions.fact_versions(t.trade_facts, versions.landed_states(t.broker_payloads), new_store(spark, "facts_as_known"))


def backfill_insights(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "backfill_insights")
    sinks.replace_insights(store, insights.backfill_insights(t.trade_facts, store))
    store.release_staged()
    return sinks.read_insights(store)


# ---- streams ----------------------------------------------------------------


def payload_stream_ingest(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "payload_stream_ingest")
    ingest.run_ingest(spark, stream_path(root, "broker_payloads"), store, store.path("_checkpoint"), t.trade_facts)
    return ingest.read_stream_facts(store, t.trade_facts)


def stream_flow_alerts(spark, root):
    """One alert per broker, symbol and streak of three or more trade dates of accumulation."""
    t = _t(spark, root)
    store = new_store(spark, "stream_flow_alerts")
    landed = stream_path(root, "broker_payloads")
    alerts.run_flow_alerts(spark, landed, store, store.path("_checkpoint"), t.trade_facts, t.market_holidays)
    return alerts.read_alerts(store)


def stream_coverage_monitor(spark, root):
    t = _t(spark, root)
    store = new_store(spark, "stream_coverage_monitor")
    # there from the start, so that a stream without files gives an empty result
    store.write(spark.createDataFrame([], monitors.COVERAGE_COLUMNS), monitors.COVERAGE)
    landed = stream_path(root, "broker_payloads")
    monitors.run_coverage_monitor(spark, landed, _brokers(t), store, store.path("_checkpoint"))
    return store.read(monitors.COVERAGE).select("crawl_date", "delivered", "roster_size", "coverage", "passed")


def stream_run_state(spark, root):
    store = new_store(spark, "stream_run_state")
    store.write(_runs(_t(spark, root)).limit(0), monitors.RUN_STATE)
    monitors.run_state_monitor(spark, stream_path(root, "run_events"), store, store.path("_checkpoint"))
    return store.read(monitors.RUN_STATE).select(
        "run_id", "crawl_date", "crawl_start", "crawl_end", "status", *runs.RUN_VALUES
    )


# ---- runs and periods -------------------------------------------------------


def run_log(spark, root):
    return _runs(_t(spark, root)).select(
        "run_id", "crawl_date", "crawl_start", "crawl_end", "status", *runs.RUN_VALUES
    )


def latest_success_date(spark, root):
    return runs.latest_success_date(_runs(_t(spark, root)))


def last_successful_run(spark, root):
    return runs.last_successful_run(_runs(_t(spark, root)))


def pending_dates(spark, root):
    t = _t(spark, root)
    return runs.pending_dates(t.broker_payloads, _runs(t))


def trade_date_count(spark, root):
    return periods.trade_date_count(_t(spark, root).trade_facts)


def period_dates(spark, root):
    t = _t(spark, root)
    return periods.period_dates(t.trade_facts, _runs(t)).select(
        "period", "trade_date", F.col("rank").cast("int").alias("rank")
    )


def eligible_periods(spark, root):
    t = _t(spark, root)
    return periods.eligible_periods(t.trade_facts, _runs(t))


def scan_trades(spark, root):
    t = _t(spark, root)
    dates = periods.period_dates(t.trade_facts, _runs(t), ["5d"])
    return periods.scan_trades(t.trade_facts, dates)


def calendar_period_filter(spark, root):
    as_of = F.lit(CALENDAR_AS_OF).cast("date")
    return periods.calendar_period_filter(_t(spark, root).trade_facts, as_of)


# ---- rollups ------------------------------------------------------------------


def _rollup(spark, root, grain):
    t = _t(spark, root)
    return _stored(spark, rollups.rollup(t.trade_facts, _runs(t), grain), f"{grain}_rollup", ["period"])


def broker_rollup(spark, root):
    return _rollup(spark, root, "broker")


def ticker_rollup(spark, root):
    return _rollup(spark, root, "ticker")


def pair_rollup(spark, root):
    return _rollup(spark, root, "pair")


def share_of_volume(spark, root):
    t = _t(spark, root)
    return rollups.share_of_volume(t.trade_facts, _runs(t))


def daily_totals(spark, root):
    t = _t(spark, root)
    return _stored(spark, rollups.daily_totals_with_latest(t.trade_facts, _runs(t)), "daily_totals")


def market_stats(spark, root):
    t = _t(spark, root)
    facts, log = t.trade_facts, _runs(t)
    return rollups.market_stats(rollups.rollup(facts, log, "broker"), periods.eligible_periods(facts, log))


def consistency_audit(spark, root):
    t = _t(spark, root)
    facts, log = t.trade_facts, _runs(t)
    return quality.consistency_audit(
        periods.eligible_periods(facts, log), rollups.daily_totals_with_latest(facts, log), log
    )


# ---- leaderboards and views ------------------------------------------------------


def top_movers(spark, root):
    t = _t(spark, root)
    movers = insights.top_movers(t.trade_facts, _runs(t))
    return _stored(spark, movers, "top_movers", ["insight_date", "insight_type"])


def broker_symbol_history(spark, root):
    return trends.broker_symbol_history(_t(spark, root).trade_facts)


def accumulation_streaks(spark, root):
    t = _t(spark, root)
    return trends.accumulation_streaks(t.trade_facts, periods.period_windows(t.trade_facts, _runs(t)))


def broker_concentration(spark, root):
    t = _t(spark, root)
    return trends.broker_concentration(rollups.rollup(t.trade_facts, _runs(t), "pair"))


def broker_similarity(spark, root):
    return followers.broker_similarity(_t(spark, root).trade_facts)


def broker_track_record(spark, root):
    return followers.broker_track_record(_t(spark, root).trade_facts)


def follow_movers_backtest(spark, root):
    """Growth of money that follows the top movers, against that of the whole market."""
    store = new_store(spark, "follow_movers_backtest")
    return _finished(store, followers.follow_movers_backtest(_t(spark, root).trade_facts, store), "growth")


def broker_groups(spark, root):
    """Groups of brokers that trade alike."""
    facts, store = _t(spark, root).trade_facts, new_store(spark, "broker_groups")
    brokers = facts.select("broker_code").distinct()
    return _finished(store, groups.broker_groups(brokers, followers.broker_similarity(facts), store), "groups")


def co_accumulated_symbols(spark, root):
    """Sets of symbols that brokers accumulate together on one day."""
    store = new_store(spark, "co_accumulated_symbols")
    return _finished(store, groups.co_accumulated_symbols(_t(spark, root).trade_facts, store), "symbol_sets")


def flow_influence(spark, root):
    """Brokers and symbols scored by the flow they attract from influential sellers."""
    store = new_store(spark, "flow_influence")
    return _finished(store, influence.flow_influence(_t(spark, root).trade_facts, store), "influence")


def flow_regimes(spark, root):
    """Dates on which a broker's daily flow in a symbol changes its level."""
    return regimes.flow_regimes(trends.broker_symbol_history(_t(spark, root).trade_facts, days=None))


def fifo_profit(spark, root):
    """Realised profit per broker and symbol when sales take the oldest shares held."""
    return lots.fifo_profit(_t(spark, root).trade_facts)


def range_trader_counts(spark, root):
    """Active brokers, symbols and pairs for every range of trade dates, from stored daily summaries."""
    store = new_store(spark, "range_trader_counts")
    activity.summarise(store, _t(spark, root).trade_facts)
    return activity.range_trader_counts(store.read(activity.SUMMARIES))


def roster_name_matches(spark, root):
    """The roster codes that landed broker names stand for."""
    t = _t(spark, root)
    return names.roster_name_matches(t.broker_payloads, t.broker_roster)


def latest_insights(spark, root):
    t = _t(spark, root)
    return insights.latest_insights(insights.top_movers(t.trade_facts, _runs(t)), _brokers(t))


def top_brokers(spark, root):
    t = _t(spark, root)
    return insights.top_brokers(rollups.rollup(t.trade_facts, _runs(t), "broker"), _brokers(t))


def broker_summary(spark, root):
    t = _t(spark, root)
    facts, log = t.trade_facts, _runs(t)
    return views.broker_summary(
        _brokers(t), rollups.rollup(facts, log, "broker"), periods.eligible_periods(facts, log)
    )


def ticker_summary(spark, root):
    t = _t(spark, root)
    facts, log = t.trade_facts, _runs(t)
    return views.ticker_summary(
        t.symbol_master, rollups.rollup(facts, log, "ticker"), periods.eligible_periods(facts, log)
    )


def _pairs(spark, root):
    """The pair rollup, computed as it is read; nothing is stored."""
    t = _t(spark, root)
    return rollups.rollup(t.trade_facts, _runs(t), "pair")


def broker_drilldown(spark, root):
    return views.broker_drilldown(_pairs(spark, root))


def ticker_drilldown(spark, root):
    t = _t(spark, root)
    return views.ticker_drilldown(_pairs_with_share(t), _brokers(t))


def sorted_page(spark, root):
    return views.sorted_page(_pairs(spark, root), sort="bavg", order="desc", page=2, limit=25)


def page_counts(spark, root):
    return views.page_counts(_pairs(spark, root))


def list_tickers(spark, root):
    return dimensions.list_tickers(_t(spark, root).symbol_master)


def search_brokers(spark, root):
    return dimensions.search_brokers(_brokers(_t(spark, root)), SEARCH_TERM)


def search_symbols(spark, root):
    return dimensions.search_symbols(_t(spark, root).symbol_master, SEARCH_TERM)


def result_documents(spark, root):
    t = _t(spark, root)
    facts, log = t.trade_facts, _runs(t)
    # both grains come from one pass over the facts, checkpointed once
    state = rollups.period_state(facts, periods.period_windows(facts, log), rollups.GRAIN_KEYS["pair"]).checkpoint()
    grains = rollups.rollups_from_pairs(state)
    summary = views.broker_summary(_brokers(t), grains["broker"], periods.eligible_periods(facts, log))
    return reports.result_documents(summary, views.broker_drilldown(grains["pair"]))


def report_columns(spark, root):
    return reports.report_columns(_pairs_with_share(_t(spark, root)))


# ---- pivots -------------------------------------------------------------------------


def _requested_pairs(t: Tables) -> DataFrame:
    """Pair rollup of what the logged requests ask for; periods follow all facts."""
    requests, facts, log = t.pivot_requests, t.trade_facts, _runs(t)
    asked = pivot.clean_requests(requests).select("period").distinct()
    windows = periods.period_windows(facts, log).join(asked, "period", "left_semi")
    return rollups.rollup(pivot.requested_facts(requests, facts), log, "pair", windows)


def select_pairs(spark, root):
    t = _t(spark, root)
    return pivot.select_pairs(t.pivot_requests, _requested_pairs(t))


def pivot_matrix(spark, root):
    t = _t(spark, root)
    return pivot.pivot_matrix(t.pivot_requests, _requested_pairs(t))


def pivot_totals(spark, root):
    return pivot.pivot_totals(pivot_matrix(spark, root))


# ---- calendar -----------------------------------------------------------------------


def _data_dates(t: Tables) -> DataFrame:
    return sessions.data_dates(t.trade_facts, t.legacy_trades, t.run_events, t.broker_payloads)


def flag_trading_days(spark, root):
    t = _t(spark, root)
    return sessions.flag_trading_days(_data_dates(t), t.market_holidays)


def next_trading_day(spark, root):
    t = _t(spark, root)
    return sessions.next_trading_day(_data_dates(t), t.market_holidays)


def previous_trading_day(spark, root):
    t = _t(spark, root)
    return sessions.previous_trading_day(_data_dates(t), t.market_holidays)


def trading_days_in_range(spark, root):
    return sessions.trading_days_in_range(spark, RANGE_START, RANGE_END, _t(spark, root).market_holidays)


def session_gap_audit(spark, root):
    t = _t(spark, root)
    return sessions.session_gap_audit(t.trade_facts, _runs(t), t.market_holidays)

