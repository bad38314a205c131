"""The daily job: load pending crawl dates, gate them, refresh, log.

Candidates are the landed crawl dates.  A closed day (weekend or holiday)
is skipped, as is a date that already has a successful run.  The remaining
dates are loaded together as one set-based batch: their facts are keyed by
trade date, so merging them at once equals merging them date by date, and
the symbol merge (least first-seen, greatest last-seen) is order-free too.
Each date is then gated on broker coverage on its own.  The refresh runs
once after the load when any date passed, and success is logged only after
the refresh, so a killed job never leaves a date marked done with old
rollups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.operators.dimensions import batch_symbol_dates, broker_dimension, merge_symbols
from brokerflow.operators.payloads import conform_trades, distinct_symbols, parse_trade_rows, validate_trades
from brokerflow.operators.quality import batch_summary, coverage_gate
from brokerflow.operators.runs import fold_runs
from brokerflow.operators.sessions import flag_days
from brokerflow.plans.refresh import refresh_all
from brokerflow.schemas import RUN_EVENTS
from brokerflow.sources import sinks
from brokerflow.sources.store import TableStore

RUN_LOG = "run_events"
REJECTED = "rejected_rows"
RUN_RESULT = "daily_run_result"

RESULT_SCHEMA = (
    "crawl_date date, status string, reason string, delivered bigint, roster_size bigint, valid_rows bigint"
)


def _events(rows: DataFrame, status: Column | str, at: dt.datetime, **values: Column | str) -> DataFrame:
    """Run events for ``rows`` (``run_id, crawl_date``), all at one time; values that are not given stay unchanged."""
    status = F.lit(status) if isinstance(status, str) else status
    kinds = {"total_rows": "bigint", "successful_brokers": "bigint", "failed_brokers": "bigint", "error_message": "string"}
    return rows.select(
        "run_id",
        "crawl_date",
        F.lit(at).cast("timestamp_ntz").alias("event_time"),
        status.alias("status"),
        *(F.lit(values.get(name)).cast(kind).alias(name) for name, kind in kinds.items()),
    )


def low_coverage() -> Column:
    """Why a date with too few brokers failed."""
    percent = F.coalesce(F.try_divide(100 * F.col("delivered"), F.col("roster_size")), F.lit(0.0))
    return F.format_string("Low success rate: %.1f%% (%d/%d brokers)", percent, "delivered", "roster_size")


def daily_run(
    payloads: DataFrame,
    roster: DataFrame,
    holidays: DataFrame,
    store: TableStore,
    clock=dt.datetime.now,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Run the daily job over every landed crawl date; one row per date.

    ``store`` holds the fact table, the symbol dimension and the run log
    (``run_events``); rollups, totals and insights are written there too.
    Given ``facts`` are a table outside the store: it stays as it is, and only
    the loaded dates are written to the store.
    """
    started = clock()
    runs = fold_runs(store.read(RUN_LOG, RUN_EVENTS))

    landed = payloads.select(
        "crawl_date", F.try_to_date(F.col("crawl_date"), "yyyy-MM-dd").alias("day")
    ).distinct()
    done = runs.where(F.col("status") == "success").select(F.col("crawl_date").alias("day"), F.lit(True).alias("_done")).distinct()
    plan = (
        flag_days(landed, holidays)
        .join(done, "day", "left")
        .withColumn(
            "reason",
            F.when(~F.col("is_trading_day"), "closed").when(F.col("_done").isNotNull(), "done"),
        )
    )
    plan = store.stage(plan.select("crawl_date", "day", "reason"), "plan")

    # a run is open before its date's load starts, so that a crash leaves a trace
    next_id = runs.agg(F.coalesce(F.max("run_id"), F.lit(0))).first()[0] + 1
    # numbering the dates of one batch: a handful of rows
    number = F.lit(next_id) + F.row_number().over(Window.orderBy("day")) - 1
    opened = plan.where(F.col("reason").isNull()).select(number.cast("bigint").alias("run_id"), F.col("day").alias("crawl_date"))
    opened = store.stage(opened, "opened")
    store.write(_events(opened, "running", started), RUN_LOG, mode="append")
    try:
        processed = _load_dates(payloads, roster, plan, opened, store, facts, started, clock)
    except Exception as error:
        store.write(_events(opened, "failed", clock(), error_message=F.lit(str(error))), RUN_LOG, mode="append")
        raise

    status = (
        F.when(F.col("reason").isNotNull(), "skipped")
        .when(F.col("passed"), "success")
        .otherwise("partial_failure")
    )
    result = plan.join(processed.select("crawl_date", "passed", "delivered", "roster_size", "valid_rows"), "crawl_date", "left").select(
        F.col("day").alias("crawl_date"),
        status.alias("status"),
        "reason",
        F.when(F.col("reason").isNull(), F.col("delivered")).cast("bigint").alias("delivered"),
        F.when(F.col("reason").isNull(), F.col("roster_size")).cast("bigint").alias("roster_size"),
        F.when(F.col("reason").isNull(), F.coalesce("valid_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("valid_rows"),
    )
    # the outcome is one row per landed date; keep it as a table of the run
    # and drop the run's staging copies
    store.write(result, RUN_RESULT)
    store.release_staged()
    return store.read(RUN_RESULT)


def _load_dates(
    payloads: DataFrame,
    roster: DataFrame,
    plan: DataFrame,
    opened: DataFrame,
    store: TableStore,
    facts: DataFrame | None,
    started: dt.datetime,
    clock,
) -> DataFrame:
    """Load the planned dates, refresh if any passed, close their runs; one row per date with its outcome."""
    todo = plan.where(F.col("reason").isNull()).select("crawl_date")
    batch = payloads.join(F.broadcast(todo), "crawl_date", "left_semi")
    parsed = store.stage(parse_trade_rows(batch), "parsed")
    validated = validate_trades(parsed)
    # a date that is loaded again replaces its own rejected rows
    store.replace_partitions(validated.where(F.col("reject_reason").isNotNull()), REJECTED, ["crawl_date"])

    conformed = store.stage(conform_trades(validated), "conformed")
    load_time = F.lit(started).cast("timestamp_ntz")
    if facts is None:
        sinks.upsert_facts(store, conformed, load_time, staged=True)
        facts = sinks.read_facts(store)
    else:
        facts = sinks.overlay_facts(store, facts, conformed, load_time)
    symbols = merge_symbols(store.read(sinks.SYMBOLS), batch_symbol_dates(distinct_symbols(parsed)))
    sinks.replace_dimension(store, sinks.SYMBOLS, symbols)

    summary = store.stage(batch_summary(batch, parsed, broker_dimension(roster)), "summary")
    written = conformed.groupBy(F.col("trade_date").alias("day")).agg(F.count("*").alias("valid_rows"))
    processed = store.stage(
        plan.where(F.col("reason").isNull())
        .select("crawl_date", "day")
        .join(summary.select("crawl_date", "delivered", "roster_size", "failed"), "crawl_date", "left")
        .join(coverage_gate(summary).select("crawl_date", "passed"), "crawl_date", "left")
        .join(written, "day", "left")
        .fillna({"passed": False, "valid_rows": 0}),
        "processed",
    )

    closing = opened.join(processed.drop("crawl_date").withColumnRenamed("day", "crawl_date"), "crawl_date")
    counts = {"total_rows": F.col("valid_rows"), "successful_brokers": F.col("delivered"), "failed_brokers": F.col("failed")}
    passed = closing.where("passed")
    if not passed.isEmpty():
        # the refresh sees the run log as it will read once these runs close
        log_after = fold_runs(store.read(RUN_LOG, RUN_EVENTS).unionByName(_events(passed, "success", started, **counts)))
        refresh_all(facts, log_after, store)
    status = F.when(F.col("passed"), "success").otherwise("failed")
    reason = F.when(~F.col("passed"), low_coverage())
    store.write(_events(closing, status, clock(), **counts, error_message=reason), RUN_LOG, mode="append")
    return processed
