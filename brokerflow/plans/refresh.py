"""The rollup refresh: every period, grain, share, total and insight list.

One scan of the facts feeds all periods, grains and both mover lists: facts
are tagged with the periods and lists whose dates hold them (a broadcast of
at most one row per label and date), aggregated once to broker-symbol
state, and that state is staged in the store until the refresh is done.
Broker and ticker grains, shares, counts and the mover rankings are then
derived from it, never from the facts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerflow.operators.insights import INSIGHT_COLUMNS, MOVER_LISTS, mover_windows, rank_movers
from brokerflow.operators.periods import STANDARD_PERIODS, period_windows
from brokerflow.operators.rollups import GRAIN_KEYS, daily_totals, period_state, rollup_counts, rollups_from_pairs, with_share
from brokerflow.operators.runs import latest_success_date
from brokerflow.sources import sinks
from brokerflow.sources.store import TableStore

COUNT_SCHEMA = (
    "period string, period_start date, period_end date, date_count int, "
    "broker_rows bigint, ticker_rows bigint, pair_rows bigint"
)


def reference_date(runs: DataFrame, given: dt.date | None = None) -> dt.date | None:
    """The given date, else the latest successful crawl date (or None)."""
    if given is not None:
        return given
    return latest_success_date(runs).first()["latest_date"]


def refresh_all(
    facts: DataFrame,
    runs: DataFrame,
    store: TableStore,
    as_of: dt.date | None = None,
    force: bool = False,
    keep_stale: bool = False,
    labels=STANDARD_PERIODS,
) -> DataFrame:
    """Recompute and store rollups, shares, daily totals and insights.

    Returns one row per eligible period with its bounds, date count and the
    row count of each grain; no rows when there is no reference date.
    ``as_of`` labels the daily total and insights but bounds no window.
    """
    spark = facts.sparkSession
    ref = reference_date(runs, as_of)
    if ref is None:
        return spark.createDataFrame([], COUNT_SCHEMA)

    # one fact scan for every period and both mover lists: their dates are
    # tagged together and summed to broker-symbol state once
    windows = period_windows(facts, runs, labels, force)
    lists = mover_windows(facts).select(
        F.col("insight_type").alias("period"),
        "trade_date",
        F.lit(None).cast("date").alias("period_start"),
        F.lit(None).cast("date").alias("period_end"),
    )
    mark = store.staging_mark()
    tagged = store.stage(windows.unionByName(lists), "windows")
    mover_types = [name for name, _ in MOVER_LISTS]
    eligible = (
        tagged.where(~F.col("period").isin(*mover_types))
        .groupBy("period", "period_start", "period_end")
        .agg(F.count(F.lit(1)).cast("int").alias("date_count"))
    )
    # one row per label, kept beyond the staged windows
    eligible = spark.createDataFrame(eligible.collect(), eligible.schema)
    state = store.stage(period_state(facts, tagged, GRAIN_KEYS["pair"]), "state")
    grains = rollups_from_pairs(state.where(~F.col("period").isin(*mover_types)))
    grains["pair"] = with_share(grains["pair"], grains["ticker"])

    sinks.publish_rollups(store, grains, eligible, keep_stale=keep_stale)

    day = F.lit(ref).cast("date")
    totals = daily_totals(facts.where(F.col("trade_date") == day), spark.range(1).select(day.alias("trade_date")))
    sinks.publish_daily_totals(store, totals)

    movers = rank_movers(state.where(F.col("period").isin(*mover_types)).withColumnRenamed("period", "insight_type"), ("insight_type",))
    sinks.replace_insights(store, movers.select(day.alias("insight_date"), *INSIGHT_COLUMNS[1:]))
    store.release_staged(mark)
    return rollup_counts({g: sinks.read_rollup(store, g) for g in ("broker", "ticker", "pair")}, eligible)
