"""Alerts on steady accumulation, raised as payload files land.

A streak is a run of neighbouring trade dates on each of which a broker's net
value in a symbol is above 0. Its alert is due on its third date. Whether one
starts on a date depends on four neighbouring dates only: net value on the date
and the next two, and none on the one before. So a micro-batch, late or not,
needs facts of a few dates around those that it touches, and replaces exactly
the alerts of streaks that could start there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerflow.operators.sessions import flag_days
from brokerflow.schemas import FACT_KEY
from brokerflow.sources.store import TableStore
from brokerflow.streaming.ingest import read_stream_facts, run_ingest

ALERTS = "flow_alerts"
LENGTH = 3
COLUMNS = "broker_code string, symbol string, alert_date date, netval decimal(18,4), streak_start date"


def _days(dates: DataFrame) -> list[dt.date]:
    """Distinct trade dates; as many as a calendar has."""
    return sorted(row[0] for row in dates.where("trade_date IS NOT NULL").select("trade_date").distinct().collect())


def streak_alerts(facts: DataFrame, days: list[dt.date], starts: Iterable[int]) -> DataFrame:
    """The alerts of all streaks that start on one of ``starts``, given as places in the sorted trade dates ``days``."""
    starts = set(starts)
    near = sorted({i for start in starts for i in range(start - 1, start + LENGTH) if 0 <= i < len(days)})
    places = facts.sparkSession.createDataFrame([(days[i], i) for i in near], "trade_date date, place int")
    bought = facts.where(F.col("trade_date").isin([days[i] for i in near]) & (F.col("netval") > 0)).select(*FACT_KEY, "netval")
    # a repeated row is a copy
    placed = bought.join(F.broadcast(places), "trade_date").repartition("broker_code", "symbol").dropDuplicates(list(FACT_KEY))
    order = Window.partitionBy("broker_code", "symbol").orderBy("place")
    third = F.lead(F.struct("place", "trade_date"), LENGTH - 1).over(order)
    runs = placed.select(
        "broker_code",
        "symbol",
        third["trade_date"].alias("alert_date"),
        F.sum("netval").over(order.rowsBetween(0, LENGTH - 1)).cast("decimal(18,4)").alias("netval"),
        F.col("trade_date").alias("streak_start"),
        "place",
        (third["place"] == F.col("place") + LENGTH - 1).alias("long"),
        F.coalesce(F.lag("place").over(order) == F.col("place") - 1, F.lit(False)).alias("goes_on"),
    )
    return runs.where(F.col("long") & ~F.col("goes_on") & F.col("place").isin(sorted(starts))).drop("place", "long", "goes_on")


def _replace(store: TableStore, facts: DataFrame, days: list[dt.date], starts: set[int]) -> None:
    """Store the alerts of these starts anew. A row without a broker marks each start, so that one without alerts is replaced too."""
    if starts:
        marks = [(None, None, None, None, days[i]) for i in sorted(starts)]
        found = streak_alerts(facts, days, starts).unionByName(store.spark.createDataFrame(marks, COLUMNS))
        store.replace_partitions(found, ALERTS, ["streak_start"])


def run_flow_alerts(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    facts: DataFrame,
    holidays: DataFrame,
    glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Merge every landed file not yet committed over ``facts`` and keep the stored alerts up to date, then stop."""

    def sessions(dates: DataFrame) -> list[dt.date]:
        return _days(flag_days(dates.select("trade_date").distinct(), holidays, "trade_date").where("is_trading_day"))

    known = set(sessions(read_stream_facts(store, facts)))
    if not store.exists(ALERTS):
        days = sorted(known)
        store.write(spark.createDataFrame([], COLUMNS), ALERTS)
        _replace(store, facts, days, set(range(len(days))))

    def update(batch: DataFrame) -> None:
        landed = batch.select(F.try_to_date("crawl_date", "yyyy-MM-dd").alias("trade_date"))
        merged = read_stream_facts(store, facts)
        touched = set(_days(landed))
        # a landed date without valid rows is no trade date
        known.update(sessions(merged.where(F.col("trade_date").isin(sorted(touched)))))
        days = sorted(known)
        places = {i for i, day in enumerate(days) if day in touched}
        _replace(store, merged, days, {j for i in places for j in range(i - LENGTH + 1, i + 2) if 0 <= j < len(days)})

    run_ingest(spark, source, store, checkpoint, facts, glob, max_files, then=update)


def read_alerts(store: TableStore) -> DataFrame:
    """One row per streak of at least three trade dates."""
    return store.read(ALERTS).where("broker_code IS NOT NULL").select("broker_code", "symbol", "streak_start", "alert_date", "netval")
