"""Keyed writes: fact upserts, dimensions, rollup publishing, insight history."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal as D

from pyspark.sql import functions as F

from brokerflow.operators.dimensions import merge_symbols
from brokerflow.schemas import SYMBOL_MASTER, TRADE_FACTS
from brokerflow.sources import sinks
from brokerflow.sources.export import EXPORT_SCHEMA, export_json
from brokerflow.sources.store import new_store
from support import bag

DAY1, DAY2, DAY3 = dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 3, 4)
T0 = dt.datetime(2026, 3, 2, 13, 0)
LOAD = dt.datetime(2026, 3, 10, 9, 0)


def _facts(spark, rows):
    return spark.createDataFrame(
        [(b, s, d, *[D(x) for x in vals], ts, ca) for b, s, d, vals, ts, ca in rows], TRADE_FACTS
    )


def _batch(spark, rows):
    return _facts(spark, [(b, s, d, vals, ts, None) for b, s, d, vals, ts in rows]).drop("created_at")


def test_upsert_replaces_matching_keys_and_keeps_created_at(spark):
    store = new_store(spark, "upsert-test")
    stored = [
        ("AA", "BBNI", DAY1, (1, 1, 0, 100, 0), T0, T0),
        ("AA", "BBNI", DAY2, (2, 2, 0, 100, 0), T0 + dt.timedelta(days=5), T0),
        ("ab", "BBNI", DAY2, (3, 3, 0, 100, 0), None, None),
    ]
    sinks.load_facts(store, _facts(spark, stored))
    batch = [
        # an older crawl time still wins: the batch replaces the stored row
        ("AA", "BBNI", DAY2, (9, 9, 0, 200, 0), T0 + dt.timedelta(days=1)),
        ("AB", "BBNI", DAY2, (4, 4, 0, 100, 0), T0),
        ("AA", "TLKM", DAY3, (5, 5, 0, 300, 0), T0),
    ]
    n = sinks.upsert_facts(store, _batch(spark, batch), F.lit(LOAD).cast("timestamp_ntz"))
    assert n == 3
    got = {(r.broker_code, r.symbol, r.trade_date): (r.netval, r.crawl_timestamp, r.created_at) for r in sinks.read_facts(store).collect()}
    assert got == {
        ("AA", "BBNI", DAY1): (D(1), T0, T0),
        ("AA", "BBNI", DAY2): (D(9), T0 + dt.timedelta(days=1), T0),
        ("ab", "BBNI", DAY2): (D(3), None, None),
        ("AB", "BBNI", DAY2): (D(4), T0, LOAD),
        ("AA", "TLKM", DAY3): (D(5), T0, LOAD),
    }
    before = sinks.read_facts(store).collect()
    sinks.upsert_facts(store, _batch(spark, batch), F.lit(LOAD + dt.timedelta(days=1)).cast("timestamp_ntz"))
    assert bag(sinks.read_facts(store).collect()) == bag(before)
    assert sinks.upsert_facts(store, _batch(spark, []), F.lit(LOAD).cast("timestamp_ntz")) == 0
    assert bag(sinks.read_facts(store).collect()) == bag(before)


def test_symbol_merge(spark):
    stored = spark.createDataFrame(
        [
            ("BBNI", "Bank", "Finance", dt.date(2026, 1, 5), dt.date(2026, 2, 1), False),
            ("TLKM", None, None, None, None, None),
            ("ASII", "Astra", None, dt.date(2026, 1, 5), dt.date(2026, 1, 9), True),
        ],
        SYMBOL_MASTER,
    )
    batch = spark.createDataFrame(
        [("BBNI", dt.date(2025, 12, 1), dt.date(2026, 1, 20)), ("TLKM", DAY1, DAY2), ("NEW1", DAY1, DAY3)],
        "symbol string, lo date, hi date",
    )
    got = {r.symbol: tuple(r)[1:] for r in merge_symbols(stored, batch).collect()}
    assert got == {
        "BBNI": ("Bank", "Finance", dt.date(2025, 12, 1), dt.date(2026, 2, 1), True),
        "TLKM": (None, None, DAY1, DAY2, True),
        "ASII": ("Astra", None, dt.date(2026, 1, 5), dt.date(2026, 1, 9), True),
        "NEW1": (None, None, DAY1, DAY3, True),
    }


def test_insight_history_replaces_one_date_and_type(spark):
    store = new_store(spark, "insights-test")
    schema = "insight_date date, insight_type string, rank int, symbol string, broker_code string, netval decimal(15,4), bval decimal(15,4), sval decimal(15,4), bavg decimal(15,4), savg decimal(15,4)"
    def row(d, t, r, v):
        return (d, t, r, "BBNI", "AA", D(v), D(v), D(0), D(1), D(0))

    sinks.replace_insights(store, spark.createDataFrame([row(DAY1, "top_netval_5d", 1, 1), row(DAY1, "top_netval_month", 1, 2)], schema))
    sinks.replace_insights(store, spark.createDataFrame([row(DAY2, "top_netval_5d", 1, 3)], schema))
    sinks.replace_insights(store, spark.createDataFrame([row(DAY1, "top_netval_5d", 1, 7), row(DAY1, "top_netval_5d", 2, 6)], schema))
    got = sorted((r.insight_date, r.insight_type, r.rank, r.netval) for r in sinks.read_insights(store).collect())
    assert got == [
        (DAY1, "top_netval_5d", 1, D(7)),
        (DAY1, "top_netval_5d", 2, D(6)),
        (DAY1, "top_netval_month", 1, D(2)),
        (DAY2, "top_netval_5d", 1, D(3)),
    ]


def test_manifest_is_computed_in_parallel_with_one_file_per_date(spark, tmp_path):
    summary = spark.range(0, 8, 1, 4).select(F.concat(F.lit("2024-01-0"), F.col("id") % 4 + 1).alias("crawl_date"), F.spark_partition_id().alias("task"))
    export_json(spark.createDataFrame([], EXPORT_SCHEMA), summary, str(tmp_path))
    manifest = str(tmp_path / "manifest")
    assert spark.read.json(manifest).select("task").distinct().count() == 4
    assert [len(list(day.glob("*.json"))) for day in (tmp_path / "manifest").glob("crawl_date=*")] == [1] * 4


def test_publishing_touches_computed_periods_only(spark):
    """Made-up rollups: '2d' is replaced, '3d' loses all rows, '5d' is not computed again."""
    store = new_store(spark, "publish-test")
    rows = lambda *r: spark.createDataFrame(r, "period string, broker_code string, total_bval int")
    labels = lambda *names: spark.createDataFrame([(n,) for n in names], "period string")
    name = sinks.ROLLUP_TABLES["broker"]
    files = lambda: set(glob.glob(f"{store.path(name)}/period=5d/*.parquet"))
    sinks.publish_rollups(store, {"broker": rows(("2d", "A", 1), ("2d", "B", 1), ("3d", "A", 1), ("5d", "A", 1))}, labels("2d", "3d", "5d"))
    before = files()
    sinks.publish_rollups(store, {"broker": rows(("2d", "A", 2))}, labels("2d", "3d"))
    found = sinks.read_rollup(store, "broker").select("period", "broker_code", "total_bval").collect()
    assert sorted(map(tuple, found)) == [("2d", "A", 2), ("5d", "A", 1)]
    assert files() == before != set()
