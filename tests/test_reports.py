"""Display text, JSON documents and pivot request lists."""

from __future__ import annotations

import json
from decimal import Decimal as D

from pyspark.sql import functions as F

from brokerflow.functions.text import request_list
from brokerflow.operators import pivot, reports

PAIR_SCHEMA = (
    "period string, broker_code string, symbol string, netval_sum decimal(18,4), bval_sum decimal(18,4), "
    "weighted_bavg decimal(15,4), pct_of_symbol_volume decimal(8,4)"
)


def test_report_text(spark):
    rows = [
        ("5d", "AA", "S1", D("1234567.125"), D("1234567.125"), D("4285.7143"), D("12.345")),
        ("5d", "AA", "S2", D("-0.005"), D("0"), D("0"), None),
        ("5d", "AA", "S3", D("0"), D("0.004"), D("0.005"), D("100")),
        ("5d", "AA", "S4", D("999.995"), D("1000"), D("1"), D("1234.5")),
        ("5d", "AA", "S5", D("-1500.5"), D("-2.5"), D("10"), D("0.005")),
    ]
    got = {r.symbol: tuple(r)[3:] for r in reports.report_columns(spark.createDataFrame(rows, PAIR_SCHEMA)).collect()}
    assert got["S1"] == ("+1,234,567.13", "1,234,567.13", "4,285.71", "12.35%", "1,234,567", "cell-positive")
    assert got["S2"] == ("-0.01", "0.00", "0.00", "-", "-0.01", "cell-negative")
    assert got["S3"] == ("+0.00", "0.00", "0.01", "100.00%", "0.00", "cell-neutral")
    assert got["S4"] == ("+1,000.00", "1,000.00", "1.00", "1234.50%", "1,000.00", "cell-positive")
    assert got["S5"] == ("-1,500.50", "-2.50", "10.00", "0.01%", "-1,501", "cell-negative")


def test_request_lists_keep_order_and_empty_members(spark):
    df = spark.createDataFrame(
        [("a, B ,a,,b",), ("",), (" x ",), (",",)], "s string"
    ).select(request_list(F.col("s")).alias("l"))
    got = [[(m.pos, m.member) for m in r.l] for r in df.collect()]
    assert got == [[(1, "A"), (2, "B"), (3, "")], [], [(1, "X")], [(1, "")]]


def test_pivot_cells_and_totals(spark):
    pairs = spark.createDataFrame(
        [
            ("5d", "AA", "S1", D("10"), D("1"), D("2")),
            ("5d", "BB", "S1", D("-4"), D("1"), D("2")),
            ("2d", "AA", "S2", D("7"), D("1"), D("2")),
        ],
        "period string, broker_code string, symbol string, netval_sum decimal(18,4), bval_sum decimal(18,4), sval_sum decimal(18,4)",
    )
    requests = spark.createDataFrame(
        [
            (1, None, None, None, "aa, bb, aa", "s1,s2"),
            (2, None, "2d", "bval", "AA", "S2"),
            (3, None, "7d", None, "AA", "S1"),
            (4, None, None, "volume", "AA", "S1"),
            (5, None, None, None, "", "S1"),
        ],
        "request_id long, requested_at timestamp_ntz, period string, metric string, broker_codes string, symbols string",
    )
    matrix = pivot.pivot_matrix(requests, pairs)
    got = sorted(tuple(r) for r in matrix.collect())
    assert got == [
        (1, 1, 1, "AA", "S1", D("10")),
        (1, 1, 2, "AA", "S2", None),
        (1, 2, 1, "BB", "S1", D("-4")),
        (1, 2, 2, "BB", "S2", None),
        (2, 1, 1, "AA", "S2", D("1")),
    ]
    totals = sorted((r.request_id, r.axis, r.position, r.member, r.total) for r in pivot.pivot_totals(matrix).collect())
    assert totals == [
        (1, "all", 0, None, D("6")),
        (1, "broker", 1, "AA", D("10")),
        (1, "broker", 2, "BB", D("-4")),
        (1, "symbol", 1, "S1", D("6")),
        (1, "symbol", 2, "S2", D("0")),
        (2, "all", 0, None, D("1")),
        (2, "broker", 1, "AA", D("1")),
        (2, "symbol", 1, "S2", D("1")),
    ]
    assert sorted(tuple(r) for r in pivot.select_pairs(requests, pairs).collect()) == [
        (1, "AA", "S1", D("10")),
        (1, "BB", "S1", D("-4")),
        (2, "AA", "S2", D("1")),
    ]


def test_only_requested_facts_are_rolled_up(spark):
    facts = spark.createDataFrame([("AA", "S1"), ("AA", "S2"), ("BB", "S1"), (None, "S1")], "broker_code string, symbol string")
    requests = spark.createDataFrame(
        [(1, None, None, None, "aa", "s1"), (2, None, "7d", None, "BB", "S1")],
        "request_id long, requested_at timestamp_ntz, period string, metric string, broker_codes string, symbols string",
    )
    assert [tuple(r) for r in pivot.requested_facts(requests, facts).select("broker_code", "symbol").collect()] == [("AA", "S1")]


def test_documents_parse_and_default_missing_values(spark):
    summary = spark.createDataFrame(
        [("AA", "5d", "Alpha", None, None, None, None, None, None, None, None)],
        "broker_code string, period string, broker_name string, period_start date, period_end date, "
        "total_netval decimal(18,4), total_bval decimal(18,4), total_sval decimal(18,4), "
        "weighted_bavg decimal(15,4), weighted_savg decimal(15,4), trade_count bigint",
    )
    drill = spark.createDataFrame(
        [], "broker_code string, period string, symbol string, netval decimal(18,4), bval decimal(18,4), "
        "sval decimal(18,4), bavg decimal(15,4), savg decimal(15,4), position int, page int",
    )
    doc = json.loads(reports.result_documents(summary, drill).first().doc)
    assert doc == {
        "brokerCode": "AA",
        "brokerName": "Alpha",
        "period": "5d",
        "periodStart": None,
        "periodEnd": None,
        "totalNetval": 0.0,
        "totalBval": 0.0,
        "totalSval": 0.0,
        "weightedBavg": 0.0,
        "weightedSavg": 0.0,
        "tradeCount": 0,
        "trades": [],
    }
