"""Payload parsing, validation and conform checked against plain Python."""

from __future__ import annotations

import os

import pytest

from brokerflow.operators import payloads
from brokerflow.sources.tables import read_table
from plain_ingest import body_status, conform, parse_rows, reject_reason
from support import bag, diff

SCALES = ["sf0.01", "odd"]


def _payload_dicts(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "broker_payloads").collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_body_status_matches_python(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = payloads.body_status(read_table(spark, folder, "broker_payloads")).collect()
    want = [(p["payload_id"], p["broker_code"], p["crawl_date"], *body_status(p["body"])) for p in _payload_dicts(spark, folder)]
    assert bag(got) == bag(want), diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_validate_conform_match_python(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    parsed = payloads.parse_trade_rows(read_table(spark, folder, "broker_payloads"))
    want_rows = [r for p in _payload_dicts(spark, folder) for r in parse_rows(p)]
    got_rows = parsed.collect()
    assert bag(got_rows) == bag(want_rows), diff(got_rows, want_rows)

    validated = payloads.validate_trades(parsed)
    got_reasons = validated.select("payload_id", "position", "reject_reason").collect()
    want_reasons = [(r[0], r[1], reject_reason(r)) for r in want_rows]
    assert bag(got_reasons) == bag(want_reasons), diff(got_reasons, want_reasons)

    got_facts = payloads.conform_trades(validated).collect()
    want_facts = conform(want_rows)
    assert bag(got_facts) == bag(want_facts), diff(got_facts, want_facts)


@pytest.mark.parametrize("scale", SCALES)
def test_reports_and_batch_summary_match_python(spark, scale):
    import datetime as dt
    from collections import defaultdict

    from brokerflow.operators import quality
    from brokerflow.operators.dimensions import broker_dimension

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = read_table(spark, folder, "broker_payloads")
    plist = _payload_dicts(spark, folder)
    rows = [r for p in plist for r in parse_rows(p)]

    # rejected rows per date and reason
    rejected = defaultdict(lambda: [0, set()])
    for r in rows:
        reason = reject_reason(r)
        if reason:
            rejected[(r[4], reason)][0] += 1
            rejected[(r[4], reason)][1].add(r[0])
    parsed = payloads.parse_trade_rows(raw)
    got = payloads.rejected_rows_report(payloads.validate_trades(parsed)).collect()
    want = [(d, reason, n, len(ids)) for (d, reason), (n, ids) in rejected.items()]
    assert bag(got) == bag(want), diff(got, want)

    # symbols seen per date, before validation
    got = payloads.distinct_symbols(parsed).collect()
    want = {(r[4], r[6]) for r in rows if r[6] is not None and 1 <= len(r[6]) <= 10}
    assert bag(got) == bag(want), diff(got, want)

    # batch summary and coverage gate
    roster = sorted(r.code for r in broker_dimension(read_table(spark, folder, "broker_roster")).collect())
    upper = {c.upper(): c for c in roster}
    delivered, total = defaultdict(set), defaultdict(int)
    for r in rows:
        total[r[4]] += 1
        if r[2].upper() in upper:
            delivered[r[4]].add(upper[r[2].upper()])
    times = defaultdict(list)
    for p in plist:
        times[p["crawl_date"]].append(dt.datetime.fromisoformat(p["crawl_timestamp"]))
    want = []
    for d, ts in times.items():
        got_codes = sorted(delivered[d])
        failed = [c for c in roster if c not in delivered[d]]
        want.append((d, len(roster), len(got_codes), len(failed), got_codes, failed, total[d], min(ts), max(ts),
                     (max(ts) - min(ts)).total_seconds()))
    summary = quality.batch_summary(raw, parsed, broker_dimension(read_table(spark, folder, "broker_roster")))
    got = summary.collect()
    assert bag(got) == bag(want), diff(got, want)
    gate = {r.crawl_date: (r.passed, r.log_status, r.result_status) for r in quality.coverage_gate(summary).collect()}
    for d, n_roster, n_ok, *_ in want:
        ok = n_ok / n_roster >= 0.8
        assert gate[d] == (ok, "success" if ok else "failed", "success" if ok else "partial_failure")


def test_text_behind_a_body_makes_it_malformed(spark):
    from brokerflow.operators.payloads import parsed_bodies
    from brokerflow.schemas import BROKER_PAYLOADS

    # made-up bodies
    bodies = ['{"a": 1}', '{"a": 1} junk', '{"a": 1}, null', "", "[1, 2]", '{"a": 1, "a": 2}']
    at = BROKER_PAYLOADS.fieldNames().index("body")
    rows = [tuple(body if i == at else None for i in range(len(BROKER_PAYLOADS))) for body in bodies]
    parsed = parsed_bodies(spark.createDataFrame(rows, BROKER_PAYLOADS))
    assert [r[0] for r in parsed.selectExpr("v IS NOT NULL").collect()] == [True, False, False, False, True, True]


def test_a_repeated_key_keeps_the_rows_of_its_last_value(spark):
    from brokerflow.schemas import BROKER_PAYLOADS

    # a made-up body that lists two tables under one key
    table = '[{"type": "DataTable", "props": {"data": [{"symbol": "%s", "netval": 5}]}}]'
    side = payloads.SIDES[0]
    body = f'{{"response": {{"{side}": {{"children": {table % "OLD"}}}, "{side}": {{"children": {table % "NEW"}}}}}}}'
    at = BROKER_PAYLOADS.fieldNames().index("body")
    rows = spark.createDataFrame([tuple(body if i == at else None for i in range(len(BROKER_PAYLOADS)))], BROKER_PAYLOADS)
    assert [(r.symbol, r.netval) for r in payloads.parse_trade_rows(rows).collect()] == [("NEW", 5.0)]
    assert [(r.body_status, r.buy_items) for r in payloads.body_status(rows).collect()] == [("ok", 1)]


def test_a_second_value_or_bracket_makes_a_body_malformed(spark):
    """Made-up bodies; the last one is a single value and stays usable."""
    from brokerflow.schemas import BROKER_PAYLOADS

    bodies = ['{"response":{}}]', '{"response":{}}] junk', "1],[2", '{"response":{}},{"response":{}}', "", "[", '{"response":{}}']
    rows = [(i, "AA", "n", "2026-06-17", "2026-06-17T10:00:00", None, body) for i, body in enumerate(bodies)]
    found = payloads.body_status(spark.createDataFrame(rows, BROKER_PAYLOADS)).orderBy("payload_id").collect()
    assert [row.body_status for row in found] == ["malformed"] * 6 + ["no_table"]
