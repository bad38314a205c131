"""Trading calendar cases."""

from __future__ import annotations

import datetime as dt

import pytest

from brokerflow.operators import sessions


@pytest.fixture(scope="module")
def holidays(spark):
    # every 1 January, 25 and 26 December from 2020 to 2030
    days = []
    for y in range(2020, 2031):
        days += [(dt.date(y, 1, 1), "New Year"), (dt.date(y, 12, 25), "Christmas"), (dt.date(y, 12, 26), "Boxing")]
    days.append((dt.date(2025, 12, 25), "Christmas again"))
    return spark.createDataFrame(days, "holiday_date date, name string")


def _dates(spark, *days):
    return spark.createDataFrame([(d,) for d in days], "date date")


def test_flags(spark, holidays):
    closed = [dt.date(2025, 12, 27), dt.date(2025, 12, 28), dt.date(2025, 12, 25), dt.date(2025, 1, 1)]
    open_ = [dt.date(2025, 12, 24), dt.date(2024, 1, 2), dt.date(2035, 3, 5)]
    got = dict(sessions.flag_trading_days(_dates(spark, *closed, *open_), holidays).collect())
    assert all(not got[d] for d in closed)
    assert all(got[d] for d in open_)


def test_next_session_on_or_after(spark, holidays):
    got = dict(sessions.next_trading_day(_dates(spark, dt.date(2025, 12, 20), dt.date(2025, 12, 22), dt.date(2025, 12, 25)), holidays).collect())
    assert got[dt.date(2025, 12, 20)] == dt.date(2025, 12, 22)
    assert got[dt.date(2025, 12, 22)] == dt.date(2025, 12, 22)
    assert got[dt.date(2025, 12, 25)] == dt.date(2025, 12, 29)


def test_previous_session_strictly_before(spark, holidays):
    got = dict(sessions.previous_trading_day(_dates(spark, dt.date(2025, 12, 21), dt.date(2025, 12, 22)), holidays).collect())
    assert got[dt.date(2025, 12, 21)] == dt.date(2025, 12, 19)
    assert got[dt.date(2025, 12, 22)] == dt.date(2025, 12, 19)


def test_no_session_within_reach_gives_null(spark):
    # made-up closure of a whole quarter: nothing opens within 30 days ahead
    closed = [(dt.date(2027, 1, 1) + dt.timedelta(days=i), "closed") for i in range(90)]
    hol = spark.createDataFrame(closed, "holiday_date date, name string")
    got = dict(sessions.next_trading_day(_dates(spark, dt.date(2027, 1, 10)), hol).collect())
    assert got[dt.date(2027, 1, 10)] is None


def test_sessions_in_range(spark, holidays):
    week = sessions.trading_days_in_range(spark, "2025-12-15", "2025-12-19", holidays).collect()
    assert len(week) == 5
    assert [r.session_date for r in sessions.trading_days_in_range(spark, "2025-12-19", "2025-12-22", holidays).collect()] == [
        dt.date(2025, 12, 19),
        dt.date(2025, 12, 22),
    ]
    assert sessions.trading_days_in_range(spark, "2025-12-22", "2025-12-19", holidays).count() == 0
