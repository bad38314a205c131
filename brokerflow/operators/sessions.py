"""Exchange trading calendar as joins against a holiday table.

A trading day is a Monday to Friday that is not a listed holiday; outside
the years the holiday list covers the weekday rule applies alone.  The
holiday list is a calendar (a few dozen dates a year), so it is broadcast.
Next and previous sessions fan each distinct date out to its bounded
look-ahead (30 days) or look-back (31 days) and keep the nearest session:
an equi-join plus a grouped min or max, with no global window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.operators.runs import RUN_LOG_SQL

LOOK_AHEAD_DAYS = 30
LOOK_BACK_DAYS = 31


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct closed dates (repeated rows count once)."""
    return holidays.select(F.col("holiday_date").alias("day")).distinct()


def is_weekday(d: Column) -> Column:
    # weekday(): Monday = 0 ... Sunday = 6
    return F.weekday(d) < 5


def flag_days(days: DataFrame, holidays: DataFrame, col: str = "day") -> DataFrame:
    """Add ``is_trading_day`` to a frame with a date column ``col``."""
    closed = holiday_dates(holidays).withColumnRenamed("day", col).withColumn("_closed", F.lit(True))
    return (
        days.join(F.broadcast(closed), col, "left")
        .withColumn("is_trading_day", is_weekday(F.col(col)) & F.col("_closed").isNull())
        .drop("_closed")
    )


def data_dates(facts: DataFrame, legacy: DataFrame, runs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every distinct date the tables mention."""
    return (
        facts.select(F.col("trade_date").alias("date"))
        .unionByName(legacy.select(F.col("trade_date").alias("date")))
        .unionByName(runs.select(F.col("crawl_date").alias("date")))
        .unionByName(payloads.select(F.try_to_date(F.col("crawl_date"), "yyyy-MM-dd").alias("date")))
        .where(F.col("date").isNotNull())
        .distinct()
    )


def flag_trading_days(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """(date, is_trading_day) for a frame of distinct ``date`` values."""
    return flag_days(dates.select("date"), holidays, "date").select("date", "is_trading_day")


def _nearest(dates: DataFrame, holidays: DataFrame, lo: int, hi: int, pick, name: str) -> DataFrame:
    cand = dates.select(
        "date", F.explode(F.sequence(F.date_add("date", lo), F.date_add("date", hi))).alias("day")
    )
    flagged = flag_days(cand, holidays, "day")
    found = flagged.groupBy("date").agg(pick(F.when(F.col("is_trading_day"), F.col("day"))).alias(name))
    return found


def next_trading_day(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """First trading day on or after each date, within 30 days ahead."""
    return _nearest(dates.select("date"), holidays, 0, LOOK_AHEAD_DAYS, F.min, "next_session")


def previous_trading_day(dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Last trading day strictly before each date, within 31 days back."""
    return _nearest(dates.select("date"), holidays, -LOOK_BACK_DAYS, -1, F.max, "previous_session")


def trading_days_in_range(spark, start: str, end: str, holidays: DataFrame) -> DataFrame:
    """All trading days from start to end inclusive; none when start > end."""
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    days = spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))).alias("day")
    )
    return flag_days(days, holidays).where("is_trading_day").select(F.col("day").alias("session_date"))


def session_gap_audit(facts: DataFrame, runs: DataFrame, holidays: DataFrame) -> DataFrame:
    """Trading days without facts or a successful run, and closed-day facts.

    Dates: every trading day between the first and last fact date, plus any
    fact date that is not a trading day.
    """
    per_date = facts.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("broker_code").alias("brokers")
    )
    # each fact date also stands for the days up to the next fact date, so
    # the calendar between the first and last date comes from the same pass
    # (the window runs over one row per date: bounded by the calendar)
    with_next = per_date.withColumn("_next", F.lead("trade_date").over(Window.orderBy("trade_date")))
    spans = with_next.select(
        "trade_date",
        "fact_rows",
        "brokers",
        F.explode(F.sequence("trade_date", F.coalesce(F.date_sub("_next", 1), F.col("trade_date")))).alias("day"),
    )
    own = F.col("day") == F.col("trade_date")
    flagged = flag_days(
        spans.select("day", F.when(own, F.col("fact_rows")).alias("fact_rows"), F.when(own, F.col("brokers")).alias("brokers")),
        holidays,
    )
    days = flagged.where(F.col("is_trading_day") | F.col("fact_rows").isNotNull())
    ok = runs.where(F.col("status") == "success").select(F.col("crawl_date").alias("day")).distinct()
    return days.join(ok.withColumn("_ok", F.lit(True)), "day", "left").select(
        F.col("day").alias("date"),
        "is_trading_day",
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce("brokers", F.lit(0)).cast("bigint").alias("brokers"),
        F.coalesce("_ok", F.lit(False)).alias("has_success_run"),
    )


# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.

_DATA_DATES_SQL = """
SELECT trade_date AS date FROM trade_facts
UNION SELECT trade_date FROM legacy_trades
UNION SELECT crawl_date FROM run_events
UNION SELECT CAST(try_strptime(crawl_date, '%Y-%m-%d') AS DATE) FROM broker_payloads
  WHERE try_strptime(crawl_date, '%Y-%m-%d') IS NOT NULL
"""

_IS_SESSION_SQL = "(isodow({d}) <= 5 AND {d} NOT IN (SELECT holiday_date FROM market_holidays))"

FLAG_TRADING_DAYS_SQL = f"""
SELECT date, {_IS_SESSION_SQL.format(d="date")} AS is_trading_day FROM ({_DATA_DATES_SQL})
"""

NEXT_TRADING_DAY_SQL = f"""
SELECT d.date, min(c.day) FILTER (WHERE {_IS_SESSION_SQL.format(d="c.day")}) AS next_session
FROM ({_DATA_DATES_SQL}) d,
     LATERAL (SELECT CAST(unnest(generate_series(d.date, d.date + INTERVAL 30 DAY, INTERVAL 1 DAY)) AS DATE) AS day) c
GROUP BY d.date
"""

PREVIOUS_TRADING_DAY_SQL = f"""
SELECT d.date, max(c.day) FILTER (WHERE {_IS_SESSION_SQL.format(d="c.day")}) AS previous_session
FROM ({_DATA_DATES_SQL}) d,
     LATERAL (SELECT CAST(unnest(generate_series(d.date - INTERVAL 31 DAY, d.date - INTERVAL 1 DAY, INTERVAL 1 DAY))
                     AS DATE) AS day) c
GROUP BY d.date
"""

TRADING_DAYS_IN_RANGE_SQL = f"""
SELECT day AS session_date
FROM (SELECT CAST(unnest(generate_series(DATE '2025-11-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
WHERE {_IS_SESSION_SQL.format(d="day")}
"""

SESSION_GAP_AUDIT_SQL = f"""
WITH f AS (SELECT trade_date AS date, count(*) AS fact_rows, count(DISTINCT broker_code) AS brokers
           FROM trade_facts GROUP BY trade_date),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(date) FROM f), (SELECT max(date) FROM f), INTERVAL 1 DAY))
                   AS DATE) AS date),
days AS (SELECT date FROM cal WHERE {_IS_SESSION_SQL.format(d="date")} UNION SELECT date FROM f),
ok AS (SELECT DISTINCT crawl_date AS date FROM ({RUN_LOG_SQL}) WHERE status = 'success')
SELECT days.date, {_IS_SESSION_SQL.format(d="days.date")} AS is_trading_day,
       coalesce(f.fact_rows, 0) AS fact_rows, coalesce(f.brokers, 0) AS brokers,
       days.date IN (SELECT date FROM ok) AS has_success_run
FROM days LEFT JOIN f USING (date)
"""
