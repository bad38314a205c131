"""Trade-date periods.

``today`` is the latest crawl date with a successful run.  ``Nd`` is the N
newest distinct trade dates present in the fact table: not N calendar days,
not counted per broker, and blind to the exchange calendar.  A failed day
with facts is therefore inside ``Nd`` but never ``today``.

All frames here are tiny (at most one row per label and date), so they are
broadcast into the fact scans; the only pass over the facts is the distinct
date list.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerflow.functions.measures import with_quantity
from brokerflow.operators.runs import RUN_LOG_SQL, latest_success

STANDARD_PERIODS = ("today", "2d", "3d", "5d", "10d", "20d", "60d")
"""Dashboard period labels."""

_ND = re.compile(r"^(\d+)d$")


def period_days(label: str) -> int | None:
    """Length of a label: 1 for ``today``, N for ``Nd``, else None."""
    if label == "today":
        return 1
    m = _ND.match(label or "")
    if m and int(m.group(1)) > 0:
        return int(m.group(1))
    return None


def labels_frame(spark: SparkSession, labels=STANDARD_PERIODS) -> DataFrame:
    """(period, days) for every parseable label."""
    rows = [(lab, period_days(lab)) for lab in labels if period_days(lab) is not None]
    return spark.createDataFrame(rows, "period string, days int")


def fact_dates(facts: DataFrame) -> DataFrame:
    """Distinct trade dates, rank 1 the newest.

    The window is unpartitioned on purpose: it runs over the distinct date
    list, whose size is the number of calendar days, not the data volume.
    """
    return (
        facts.select("trade_date")
        .distinct()
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("trade_date").desc())))
    )


def trade_date_count(facts: DataFrame) -> DataFrame:
    """One row: number of distinct trade dates (0 when empty)."""
    return facts.agg(F.count_distinct("trade_date").alias("date_count"))


def newest_dates(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Expand (name, days) rows to the ``days`` newest fact dates.

    Returns (name columns..., trade_date, rank).  ``windows`` is a small
    literal table; the expansion is an equi-join on rank, not a theta join.
    """
    ranks = windows.withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("days")))).drop("days")
    return F.broadcast(ranks).join(fact_dates(facts), "rank").select(
        *[c for c in ranks.columns if c != "rank"], "trade_date", "rank"
    )


def period_dates(facts: DataFrame, runs: DataFrame, labels=STANDARD_PERIODS) -> DataFrame:
    """(period, trade_date, rank) for each label."""
    spark = facts.sparkSession
    lab = labels_frame(spark, labels)
    nd = newest_dates(facts, lab.where(F.col("period") != "today"))
    today = (
        lab.where(F.col("period") == "today")
        .select("period", latest_success(runs).alias("trade_date"), F.lit(1).alias("rank"))
        .where(F.col("trade_date").isNotNull())
    )
    return nd.unionByName(today)


def eligible_periods(facts: DataFrame, runs: DataFrame, labels=STANDARD_PERIODS, force: bool = False) -> DataFrame:
    """(period, days, period_start, period_end, date_count) of computable periods.

    ``Nd`` holds min(N, distinct dates) dates, so N is within the history
    exactly when the period got all N dates; ``force`` keeps short ones.
    """
    spark = facts.sparkSession
    pd_ = period_dates(facts, runs, labels)
    bounds = pd_.groupBy("period").agg(
        F.min("trade_date").alias("period_start"),
        F.max("trade_date").alias("period_end"),
        F.count(F.lit(1)).cast("int").alias("date_count"),
    )
    out = F.broadcast(labels_frame(spark, labels)).join(bounds, "period")
    if not force:
        out = out.where((F.col("period") == "today") | (F.col("date_count") == F.col("days")))
    return out.select("period", "days", "period_start", "period_end", "date_count")


def period_windows(facts: DataFrame, runs: DataFrame, labels=STANDARD_PERIODS, force: bool = False) -> DataFrame:
    """Dates of eligible periods with their bounds: the table rollups join to.

    Columns: period, trade_date, period_start, period_end.  At most one row
    per label and date, so it is always safe to broadcast.
    """
    eligible = eligible_periods(facts, runs, labels, force)
    return period_dates(facts, runs, labels).join(F.broadcast(eligible), "period").select(
        "period", "trade_date", "period_start", "period_end"
    )


def facts_in_periods(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Fact rows (with implied quantities) tagged with each period holding their date."""
    return with_quantity(facts).join(F.broadcast(windows), "trade_date")


def scan_trades(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows of a list of dates (a one-column ``trade_date`` frame)."""
    wanted = F.broadcast(dates.select("trade_date").distinct())
    return facts.join(wanted, "trade_date", "left_semi").select(*facts.columns)


def calendar_period_filter(facts: DataFrame, as_of: Column) -> DataFrame:
    """Row count and date range per calendar window ending on ``as_of``.

    today, week (7 days back), month (30 days back), ytd, all; both ends
    inclusive, in calendar days.  One pass over the facts with conditional
    aggregates instead of five filtered scans.
    """
    d = F.col("trade_date")
    windows = {
        "today": d == as_of,
        "week": d.between(F.date_sub(as_of, 7), as_of),
        "month": d.between(F.date_sub(as_of, 30), as_of),
        "ytd": d.between(F.trunc(as_of, "year"), as_of),
        "all": F.lit(True),
    }
    aggs = []
    for name, cond in windows.items():
        aggs += [
            F.count_if(cond).alias(f"{name}__n"),
            F.min(F.when(cond, d)).alias(f"{name}__lo"),
            F.max(F.when(cond, d)).alias(f"{name}__hi"),
        ]
    wide = facts.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__n`, `{n}__lo`, `{n}__hi`" for n in windows)
    return wide.selectExpr(f"stack({len(windows)}, {stack}) as (period, row_count, first_date, last_date)")


# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.

_STANDARD_DAYS_SQL = """
SELECT * FROM (VALUES ('today', 1), ('2d', 2), ('3d', 3), ('5d', 5), ('10d', 10), ('20d', 20), ('60d', 60))
  AS t(period, days)
"""

TRADE_DATE_COUNT_SQL = """
SELECT count(DISTINCT trade_date) AS date_count FROM trade_facts
"""

PERIOD_DATES_SQL = f"""
WITH runs AS ({RUN_LOG_SQL}),
ranked AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date DESC) AS rank
  FROM (SELECT DISTINCT trade_date FROM trade_facts)
),
labels AS ({_STANDARD_DAYS_SQL})
SELECT l.period, r.trade_date, CAST(r.rank AS INTEGER) AS rank
FROM labels l, unnest(range(1, l.days + 1)) AS k(rank) JOIN ranked r ON r.rank = k.rank
WHERE l.period <> 'today'
UNION ALL
SELECT 'today', latest, 1
FROM (SELECT max(crawl_date) AS latest FROM runs WHERE status = 'success')
WHERE latest IS NOT NULL
"""

ELIGIBLE_PERIODS_SQL = f"""
WITH pd AS ({PERIOD_DATES_SQL}),
labels AS ({_STANDARD_DAYS_SQL}),
b AS (SELECT period, min(trade_date) AS period_start, max(trade_date) AS period_end, count(*) AS n
      FROM pd GROUP BY period)
SELECT b.period, CAST(l.days AS INTEGER) AS days, b.period_start, b.period_end, CAST(b.n AS INTEGER) AS date_count
FROM b JOIN labels l USING (period)
WHERE b.period = 'today' OR l.days <= (SELECT count(DISTINCT trade_date) FROM trade_facts)
"""

SCAN_TRADES_SQL = f"""
SELECT * FROM trade_facts
WHERE trade_date IN (SELECT trade_date FROM ({PERIOD_DATES_SQL}) WHERE period = '5d')
"""

CALENDAR_PERIOD_FILTER_SQL = """
WITH w AS (
  SELECT * FROM (VALUES
    ('today', DATE '2026-06-19', DATE '2026-06-19'),
    ('week', DATE '2026-06-19' - INTERVAL 7 DAY, DATE '2026-06-19'),
    ('month', DATE '2026-06-19' - INTERVAL 30 DAY, DATE '2026-06-19'),
    ('ytd', DATE '2026-01-01', DATE '2026-06-19'),
    ('all', DATE '0001-01-01', DATE '9999-12-31')) AS t(period, lo, hi)
)
SELECT w.period, count(f.trade_date) AS row_count, min(f.trade_date) AS first_date, max(f.trade_date) AS last_date
FROM w LEFT JOIN trade_facts f ON f.trade_date BETWEEN CAST(w.lo AS DATE) AND CAST(w.hi AS DATE)
GROUP BY w.period
"""
