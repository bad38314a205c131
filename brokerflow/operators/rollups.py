"""Period rollups at three grains, share of volume, daily and market totals.

Plan shape: the fact scan is joined to the broadcast period-date table (at
most one row per label and date), then aggregated with map-side partial
aggregation and one shuffle on the group key.  ``pair_state`` is the
finest grain; ``rollups_from_pairs`` derives the broker and ticker grains
from it, so a full refresh scans the facts once for all periods and grains.
A hot broker or symbol costs nothing special: partial aggregation collapses
its rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.functions.measures import fact_state, merge_state, share_pct, total, weighted_price
from brokerflow.operators.periods import ELIGIBLE_PERIODS_SQL, PERIOD_DATES_SQL, facts_in_periods, period_windows
from brokerflow.operators.runs import RUN_LOG_SQL, latest_success
from brokerflow.schemas import GRAND

GRAIN_KEYS = {
    "broker": ("broker_code",),
    "ticker": ("symbol",),
    "pair": ("broker_code", "symbol"),
}

BOUNDS = ("period_start", "period_end")


def period_state(facts: DataFrame, windows: DataFrame, keys) -> DataFrame:
    """Flow state per (period, keys, bounds) over each period's dates."""
    return fact_state(facts_in_periods(facts, windows), ("period", *keys, *BOUNDS))


def _grain_columns(grain: str) -> list[Column]:
    if grain == "pair":
        return [
            total("net").alias("netval_sum"),
            total("b").alias("bval_sum"),
            total("s").alias("sval_sum"),
            weighted_price(F.col("b"), F.col("bq")).alias("weighted_bavg"),
            weighted_price(F.col("s"), F.col("sq")).alias("weighted_savg"),
        ]
    return [
        total("net").alias("total_netval"),
        total("b").alias("total_bval"),
        total("s").alias("total_sval"),
        weighted_price(F.col("b"), F.col("bq")).alias("weighted_bavg"),
        weighted_price(F.col("s"), F.col("sq")).alias("weighted_savg"),
        F.col("n").alias("trade_count"),
    ]


def finish(state: DataFrame, grain: str) -> DataFrame:
    """Rollup rows of one grain from its flow state."""
    keys = GRAIN_KEYS[grain]
    return state.select("period", *keys, *BOUNDS, *_grain_columns(grain))


def rollup(facts: DataFrame, runs: DataFrame, grain: str, windows: DataFrame | None = None) -> DataFrame:
    """broker_rollup / ticker_rollup / pair_rollup over all eligible periods."""
    windows = period_windows(facts, runs) if windows is None else windows
    return finish(period_state(facts, windows, GRAIN_KEYS[grain]), grain)


def rollups_from_pairs(pair_state: DataFrame) -> dict[str, DataFrame]:
    """All three grains from pair-level state (one fact scan for all)."""
    out = {"pair": finish(pair_state, "pair")}
    for grain in ("broker", "ticker"):
        keys = ("period", *GRAIN_KEYS[grain], *BOUNDS)
        out[grain] = finish(merge_state(pair_state, keys), grain)
    return out


def with_share(pairs: DataFrame, tickers: DataFrame) -> DataFrame:
    """Pair rollup rows plus pct_of_symbol_volume against the ticker rollup.

    An equi-join on (period, symbol); both sides are rollups, whose size is
    bounded by brokers x symbols x periods, not by the fact volume.
    """
    whole = tickers.select(
        "period", "symbol", (F.col("total_bval") + F.col("total_sval")).alias("_whole")
    )
    return (
        pairs.join(whole, ["period", "symbol"], "left")
        .withColumn("pct_of_symbol_volume", share_pct(F.col("bval_sum") + F.col("sval_sum"), F.col("_whole")))
        .drop("_whole")
    )


def pair_share(pairs: DataFrame) -> DataFrame:
    """Pair rollup rows plus pct_of_symbol_volume from the pair rows alone.

    A symbol's traded value in a period is the sum of its pairs' buy and
    sell sums, so a window over (period, symbol) replaces the join to the
    ticker rollup and the facts are scanned once.  A window partition holds
    one symbol's brokers in one period: bounded by the broker roster.
    """
    gross = F.col("bval_sum") + F.col("sval_sum")
    whole = F.sum(gross).over(Window.partitionBy("period", "symbol"))
    return pairs.withColumn("pct_of_symbol_volume", share_pct(gross, whole))


def share_of_volume(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Each pair's percent of its symbol's traded value per period."""
    return pair_share(rollup(facts, runs, "pair")).select("period", "broker_code", "symbol", "pct_of_symbol_volume")


def daily_totals(facts: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """Market-wide totals per trade date.

    ``dates`` (one ``trade_date`` column) adds dates that must appear even
    without facts; they get zeros.
    """
    per_date = facts.groupBy("trade_date").agg(
        F.sum("bval").alias("b"),
        F.sum("sval").alias("s"),
        F.sum(F.col("bval") + F.col("sval")).alias("v"),
        F.count_distinct("symbol").alias("active_symbols"),
        F.count_distinct("broker_code").alias("active_brokers"),
    )
    if dates is not None:
        per_date = per_date.join(dates.select("trade_date").distinct(), "trade_date", "full")
    return per_date.select(
        "trade_date",
        total("b").alias("total_market_bval"),
        total("s").alias("total_market_sval"),
        total("v").alias("total_market_volume"),
        F.coalesce("active_symbols", F.lit(0)).cast("bigint").alias("active_symbols"),
        F.coalesce("active_brokers", F.lit(0)).cast("bigint").alias("active_brokers"),
    )


def daily_totals_with_latest(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Totals of every fact date plus the latest successful date."""
    spark = facts.sparkSession
    latest = spark.range(1).select(latest_success(runs).alias("trade_date")).where(F.col("trade_date").isNotNull())
    return daily_totals(facts, latest)


def market_stats(brokers: DataFrame, eligible: DataFrame) -> DataFrame:
    """Market totals and a date label per eligible period (broker rollup)."""
    start = F.date_format("period_start", "yyyy-MM-dd")
    end = F.date_format("period_end", "yyyy-MM-dd")
    sums = brokers.groupBy("period").agg(
        F.sum("total_bval").cast(GRAND).alias("total_bval"),
        F.sum("total_sval").cast(GRAND).alias("total_sval"),
    )
    return eligible.join(sums, "period", "left").select(
        "period",
        F.when(start == end, start).otherwise(F.concat_ws(" to ", start, end)).alias("date_label"),
        "total_bval",
        "total_sval",
    )


def rollup_counts(grains: dict[str, DataFrame], eligible: DataFrame) -> DataFrame:
    """One row per eligible period with the row count of each grain."""
    counts = None
    for grain, df in grains.items():
        c = df.groupBy("period").agg(F.count(F.lit(1)).alias(f"{grain}_rows"))
        counts = c if counts is None else counts.join(c, "period", "full")
    out = eligible.join(counts, "period", "left")
    return out.select(
        "period",
        "period_start",
        "period_end",
        "date_count",
        *[F.coalesce(f"{g}_rows", F.lit(0)).cast("bigint").alias(f"{g}_rows") for g in ("broker", "ticker", "pair")],
    )



# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.


def _rollup_sql(keys: str, sums: tuple[str, str, str], count: bool) -> str:
    net, buy, sell = sums
    price = (
        "CAST(CASE WHEN coalesce(sum(CASE WHEN f.{p} > 0 THEN f.{v}::DOUBLE / f.{p}::DOUBLE END), 0) = 0 THEN 0 "
        "ELSE sum(f.{v})::DOUBLE / sum(CASE WHEN f.{p} > 0 THEN f.{v}::DOUBLE / f.{p}::DOUBLE END) END "
        "AS DECIMAL(15,4))"
    )
    return f"""
WITH ep AS ({ELIGIBLE_PERIODS_SQL}),
pd AS ({PERIOD_DATES_SQL}),
w AS (SELECT pd.period, pd.trade_date, ep.period_start, ep.period_end FROM pd JOIN ep USING (period))
SELECT w.period, {keys}, w.period_start, w.period_end,
       CAST(coalesce(sum(f.netval), 0) AS DECIMAL(18,4)) AS {net},
       CAST(coalesce(sum(f.bval), 0) AS DECIMAL(18,4)) AS {buy},
       CAST(coalesce(sum(f.sval), 0) AS DECIMAL(18,4)) AS {sell},
       {price.format(v="bval", p="bavg")} AS weighted_bavg,
       {price.format(v="sval", p="savg")} AS weighted_savg
       {", count(*) AS trade_count" if count else ""}
FROM trade_facts f JOIN w USING (trade_date)
GROUP BY w.period, {keys}, w.period_start, w.period_end
"""


BROKER_ROLLUP_SQL = _rollup_sql("f.broker_code", ("total_netval", "total_bval", "total_sval"), True)
TICKER_ROLLUP_SQL = _rollup_sql("f.symbol", ("total_netval", "total_bval", "total_sval"), True)
PAIR_ROLLUP_SQL = _rollup_sql("f.broker_code, f.symbol", ("netval_sum", "bval_sum", "sval_sum"), False)

PAIR_SHARE_SQL = f"""
WITH p AS ({PAIR_ROLLUP_SQL}), t AS ({TICKER_ROLLUP_SQL})
SELECT p.*,
       CAST(CASE WHEN t.total_bval + t.total_sval = 0 THEN NULL
            ELSE ((p.bval_sum + p.sval_sum) * 100)::DOUBLE / (t.total_bval + t.total_sval)::DOUBLE END
            AS DECIMAL(8,4)) AS pct_of_symbol_volume
FROM p LEFT JOIN t USING (period, symbol)
"""

SHARE_OF_VOLUME_SQL = f"""
SELECT period, broker_code, symbol, pct_of_symbol_volume FROM ({PAIR_SHARE_SQL})
"""

DAILY_TOTALS_SQL = f"""
WITH d AS (
  SELECT trade_date FROM trade_facts
  UNION
  SELECT max(crawl_date) FROM ({RUN_LOG_SQL}) WHERE status = 'success' HAVING max(crawl_date) IS NOT NULL
)
SELECT d.trade_date,
       CAST(coalesce(sum(f.bval), 0) AS DECIMAL(18,4)) AS total_market_bval,
       CAST(coalesce(sum(f.sval), 0) AS DECIMAL(18,4)) AS total_market_sval,
       CAST(coalesce(sum(f.bval + f.sval), 0) AS DECIMAL(18,4)) AS total_market_volume,
       count(DISTINCT f.symbol) AS active_symbols,
       count(DISTINCT f.broker_code) AS active_brokers
FROM d LEFT JOIN trade_facts f USING (trade_date)
GROUP BY d.trade_date
"""

MARKET_STATS_SQL = f"""
WITH ep AS ({ELIGIBLE_PERIODS_SQL}), b AS ({BROKER_ROLLUP_SQL})
SELECT ep.period,
       CASE WHEN ep.period_start = ep.period_end THEN strftime(ep.period_start, '%Y-%m-%d')
            ELSE strftime(ep.period_start, '%Y-%m-%d') || ' to ' || strftime(ep.period_end, '%Y-%m-%d') END AS date_label,
       CAST(sum(b.total_bval) AS DECIMAL(28,4)) AS total_bval,
       CAST(sum(b.total_sval) AS DECIMAL(28,4)) AS total_sval
FROM ep LEFT JOIN b USING (period)
GROUP BY ep.period, ep.period_start, ep.period_end
"""
