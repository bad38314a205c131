"""Dashboard reads over the rollups: summaries, drill-downs and paging.

Every view is a function of the stored rollups, never of the facts, so its
cost is bounded by brokers x symbols x periods.  Ranking windows partition
by (entity, period); a partition holds one entity's rows of one period,
i.e. at most the number of symbols (or brokers), whatever the fact volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.operators.insights import BROKERS_SQL
from brokerflow.operators.periods import ELIGIBLE_PERIODS_SQL
from brokerflow.operators.rollups import BROKER_ROLLUP_SQL, PAIR_ROLLUP_SQL, PAIR_SHARE_SQL, TICKER_ROLLUP_SQL
from brokerflow.schemas import MONEY, PCT

SORT_FIELDS = ("netval", "bval", "sval", "bavg", "savg", "pct_volume")
PAGE_SIZE = 20


def _periods_array(eligible: DataFrame) -> Column:
    """Eligible period labels as one array value (a scalar subquery)."""
    return eligible.agg(F.sort_array(F.collect_list("period")).alias("p")).scalar()


def broker_summary(brokers: DataFrame, broker_rollup: DataFrame, eligible: DataFrame) -> DataFrame:
    """Every roster broker's rollup for every eligible period (nulls where idle)."""
    grid = brokers.select(
        F.col("code").alias("broker_code"),
        F.col("name").alias("broker_name"),
        F.explode(_periods_array(eligible)).alias("period"),
    )
    return grid.join(broker_rollup, ["broker_code", "period"], "left").select(
        "broker_code",
        "period",
        "broker_name",
        "period_start",
        "period_end",
        "total_netval",
        "total_bval",
        "total_sval",
        "weighted_bavg",
        "weighted_savg",
        "trade_count",
    )


def lookup_broker(summary: DataFrame, code: str) -> DataFrame:
    """One broker's summary rows; the requested code is upper-cased."""
    return summary.where(F.col("broker_code") == code.upper())


def ticker_summary(symbols: DataFrame, ticker_rollup: DataFrame, eligible: DataFrame) -> DataFrame:
    """Every listed symbol's rollup for every eligible period."""
    grid = symbols.select("symbol", "company_name", F.explode(_periods_array(eligible)).alias("period"))
    return grid.join(ticker_rollup, ["symbol", "period"], "left").select(
        "symbol",
        "period",
        "company_name",
        "period_start",
        "period_end",
        "total_netval",
        "total_bval",
        "total_sval",
        "weighted_bavg",
        "weighted_savg",
        "trade_count",
    )


def _reweighted(price: str, value: str) -> Column:
    # sum(price * value) / sum(value) over one row: the price, null at 0
    return F.when(F.col(value) != 0, F.col(price)).cast(MONEY)


def drill_rows(pairs: DataFrame) -> DataFrame:
    """Pair rollup rows as drill-down rows, prices not yet filled."""
    return pairs.select(
        "period",
        "broker_code",
        "symbol",
        F.col("netval_sum").alias("netval"),
        F.col("bval_sum").alias("bval"),
        F.col("sval_sum").alias("sval"),
        _reweighted("weighted_bavg", "bval_sum").alias("bavg"),
        _reweighted("weighted_savg", "sval_sum").alias("savg"),
        *([F.col("pct_of_symbol_volume")] if "pct_of_symbol_volume" in pairs.columns else []),
    )


def _fill(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c)


def _page(position: Column, size: int = PAGE_SIZE) -> Column:
    return F.ceil(position / F.lit(size)).cast("int")


def broker_drilldown(pairs: DataFrame) -> DataFrame:
    """Each broker's symbols per period, ranked by net value and paged."""
    w = Window.partitionBy("broker_code", "period").orderBy(F.col("netval").desc(), F.col("symbol").asc())
    ranked = drill_rows(pairs).withColumn("position", F.row_number().over(w))
    return ranked.select(
        "broker_code",
        "period",
        "symbol",
        "netval",
        "bval",
        "sval",
        _fill("bavg"),
        _fill("savg"),
        "position",
        _page(F.col("position")).alias("page"),
    )


def ticker_drilldown(pairs_with_share: DataFrame, brokers: DataFrame) -> DataFrame:
    """Each symbol's named brokers per period with share of volume, paged."""
    names = brokers.select(F.col("code").alias("broker_code"), F.col("name").alias("broker_name"))
    rows = drill_rows(pairs_with_share).join(names, "broker_code")
    w = Window.partitionBy("symbol", "period").orderBy(F.col("netval").desc(), F.col("broker_code").asc())
    ranked = rows.withColumn("position", F.row_number().over(w))
    return ranked.select(
        "symbol",
        "period",
        "broker_code",
        "broker_name",
        "netval",
        "bval",
        "sval",
        _fill("bavg"),
        _fill("savg"),
        F.coalesce("pct_of_symbol_volume", F.lit(0)).cast(PCT).alias("pct_volume"),
        "position",
        _page(F.col("position")).alias("page"),
    )


def sorted_page(
    pairs: DataFrame, sort: str = "netval", order: str = "desc", page: int = 1, limit: int = PAGE_SIZE
) -> DataFrame:
    """One page of every broker's drill-down under a chosen sort.

    Null sorts as the greatest value; ties go by symbol.  ``pct_volume``
    sorts by net value here, as the broker list has no share column.
    """
    if sort not in SORT_FIELDS:
        raise ValueError(f"sort must be one of {SORT_FIELDS}")
    if order not in ("asc", "desc") or page < 1 or not 1 <= limit <= 100:
        raise ValueError("order must be asc or desc, page >= 1 and limit 1..100")
    field = "netval" if sort == "pct_volume" else sort
    key = F.col(field).desc_nulls_first() if order == "desc" else F.col(field).asc_nulls_last()
    w = Window.partitionBy("broker_code", "period").orderBy(key, F.col("symbol").asc())
    first = (page - 1) * limit + 1
    ranked = drill_rows(pairs).withColumn("position", F.row_number().over(w))
    return ranked.where(F.col("position").between(first, first + limit - 1)).select(
        "broker_code", "period", "position", "symbol", "netval", "bval", "sval", _fill("bavg"), _fill("savg")
    )


def page_counts(pairs: DataFrame, page: int = 1, limit: int = PAGE_SIZE) -> DataFrame:
    """Totals, page counts and the shown row range of both drill-downs.

    Pair rollup rows are unique per (period, broker, symbol), so a broker's
    distinct symbols are its row count, and likewise for a symbol's
    brokers.  Both counts come from one grouping-sets pass.
    """
    counted = pairs.groupingSets(
        [[F.col("broker_code"), F.col("period")], [F.col("symbol"), F.col("period")]], "broker_code", "symbol", "period"
    ).agg(F.count(F.lit(1)).alias("total"), F.grouping_id().alias("_g"))
    # grouping_id bits follow (broker_code, symbol, period); the broker set
    # leaves only symbol ungrouped, which is bit value 2
    by_broker = F.col("_g") == 2
    rows = counted.select(
        F.when(by_broker, "broker").otherwise("symbol").alias("kind"),
        F.when(by_broker, F.col("broker_code")).otherwise(F.col("symbol")).alias("key_value"),
        "period",
        "total",
    )
    total = F.col("total")
    return rows.select(
        "kind",
        "key_value",
        "period",
        total.cast("bigint").alias("total"),
        F.greatest(F.ceil(total / F.lit(limit)), F.lit(1)).cast("bigint").alias("pages"),
        F.lit((page - 1) * limit + 1).cast("bigint").alias("first_shown"),
        F.least(F.lit(page * limit), total).cast("bigint").alias("last_shown"),
    )


# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.

_DRILL_ROWS_SQL = f"""
SELECT period, broker_code, symbol, netval_sum AS netval, bval_sum AS bval, sval_sum AS sval,
       CASE WHEN bval_sum <> 0 THEN weighted_bavg END AS bavg,
       CASE WHEN sval_sum <> 0 THEN weighted_savg END AS savg,
       pct_of_symbol_volume
FROM ({PAIR_SHARE_SQL})
"""

BROKER_DRILLDOWN_SQL = f"""
WITH d AS ({_DRILL_ROWS_SQL}),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY broker_code, period ORDER BY netval DESC, symbol) AS INTEGER)
               AS position FROM d)
SELECT broker_code, period, symbol, netval, bval, sval,
       CAST(coalesce(bavg, 0) AS DECIMAL(15,4)) AS bavg, CAST(coalesce(savg, 0) AS DECIMAL(15,4)) AS savg,
       position, CAST(ceil(position / 20) AS INTEGER) AS page
FROM k
"""

TICKER_DRILLDOWN_SQL = f"""
WITH d AS ({_DRILL_ROWS_SQL}), b AS ({BROKERS_SQL}),
k AS (SELECT d.*, b.name AS broker_name,
             CAST(row_number() OVER (PARTITION BY d.symbol, d.period ORDER BY d.netval DESC, d.broker_code)
                  AS INTEGER) AS position
      FROM d JOIN b ON b.code = d.broker_code)
SELECT symbol, period, broker_code, broker_name, netval, bval, sval,
       CAST(coalesce(bavg, 0) AS DECIMAL(15,4)) AS bavg, CAST(coalesce(savg, 0) AS DECIMAL(15,4)) AS savg,
       CAST(coalesce(pct_of_symbol_volume, 0) AS DECIMAL(8,4)) AS pct_volume,
       position, CAST(ceil(position / 20) AS INTEGER) AS page
FROM k
"""

SORTED_PAGE_SQL = f"""
WITH d AS ({_DRILL_ROWS_SQL}),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY broker_code, period ORDER BY bavg DESC NULLS FIRST, symbol)
                     AS INTEGER) AS position FROM d)
SELECT broker_code, period, position, symbol, netval, bval, sval,
       CAST(coalesce(bavg, 0) AS DECIMAL(15,4)) AS bavg, CAST(coalesce(savg, 0) AS DECIMAL(15,4)) AS savg
FROM k WHERE position BETWEEN 26 AND 50
"""

PAGE_COUNTS_SQL = f"""
WITH p AS ({PAIR_ROLLUP_SQL}),
c AS (
  SELECT 'broker' AS kind, broker_code AS key_value, period, count(DISTINCT symbol) AS total FROM p GROUP BY ALL
  UNION ALL
  SELECT 'symbol', symbol, period, count(DISTINCT broker_code) FROM p GROUP BY ALL
)
SELECT kind, key_value, period, CAST(total AS BIGINT) AS total,
       CAST(greatest(ceil(total / 20), 1) AS BIGINT) AS pages,
       CAST(1 AS BIGINT) AS first_shown, CAST(least(20, total) AS BIGINT) AS last_shown
FROM c
"""

BROKER_SUMMARY_SQL = f"""
WITH b AS ({BROKERS_SQL}), ep AS ({ELIGIBLE_PERIODS_SQL}), r AS ({BROKER_ROLLUP_SQL})
SELECT b.code AS broker_code, ep.period, b.name AS broker_name, r.period_start, r.period_end,
       r.total_netval, r.total_bval, r.total_sval, r.weighted_bavg, r.weighted_savg, r.trade_count
FROM b, unnest((SELECT list(period) FROM ep)) AS ep(period)
LEFT JOIN r ON r.broker_code = b.code AND r.period = ep.period
"""

TICKER_SUMMARY_SQL = f"""
WITH ep AS ({ELIGIBLE_PERIODS_SQL}), r AS ({TICKER_ROLLUP_SQL})
SELECT s.symbol, ep.period, s.company_name, r.period_start, r.period_end,
       r.total_netval, r.total_bval, r.total_sval, r.weighted_bavg, r.weighted_savg, r.trade_count
FROM symbol_master s, unnest((SELECT list(period) FROM ep)) AS ep(period)
LEFT JOIN r ON r.symbol = s.symbol AND r.period = ep.period
"""
