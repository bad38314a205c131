"""Broker-by-symbol pivots for logged dashboard requests.

Each request names a period, a metric and two typed comma lists.  The
matrix is produced in long form (request, broker position, symbol
position): a wide pivot needs a fixed column list and would not hold
arbitrary selections.  Cells are looked up in the pair rollup with one
equi-join on (period, broker_code, symbol).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerflow.functions.text import request_list
from brokerflow.operators.periods import STANDARD_PERIODS
from brokerflow.operators.rollups import PAIR_ROLLUP_SQL
from brokerflow.schemas import GRAND, TOTAL

METRICS = {"netval": "netval_sum", "bval": "bval_sum", "sval": "sval_sum"}
DEFAULT_PERIOD = "5d"
DEFAULT_METRIC = "netval"


def clean_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with cleaned lists and defaults applied.

    Columns: request_id, period, metric, brokers, symbols (arrays of
    struct<pos, member>).  Unknown periods or metrics and empty lists give
    no row.
    """
    cleaned = requests.select(
        "request_id",
        F.coalesce("period", F.lit(DEFAULT_PERIOD)).alias("period"),
        F.coalesce("metric", F.lit(DEFAULT_METRIC)).alias("metric"),
        request_list(F.col("broker_codes")).alias("brokers"),
        request_list(F.col("symbols")).alias("symbols"),
    )
    return cleaned.where(
        F.col("period").isin(*STANDARD_PERIODS)
        & F.col("metric").isin(*METRICS)
        & (F.size("brokers") > 0)
        & (F.size("symbols") > 0)
    )


def requested_facts(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Facts whose broker and symbol are both named by some request.

    No other rows reach a pivot, so they need no rollup.
    """
    wanted = clean_requests(requests)
    for names, column in (("brokers", "broker_code"), ("symbols", "symbol")):
        named = wanted.select(F.explode(names).alias("name")).select(F.col("name.member").alias(column)).distinct()
        facts = facts.join(named, column, "left_semi")
    return facts


def _metric(pairs: DataFrame) -> DataFrame:
    return pairs.select("period", "broker_code", "symbol", *METRICS.values())


def _pick(metric: str = "metric") -> Column:
    """The value of the requested metric column of a joined pair row."""
    out = None
    for m, c in METRICS.items():
        out = (F.when if out is None else out.when)(F.col(metric) == m, F.col(c))
    return out


def _cells(requests: DataFrame) -> DataFrame:
    """Every requested (broker, symbol) cell; the matrix is the output."""
    return (
        clean_requests(requests)
        .select("request_id", "period", "metric", F.explode("brokers").alias("b"), "symbols")
        .select("request_id", "period", "metric", "b", F.explode("symbols").alias("s"))
        .select(
            "request_id",
            "period",
            "metric",
            F.col("b.pos").alias("broker_pos"),
            F.col("s.pos").alias("symbol_pos"),
            F.col("b.member").alias("broker_code"),
            F.col("s.member").alias("symbol"),
        )
    )


def pivot_matrix(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Long-form matrix: one row per request, broker and symbol; null when absent."""
    return (
        _cells(requests)
        .join(_metric(pairs), ["period", "broker_code", "symbol"], "left")
        .select(
            "request_id",
            F.col("broker_pos").cast("int").alias("broker_pos"),
            F.col("symbol_pos").cast("int").alias("symbol_pos"),
            "broker_code",
            "symbol",
            _pick().cast(TOTAL).alias("value"),
        )
    )


def select_pairs(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pair rollup rows of a request's period with both keys requested."""
    return _cells(requests).join(_metric(pairs), ["period", "broker_code", "symbol"]).select(
        "request_id", "broker_code", "symbol", _pick().cast(TOTAL).alias("value")
    )


def pivot_totals(matrix: DataFrame) -> DataFrame:
    """Row, column and grand totals per request in one grouping-sets pass."""
    sets = [
        [F.col("request_id"), F.col("broker_pos"), F.col("broker_code")],
        [F.col("request_id"), F.col("symbol_pos"), F.col("symbol")],
        [F.col("request_id")],
    ]
    agg = matrix.groupingSets(
        sets, "request_id", "broker_pos", "broker_code", "symbol_pos", "symbol"
    ).agg(F.sum("value").alias("t"), F.grouping_id().alias("g"))
    # grouping_id bits follow (request_id, broker_pos, broker_code, symbol_pos, symbol)
    axis = F.when(F.col("g") == 3, "broker").when(F.col("g") == 12, "symbol").otherwise("all")
    return agg.select(
        "request_id",
        axis.alias("axis"),
        F.when(F.col("g") == 3, F.col("broker_pos"))
        .when(F.col("g") == 12, F.col("symbol_pos"))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("position"),
        F.when(F.col("g") == 3, F.col("broker_code"))
        .when(F.col("g") == 12, F.col("symbol"))
        .alias("member"),
        F.coalesce("t", F.lit(0)).cast(GRAND).alias("total"),
    )


# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.

_REQUEST_MEMBERS_SQL = """
WITH req AS (
  SELECT request_id, coalesce(period, '5d') AS period, coalesce(metric, 'netval') AS metric,
         CASE WHEN broker_codes = '' THEN [] ELSE string_split(broker_codes, ',') END AS bl,
         CASE WHEN symbols = '' THEN [] ELSE string_split(symbols, ',') END AS sl
  FROM pivot_requests
),
items AS (
  SELECT request_id, period, metric, 'b' AS axis, i, upper(regexp_replace(bl[i], '^\\s+|\\s+$', '', 'g')) AS member
  FROM req, (SELECT unnest(range(1, len(bl) + 1)) AS i)
  UNION ALL
  SELECT request_id, period, metric, 's', i, upper(regexp_replace(sl[i], '^\\s+|\\s+$', '', 'g'))
  FROM req, (SELECT unnest(range(1, len(sl) + 1)) AS i)
),
firsts AS (
  SELECT request_id, period, metric, axis, member, min(i) AS first_i FROM items GROUP BY ALL
),
members AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id, axis ORDER BY first_i) AS INTEGER) AS pos FROM firsts
),
valid AS (
  SELECT request_id FROM members
  WHERE period IN ('today', '2d', '3d', '5d', '10d', '20d', '60d') AND metric IN ('netval', 'bval', 'sval')
  GROUP BY request_id HAVING count(*) FILTER (WHERE axis = 'b') > 0 AND count(*) FILTER (WHERE axis = 's') > 0
)
SELECT m.* FROM members m JOIN valid USING (request_id)
"""

_CELLS_SQL = f"""
WITH m AS ({_REQUEST_MEMBERS_SQL}), p AS ({PAIR_ROLLUP_SQL})
SELECT b.request_id, b.pos AS broker_pos, s.pos AS symbol_pos, b.member AS broker_code, s.member AS symbol,
       CAST(CASE b.metric WHEN 'netval' THEN p.netval_sum WHEN 'bval' THEN p.bval_sum ELSE p.sval_sum END
            AS DECIMAL(18,4)) AS value,
       p.period IS NOT NULL AS present
FROM m b JOIN m s ON s.request_id = b.request_id AND b.axis = 'b' AND s.axis = 's'
LEFT JOIN p ON p.period = b.period AND p.broker_code = b.member AND p.symbol = s.member
"""

PIVOT_MATRIX_SQL = f"""
SELECT request_id, broker_pos, symbol_pos, broker_code, symbol, value FROM ({_CELLS_SQL})
"""

SELECT_PAIRS_SQL = f"""
SELECT request_id, broker_code, symbol, value FROM ({_CELLS_SQL}) WHERE present
"""

PIVOT_TOTALS_SQL = f"""
WITH c AS ({PIVOT_MATRIX_SQL})
SELECT request_id, 'broker' AS axis, broker_pos AS position, broker_code AS member,
       CAST(coalesce(sum(value), 0) AS DECIMAL(28,4)) AS total
FROM c GROUP BY request_id, broker_pos, broker_code
UNION ALL
SELECT request_id, 'symbol', symbol_pos, symbol, CAST(coalesce(sum(value), 0) AS DECIMAL(28,4)) FROM c
GROUP BY request_id, symbol_pos, symbol
UNION ALL
SELECT request_id, 'all', 0, NULL, CAST(coalesce(sum(value), 0) AS DECIMAL(28,4)) FROM c GROUP BY request_id
"""
