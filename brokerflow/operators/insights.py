"""Leaderboards: top broker-symbol movers and top brokers.

Top-k per list uses ``row_number`` over a window partitioned by the list;
Spark plans it with a group limit on the map side, so each task forwards at
most k rows per list to the final ranking whatever the input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerflow.functions.layout import by_pair
from brokerflow.functions.measures import fact_state, weighted_price, with_quantity
from brokerflow.operators.periods import newest_dates
from brokerflow.operators.rollups import BROKER_ROLLUP_SQL
from brokerflow.operators.runs import RUN_LOG_SQL, latest_success
from brokerflow.schemas import MEASURES, MONEY
from brokerflow.sources.store import TableStore

MOVER_LISTS = (("top_netval_5d", 5), ("top_netval_month", 30))
"""Insight types and their look-back in trade dates."""

TOP_N = 20

BLOCK_CELLS = 1 << 21
"""Pairs times dates that a task sums at once."""

PERIOD_LIST = (
    ("today", "top_netval_5d"),
    ("2d", "top_netval_5d"),
    ("3d", "top_netval_5d"),
    ("5d", "top_netval_5d"),
    ("10d", "top_netval_month"),
    ("20d", "top_netval_month"),
    ("60d", "top_netval_month"),
)
"""Which insight list each dashboard period reads."""

INSIGHT_COLUMNS = ("insight_date", "insight_type", "rank", "symbol", "broker_code", *MEASURES)


def _lists(spark: SparkSession, lists) -> DataFrame:
    return spark.createDataFrame(list(lists), "insight_type string, days int")


def mover_windows(facts: DataFrame, lists=MOVER_LISTS) -> DataFrame:
    """(insight_type, trade_date): the newest ``days`` fact dates of each list."""
    return newest_dates(facts, _lists(facts.sparkSession, lists)).select("insight_type", "trade_date")


def rank_movers(state: DataFrame, group: tuple[str, ...], top_n: int = TOP_N) -> DataFrame:
    """Rank pair state by signed net value within ``group``; keep top_n."""
    rows = state.select(
        *group,
        "symbol",
        "broker_code",
        F.col("net").cast(MONEY).alias("netval"),
        F.col("b").cast(MONEY).alias("bval"),
        F.col("s").cast(MONEY).alias("sval"),
        weighted_price(F.col("b"), F.col("bq")).alias("bavg"),
        weighted_price(F.col("s"), F.col("sq")).alias("savg"),
    )
    order = Window.partitionBy(*group).orderBy(
        F.col("netval").desc_nulls_first(), F.col("symbol").asc(), F.col("broker_code").asc()
    )
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)


def top_movers(facts: DataFrame, runs: DataFrame, lists=MOVER_LISTS, top_n: int = TOP_N) -> DataFrame:
    """Top pairs by net value over the newest 5 and 30 trade dates.

    The insight date is the latest successful crawl date; there are no rows
    when no run has succeeded.  That date labels the lists but does not
    bound their windows.
    """
    tagged = with_quantity(facts).join(F.broadcast(mover_windows(facts, lists)), "trade_date")
    state = fact_state(tagged, ("insight_type", "symbol", "broker_code"))
    ranked = rank_movers(state, ("insight_type",), top_n)
    return ranked.select(latest_success(runs).alias("insight_date"), *INSIGHT_COLUMNS[1:]).where(
        F.col("insight_date").isNotNull()
    )


def _best_pairs(rows: pa.Table, dates: np.ndarray, lists, top_n: int, block_cells: int = BLOCK_CELLS) -> Iterator[pa.RecordBatch]:
    """The ``top_n`` pairs of every date and list among ``rows``, which hold whole pairs.

    Running sums over the calendar give a pair's total in every window. Pairs
    are taken in order, a block at a time, so equal totals stay in order too.
    """
    rows = rows.sort_by([("symbol", "ascending"), ("broker_code", "ascending")])
    codes = [rows[name].combine_chunks().dictionary_encode().indices.to_numpy() for name in ("symbol", "broker_code")]
    begins = np.flatnonzero(np.append(True, (np.diff(codes[0]) != 0) | (np.diff(codes[1]) != 0)))
    pair = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(rows))))
    at = np.searchsorted(dates, rows["trade_date"].to_numpy())
    known, net = rows["net"].is_valid().to_numpy(), rows["net"].fill_null(0).to_numpy()
    width = max(block_cells // len(dates), 1)
    for first in range(0, len(begins), width):
        part = slice(*np.searchsorted(pair, [first, first + width]))
        # after the sums up to each date: rows, rows with a net value, net value
        sums = np.zeros((3, len(dates) + 1, min(width, len(begins) - first)), np.int64)
        for total, value in zip(sums, (1, known[part], net[part])):
            np.add.at(total, (at[part] + 1, pair[part] - first), value)
        sums = np.cumsum(sums, axis=1, out=sums)
        for name, days in lists:
            for end in range(1, len(dates) + 1):
                start = max(end - days, 0)
                held, valued, value = sums[:, end] - sums[:, start]
                # a total without any value comes first
                value = np.where(valued > 0, value, np.iinfo(np.int64).max)
                found = np.flatnonzero(held)
                if len(found) > top_n:
                    found = found[value[found] >= np.partition(value[found], -top_n)[-top_n]]
                found = found[np.argsort(-value[found], kind="stable")[:top_n]]
                if n := len(found):
                    named = rows.select(["symbol", "broker_code"]).take(begins[first + found]).combine_chunks()
                    columns = [pa.array([name] * n), pa.array(np.repeat(dates[[start]], n)), pa.array(np.repeat(dates[[end - 1]], n))]
                    columns += [c.combine_chunks() for c in named.columns] + [pa.array(value[found], mask=valued[found] == 0)]
                    yield pa.RecordBatch.from_arrays(columns, names=["insight_type", "since", "insight_date", "symbol", "broker_code", "net"])


def backfill_insights(facts: DataFrame, store: TableStore, lists=MOVER_LISTS, top_n: int = TOP_N) -> DataFrame:
    """Top movers for every trade date D as if D were the reference date.

    Each list of D covers the ``days`` newest distinct trade dates not after D.
    Ranking needs only the net values, so these alone are shuffled, once and by
    pair; each task hands on its best pairs of every date and list. The measures
    of the pairs that rank are then summed from the facts, which stay where they
    are: the ranking has at most ``top_n`` rows per date and list and is
    broadcast.

    The ranking is staged in ``store``; release it once the result is written.
    """
    dates = np.array(sorted(row[0] for row in facts.select("trade_date").distinct().collect()), "datetime64[D]")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            yield from _best_pairs(pa.Table.from_batches(held), dates, lists, top_n)

    net = facts.select("symbol", "broker_code", "trade_date", (F.col("netval") * 10000).cast("bigint").alias("net"))
    found = by_pair(net).mapInArrow(best, "insight_type string, since date, insight_date date, symbol string, broker_code string, net bigint")
    order = Window.partitionBy("insight_date", "insight_type").orderBy(F.desc_nulls_first("net"), "symbol", "broker_code")
    ranking = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top_n).drop("net", "place")
    ranking = F.broadcast(store.stage(ranking, "ranking"))
    summed = facts.join(ranking, ["symbol", "broker_code"]).where("trade_date BETWEEN since AND insight_date")
    state = fact_state(summed, ("insight_date", "insight_type", "symbol", "broker_code"))
    return rank_movers(state, ("insight_date", "insight_type"), top_n).select(*INSIGHT_COLUMNS)


def newest_insights(history: DataFrame) -> DataFrame:
    """Rows of the newest insight date of each insight type.

    One pass: a window per insight type (its rows are top-k per date, so
    bounded by the calendar) marks the newest date.
    """
    newest = F.max("insight_date").over(Window.partitionBy("insight_type"))
    return history.withColumn("_newest", newest).where(F.col("insight_date") == F.col("_newest")).drop("_newest")


def latest_insights(history: DataFrame, brokers: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Named movers of the newest insight date per dashboard period.

    Codes missing from the broker dimension are dropped, which leaves gaps
    in rank; ``limit`` (1 to 50) then keeps the first rows by rank.
    """
    if not 1 <= limit <= 50:
        raise ValueError("limit must be between 1 and 50")
    spark = history.sparkSession
    period_list = spark.createDataFrame(list(PERIOD_LIST), "period string, insight_type string")
    named = newest_insights(history).join(
        brokers.select(F.col("code").alias("broker_code"), F.col("name").alias("broker_name")), "broker_code"
    )
    rows = named.join(F.broadcast(period_list), "insight_type")
    keep = Window.partitionBy("period").orderBy("rank")
    return (
        rows.withColumn("_n", F.row_number().over(keep))
        .where(F.col("_n") <= limit)
        .select(
            "period",
            "rank",
            "symbol",
            "broker_code",
            "broker_name",
            *[F.coalesce(m, F.lit(0)).cast(MONEY).alias(m) for m in MEASURES],
        )
    )


def top_brokers(broker_rollup: DataFrame, brokers: DataFrame, top_n: int = 50) -> DataFrame:
    """Brokers with the largest absolute net value per period, named.

    Codes outside the broker dimension are dropped before ranking.
    """
    named = broker_rollup.join(
        brokers.select(F.col("code").alias("broker_code"), F.col("name").alias("broker_name")), "broker_code"
    )
    order = Window.partitionBy("period").orderBy(F.abs("total_netval").desc(), F.col("broker_code").asc())
    return (
        named.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select("period", "rank", "broker_code", "broker_name", "total_netval", "total_bval", "total_sval")
    )


# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.

TOP_MOVERS_SQL = f"""
WITH runs AS ({RUN_LOG_SQL}),
ranked AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date DESC) AS r
           FROM (SELECT DISTINCT trade_date FROM trade_facts)),
lists AS (SELECT * FROM (VALUES ('top_netval_5d', 5), ('top_netval_month', 30)) AS t(insight_type, days)),
w AS (SELECT l.insight_type, ranked.trade_date
      FROM lists l, unnest(range(1, l.days + 1)) AS k(r) JOIN ranked ON ranked.r = k.r),
g AS (
  SELECT w.insight_type, f.symbol, f.broker_code,
         CAST(sum(f.netval) AS DECIMAL(15,4)) AS netval,
         CAST(sum(f.bval) AS DECIMAL(15,4)) AS bval,
         CAST(sum(f.sval) AS DECIMAL(15,4)) AS sval,
         CAST(CASE WHEN coalesce(sum(CASE WHEN f.bavg > 0 THEN f.bval::DOUBLE / f.bavg::DOUBLE END), 0) = 0 THEN 0
              ELSE sum(f.bval)::DOUBLE / sum(CASE WHEN f.bavg > 0 THEN f.bval::DOUBLE / f.bavg::DOUBLE END) END
              AS DECIMAL(15,4)) AS bavg,
         CAST(CASE WHEN coalesce(sum(CASE WHEN f.savg > 0 THEN f.sval::DOUBLE / f.savg::DOUBLE END), 0) = 0 THEN 0
              ELSE sum(f.sval)::DOUBLE / sum(CASE WHEN f.savg > 0 THEN f.sval::DOUBLE / f.savg::DOUBLE END) END
              AS DECIMAL(15,4)) AS savg
  FROM trade_facts f JOIN w USING (trade_date)
  GROUP BY w.insight_type, f.symbol, f.broker_code
),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY insight_type
                                    ORDER BY netval DESC NULLS FIRST, symbol, broker_code) AS INTEGER) AS rank
  FROM g
)
SELECT (SELECT max(crawl_date) FROM runs WHERE status = 'success') AS insight_date,
       insight_type, rank, symbol, broker_code, netval, bval, sval, bavg, savg
FROM k
WHERE rank <= 20 AND (SELECT max(crawl_date) FROM runs WHERE status = 'success') IS NOT NULL
"""

BROKERS_SQL = """
SELECT code, first(name ORDER BY updated_at DESC, name DESC) AS name, max(updated_at) AS updated_at
FROM broker_roster GROUP BY code
"""

LATEST_INSIGHTS_SQL = f"""
WITH m AS ({TOP_MOVERS_SQL}), b AS ({BROKERS_SQL}),
p AS (SELECT * FROM (VALUES ('today', 'top_netval_5d'), ('2d', 'top_netval_5d'), ('3d', 'top_netval_5d'),
        ('5d', 'top_netval_5d'), ('10d', 'top_netval_month'), ('20d', 'top_netval_month'),
        ('60d', 'top_netval_month')) AS t(period, insight_type)),
n AS (
  SELECT p.period, m.rank, m.symbol, m.broker_code, b.name AS broker_name,
         CAST(coalesce(m.netval, 0) AS DECIMAL(15,4)) AS netval, CAST(coalesce(m.bval, 0) AS DECIMAL(15,4)) AS bval,
         CAST(coalesce(m.sval, 0) AS DECIMAL(15,4)) AS sval, CAST(coalesce(m.bavg, 0) AS DECIMAL(15,4)) AS bavg,
         CAST(coalesce(m.savg, 0) AS DECIMAL(15,4)) AS savg,
         row_number() OVER (PARTITION BY p.period ORDER BY m.rank) AS k
  FROM m JOIN b ON b.code = m.broker_code JOIN p USING (insight_type)
)
SELECT period, rank, symbol, broker_code, broker_name, netval, bval, sval, bavg, savg FROM n WHERE k <= 20
"""

TOP_BROKERS_SQL = f"""
WITH r AS ({BROKER_ROLLUP_SQL}), b AS ({BROKERS_SQL}),
k AS (SELECT r.period, r.broker_code, b.name AS broker_name, r.total_netval, r.total_bval, r.total_sval,
             CAST(row_number() OVER (PARTITION BY r.period ORDER BY abs(r.total_netval) DESC, r.broker_code)
                  AS INTEGER) AS rank
      FROM r JOIN b ON b.code = r.broker_code)
SELECT period, rank, broker_code, broker_name, total_netval, total_bval, total_sval FROM k WHERE rank <= 50
"""
