"""Broker and symbol dimensions: merges, listings and searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def broker_dimension(roster: DataFrame) -> DataFrame:
    """One row per code: the name and time of its newest roster row.

    Exact repeats collapse by themselves; equal times are broken by the
    greater name so the result never depends on row order.
    """
    newest = F.max_by(F.struct("name", "updated_at"), F.struct("updated_at", "name"))
    return roster.groupBy("code").agg(newest.alias("_n")).select("code", "_n.name", "_n.updated_at")


def merge_brokers(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Upsert a roster feed into the stored broker dimension."""
    rows = feed if stored is None else stored.unionByName(feed)
    return broker_dimension(rows)


def list_brokers(brokers: DataFrame) -> DataFrame:
    """All brokers with their 1-based position in code order.

    The window is global by design: the broker dimension is the exchange's
    member list, a few hundred rows at most.
    """
    return brokers.select(
        "code", "name", F.row_number().over(Window.orderBy("code")).alias("position")
    )


def search_brokers(brokers: DataFrame, term: str) -> DataFrame:
    """Brokers whose code or name contains ``term``, ignoring case."""
    t = F.lit(term.lower())
    hit = F.lower("code").contains(t) | F.lower("name").contains(t)
    return brokers.where(hit).select("code", "name")


def search_symbols(symbols: DataFrame, term: str) -> DataFrame:
    """Symbols containing ``term`` after upper-casing both sides."""
    return symbols.where(F.upper("symbol").contains(F.lit(term.upper()))).select("symbol", "company_name")


def list_tickers(symbols: DataFrame, active_only: bool = True, limit: int = 100) -> DataFrame:
    """Symbols in code-point order with name and last-seen date, up to limit."""
    if not 1 <= limit <= 2000:
        raise ValueError("limit must be between 1 and 2000")
    rows = symbols.where(F.col("is_active")) if active_only else symbols
    order = Window.orderBy("symbol")
    # a top-k report: the global order is limited to `limit` rows per task
    return (
        rows.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= limit)
        .select("symbol", "company_name", "last_seen", "position")
    )


def batch_symbol_dates(symbols_seen: DataFrame) -> DataFrame:
    """(symbol, lo, hi) from (crawl_date text, symbol) rows of a batch."""
    d = F.try_to_date(F.col("crawl_date"), "yyyy-MM-dd")
    return symbols_seen.groupBy("symbol").agg(F.min(d).alias("lo"), F.max(d).alias("hi"))


def merge_symbols(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Grow the symbol dimension from batch (symbol, lo, hi) rows.

    New symbols start active with seen-dates lo..hi and no name or sector;
    known ones widen their seen-dates and become active; absent ones keep
    every value.  A full outer join on the exact symbol text.
    """
    s = stored.alias("s")
    b = batch.alias("b")
    joined = s.join(b, F.col("s.symbol") == F.col("b.symbol"), "full")
    in_batch = F.col("b.symbol").isNotNull()
    return joined.select(
        F.coalesce("s.symbol", "b.symbol").alias("symbol"),
        F.col("s.company_name").alias("company_name"),
        F.col("s.sector").alias("sector"),
        F.when(in_batch, F.least("s.first_seen", "b.lo")).otherwise(F.col("s.first_seen")).alias("first_seen"),
        F.when(in_batch, F.greatest("s.last_seen", "b.hi")).otherwise(F.col("s.last_seen")).alias("last_seen"),
        F.when(in_batch, F.lit(True)).otherwise(F.col("s.is_active")).alias("is_active"),
    )


# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.

UPSERT_BROKERS_SQL = """
SELECT code, first(name ORDER BY updated_at DESC, name DESC) AS name, max(updated_at) AS updated_at
FROM broker_roster GROUP BY code
"""

LIST_BROKERS_SQL = f"""
SELECT code, name, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS position FROM ({UPSERT_BROKERS_SQL})
"""

SEARCH_BROKERS_SQL = f"""
SELECT code, name FROM ({UPSERT_BROKERS_SQL})
WHERE contains(lower(code), 'ka') OR contains(lower(name), 'ka')
"""

SEARCH_SYMBOLS_SQL = """
SELECT symbol, company_name FROM symbol_master WHERE contains(upper(symbol), 'KA')
"""

LIST_TICKERS_SQL = """
SELECT symbol, company_name, last_seen, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (ORDER BY symbol) AS position FROM symbol_master WHERE is_active)
WHERE position <= 100
"""
