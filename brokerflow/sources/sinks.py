"""Keyed writes of facts, dimensions, rollups, totals and insight history.

Parquet has no MERGE, so every upsert is a set operation: the affected
slice of the stored table is read (partition-pruned), merged with the batch
by key, staged, and written back over exactly that slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from brokerflow.operators.insights import INSIGHT_COLUMNS
from brokerflow.operators.rollups import with_share
from brokerflow.schemas import FACT_KEY, MEASURES, TRADE_FACTS
from brokerflow.sources.store import TableStore

FACTS = "trade_facts"
SYMBOLS = "symbols"
BROKERS = "brokers"
DAILY_TOTALS = "daily_totals"
INSIGHTS = "daily_insights"
ROLLUP_TABLES = {"broker": "aggregates_by_broker", "ticker": "aggregates_by_ticker", "pair": "aggregates_broker_symbol"}
ROLLUP_KEYS = {"broker": ("broker_code",), "ticker": ("symbol",), "pair": ("broker_code", "symbol")}


def fact_layout(facts: DataFrame) -> DataFrame:
    """Rows arranged for writing: ranges of (date, broker, symbol) per task.

    Range partitioning samples the keys, so a hot broker or date is split
    across tasks instead of landing in one; each task then writes few date
    folders, and sorting within the files keeps Parquet min/max statistics
    tight on broker and symbol for lookups.
    """
    keys = ("trade_date", "broker_code", "symbol")
    return facts.repartitionByRange(*keys).sortWithinPartitions(*keys)


def load_facts(store: TableStore, facts: DataFrame) -> None:
    """Bulk-load a fact table into the store, partitioned by trade date."""
    store.write(fact_layout(facts.select(*TRADE_FACTS.fieldNames())), FACTS, partition_by=["trade_date"])


def read_facts(store: TableStore) -> DataFrame:
    return store.read(FACTS, TRADE_FACTS)


def merge_facts(stored: DataFrame, batch: DataFrame, load_time: Column) -> DataFrame:
    """Batch rows replace the measures and crawl time of matching keys.

    A matching key keeps its stored ``created_at``; a new key gets
    ``load_time``; keys absent from the batch keep every value.
    """
    values = (*MEASURES, "crawl_timestamp")
    b = batch.select(*FACT_KEY, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_b"))
    s = stored.select(*FACT_KEY, *values, "created_at", F.lit(True).alias("_in_s"))
    joined = s.join(b, list(FACT_KEY), "full")
    in_b = F.coalesce("_in_b", F.lit(False))
    return joined.select(
        *FACT_KEY,
        *[F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c) for c in values],
        F.when(F.col("_in_s"), F.col("created_at")).otherwise(load_time).alias("created_at"),
    )


def upsert_facts(store: TableStore, batch: DataFrame, load_time: Column, staged: bool = False) -> int:
    """Merge a conformed batch into the stored facts; return its row count.

    Only the trade dates the batch touches are read and rewritten.  The
    batch is staged once so parsing runs a single time, and the merged
    dates are staged before they replace the stored partitions.  Replaying
    the same batch leaves the table unchanged; an empty batch rewrites
    nothing.  ``staged=True`` says the batch is already a staged copy.
    """
    mark = store.staging_mark()
    rows_in = batch.select(*FACT_KEY, *MEASURES, "crawl_timestamp")
    copy = rows_in if staged else store.stage(rows_in, "batch")
    rows = copy.count()
    if rows > 0:
        touched = copy.select("trade_date").distinct()
        stored = read_facts(store).join(F.broadcast(touched), "trade_date", "left_semi")
        merged = merge_facts(stored, copy, load_time).select(*TRADE_FACTS.fieldNames())
        store.replace_partitions(merged.sortWithinPartitions("trade_date", *FACT_KEY[:2]), FACTS, ["trade_date"])
    store.release_staged(mark)
    return rows


def overlay_facts(store: TableStore, facts: DataFrame, batch: DataFrame, load_time: Column) -> DataFrame:
    """``facts`` after merging a staged ``batch``, without copying the table.

    Only the merged trade dates are written, to ``store``. All other dates are
    read from where ``facts`` lies, which stays as it is.
    """
    touched = F.broadcast(batch.select("trade_date").distinct())
    merged = merge_facts(facts.join(touched, "trade_date", "left_semi"), batch, load_time)
    store.write(fact_layout(merged.select(*TRADE_FACTS.fieldNames())), FACTS, ["trade_date"])
    return facts.join(touched, "trade_date", "left_anti").select(*TRADE_FACTS.fieldNames()).unionByName(read_facts(store))


def replace_dimension(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Replace a small dimension table from a staged copy; return it."""
    store.replace_table(rows, name)
    return store.read(name)


def publish_rollups(
    store: TableStore, grains: dict[str, DataFrame], periods: DataFrame, keep_stale: bool = False
) -> None:
    """Store each rollup grain so every computed period is replaced whole.

    ``periods`` lists the computed period labels; files of other periods are
    not touched. A period without rows is emptied. ``grains`` must not read from
    ``store``. With ``keep_stale`` nothing is ever deleted: only keys present in
    the new result are replaced, as a store that only upserts behaves. Only the
    other rows are staged, and pairs are stored with their shares of the stored
    ticker totals. Kept pairs have kept values, so a symbol's shares may then add
    up to more than 100. A large period is written by several tasks.
    """
    for grain in sorted(grains, key="pair".__eq__):  # pairs need the stored tickers
        rows, name, keys = grains[grain], ROLLUP_TABLES[grain], ["period", *ROLLUP_KEYS[grain]]
        if not store.exists(name):
            store.write(rows.repartitionByRange(*keys), name, ["period"])
        elif keep_stale:
            mark = store.staging_mark()
            kept = read_rollup(store, grain).select(*rows.columns).join(rows.select(*keys), keys, "left_anti")
            every = rows.unionByName(store.stage(kept, "kept"))
            if grain == "pair":
                every = with_share(every.drop("pct_of_symbol_volume"), read_rollup(store, "ticker"))
            store.write(every.repartitionByRange(*keys), name, ["period"])
            store.release_staged(mark)
        else:
            stored = read_rollup(store, grain).select("period").distinct().join(periods, "period", "left_semi")
            emptied = stored.join(rows, "period", "left_anti").collect()  # a few labels at most
            store.overwrite_partitions(rows.repartitionByRange(*keys), name, ["period"])
            for (label,) in emptied:
                store.write(rows.drop("period").limit(0), f"{name}/period={label}")


def read_rollup(store: TableStore, grain: str) -> DataFrame:
    """A stored rollup; its periods are text, though labels such as ``2d`` also read as numbers."""
    fields = store.read(ROLLUP_TABLES[grain]).schema
    return store.read(ROLLUP_TABLES[grain], StructType([StructField(f.name, StringType()) if f.name == "period" else f for f in fields]))


def publish_daily_totals(store: TableStore, totals: DataFrame) -> None:
    """Store totals keyed by trade date; other dates keep their rows."""
    rows = totals
    if store.exists(DAILY_TOTALS):
        old = store.read(DAILY_TOTALS).select(*totals.columns)
        rows = totals.unionByName(old.join(totals.select("trade_date"), "trade_date", "left_anti"))
    store.replace_table(rows, DAILY_TOTALS)


def replace_insights(store: TableStore, rows: DataFrame) -> None:
    """Overwrite only the (insight_date, insight_type) slices in ``rows``.

    Insight lists are top-k by construction (k rows per date and type), so
    one task per slice writes one small file per folder.
    """
    keys = ["insight_date", "insight_type"]
    store.replace_partitions(rows.repartition(*keys), INSIGHTS, keys)


def read_insights(store: TableStore) -> DataFrame:
    return store.read(INSIGHTS).select(*INSIGHT_COLUMNS)
