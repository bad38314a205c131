"""How many brokers, symbols and pairs were active in any range of trade dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.sources.store import TableStore

SUMMARIES = "trader_summaries"
PRECISION = 14
"""Sketches of 2^14 registers err by 0.8% (one standard deviation)."""
COUNTED = ("brokers", "symbols", "pairs")


def daily_summaries(facts: DataFrame) -> DataFrame:
    """One distinct-count sketch per trade date for brokers, symbols and pairs."""
    values = {"brokers": F.col("broker_code"), "symbols": F.col("symbol"), "pairs": F.to_json(F.array("broker_code", "symbol"))}
    return facts.groupBy("trade_date").agg(*(F.hll_sketch_agg(value, PRECISION).alias(name) for name, value in values.items()))


def summarise(store: TableStore, facts: DataFrame) -> None:
    """Store the summaries of all dates in ``facts``; those of other dates stay.

    After a load, pass the facts of new and corrected dates only.
    """
    store.replace_partitions(daily_summaries(facts), SUMMARIES, ["trade_date"])


def range_trader_counts(summaries: DataFrame) -> DataFrame:
    """Estimated distinct counts for every two trade dates, from the summaries alone.

    For each first date the sketches of the following dates are merged one after
    the other. Their number depends on the calendar, not on the facts.
    """
    dates = summaries.agg(F.sort_array(F.collect_set("trade_date")).alias("dates")).scalar()
    starts = F.explode(F.filter(F.col("dates"), lambda day: day <= F.col("trade_date"))).alias("range_start")
    ranges = summaries.withColumn("dates", dates).select("*", starts)
    so_far = Window.partitionBy("range_start").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = [F.hll_sketch_estimate(F.hll_union_agg(name).over(so_far)).alias(name) for name in COUNTED]
    return ranges.select("range_start", F.col("trade_date").alias("range_end"), *merged)
