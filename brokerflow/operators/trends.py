"""How brokers' positions develop and where they concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.operators.periods import fact_dates
from brokerflow.schemas import MONEY

VALUES = ("netval", "bval", "sval")


def broker_symbol_history(facts: DataFrame, days: int | None = 60) -> DataFrame:
    """Each pair's net, buy and sell value on every one of the ``days`` newest trade dates (None: all), 0 where it has none."""
    window = fact_dates(facts)
    if days is not None:
        window = window.where(F.col("rank") <= days)
    dates = window.agg(F.sort_array(F.collect_list("trade_date")).alias("trade_dates"))
    day = F.struct("trade_date", F.struct(*VALUES).alias("values"))
    pairs = (
        facts.join(F.broadcast(window.select("trade_date")), "trade_date", "left_semi")
        .groupBy("broker_code", "symbol")
        # a set, as a repeated row is a copy
        .agg(F.map_from_entries(F.collect_set(day)).alias("by_date"))
        .withColumn("trade_dates", dates.scalar())
    )

    def series(value: str):
        on = F.transform("trade_dates", lambda d: F.coalesce(F.col("by_date")[d][value], F.lit(0).cast(MONEY)))
        return on.alias(value)

    return pairs.select("broker_code", "symbol", "trade_dates", *map(series, VALUES))


def accumulation_streaks(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Per period and pair, the longest run of the period's trade dates with net value above 0; the latest of equals."""
    place = F.row_number().over(Window.partitionBy("period").orderBy("trade_date"))
    placed = windows.select("period", "trade_date", place.alias("place"))
    pair = ("period", "broker_code", "symbol")
    bought = facts.where("netval > 0").join(F.broadcast(placed), "trade_date").select(*pair, "trade_date", "place").distinct()
    run = F.col("place") - F.row_number().over(Window.partitionBy(*pair).orderBy("place"))
    runs = bought.withColumn("run", run).groupBy(*pair, "run").agg(
        F.count("*").cast("int").alias("days"), F.max("trade_date").alias("last"), F.min("trade_date").alias("first")
    )
    best = runs.groupBy(*pair).agg(F.max(F.struct("days", "last", "first")).alias("best"))
    return best.select(
        *pair,
        F.col("best.days").alias("streak_days"),
        F.col("best.first").alias("streak_start"),
        F.col("best.last").alias("streak_end"),
    )


def broker_concentration(pairs: DataFrame, top: int = 5) -> DataFrame:
    """Per period and broker, the share of its traded value in its ``top`` symbols.

    The ranking holds one broker's symbols of a period in one task, so at most one row per symbol.
    """
    traded = pairs.select("period", "broker_code", (F.col("bval_sum") + F.col("sval_sum")).alias("traded"))
    rank = F.row_number().over(Window.partitionBy("period", "broker_code").orderBy(F.desc("traded")))
    sums = traded.withColumn("rank", rank).groupBy("period", "broker_code").agg(
        F.sum("traded").cast("decimal(18,4)").alias("traded_value"),
        F.sum(F.when(F.col("rank") <= top, F.col("traded"))).cast("decimal(18,4)").alias("top5_value"),
    )
    share = F.round(F.try_divide(F.col("top5_value") * 100, F.col("traded_value")), 4)
    return sums.withColumn("top5_share", share.try_cast("decimal(8,4)"))
