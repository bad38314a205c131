"""Additive flow state and the volume-weighted price.

A broker's weighted buy price over a set of rows is

    sum(bval) / sum(bval / bavg for rows with bavg > 0)

i.e. money over implied share quantity.  Rows with value but no price add to
the numerator only (this raises the price, as the dashboard has always
shown).  A zero or empty divisor gives 0.

Everything the rollups need is additive: net, buy and sell value, implied buy
and sell quantity, and a row count.  Coarser grains (broker, ticker) can
therefore be summed from finer grains (broker-symbol) without touching the
facts again, and never from rounded prices.  Quantities stay in decimal with
20 fractional digits so the sum does not depend on row order; the single
division at the end is done in double and rounded half up to 4 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerflow.schemas import MONEY, PCT, TOTAL

STATE = ("net", "b", "s", "bq", "sq", "n")


def _qty(value: str, price: str) -> Column:
    return F.when(F.col(price) > 0, F.col(value) / F.col(price))


def with_quantity(facts: DataFrame) -> DataFrame:
    """Fact rows with implied buy and sell quantity (``bq``, ``sq``).

    Computed once per fact row, before any fan-out to periods or windows,
    so the decimal division never runs more than once per row.
    """
    return facts.withColumn("bq", _qty("bval", "bavg")).withColumn("sq", _qty("sval", "savg"))


def fact_state(df: DataFrame, keys) -> DataFrame:
    """Aggregate fact rows (with quantities, see ``with_quantity``) per ``keys``."""
    if "bq" not in df.columns:
        df = with_quantity(df)
    return df.groupBy(*keys).agg(
        F.sum("netval").alias("net"),
        F.sum("bval").alias("b"),
        F.sum("sval").alias("s"),
        F.sum("bq").alias("bq"),
        F.sum("sq").alias("sq"),
        F.count(F.lit(1)).alias("n"),
    )


def merge_state(df: DataFrame, keys) -> DataFrame:
    """Sum finer-grained flow state up to ``keys``."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in STATE])


def weighted_price(value: Column, qty: Column) -> Column:
    """Money over implied quantity, 0 for a zero or missing divisor, null if it does not fit the column."""
    quotient = value.cast("double") / qty.cast("double")
    return F.when(F.coalesce(qty, F.lit(0)) == 0, F.lit(0)).otherwise(quotient).try_cast(MONEY)


def share_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to 4 places; null for a zero whole."""
    quotient = (part * 100).cast("double") / whole.cast("double")
    return F.when(whole == 0, F.lit(None)).otherwise(quotient).try_cast(PCT)


def total(c: str) -> Column:
    """A rollup sum: nulls ignored, 0 when nothing was summed."""
    return F.coalesce(F.col(c), F.lit(0)).cast(TOTAL)
