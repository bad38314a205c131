"""Profit that brokers realise when they sell what they bought earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.functions.layout import by_pair
from brokerflow.functions.measures import with_quantity
from brokerflow.schemas import FACT_KEY

SHARES = "decimal(36,20)"
"""Leaves room for one more digit, so that differences are exact."""


def fifo_profit(facts: DataFrame) -> DataFrame:
    """Per broker and symbol, what the sold shares cost and brought when the oldest ones go first.

    A day's shares are its value over its price. Shares sold beyond those held
    are passed over. With ``b`` and ``s`` shares bought and sold up to a day, the
    shares passed over are the most by which ``s`` ever exceeded ``b``; the others
    are matched. As the oldest go first, the matched shares are the first ones
    bought, so running sums give each purchase's sold part without pairing
    purchases with sales. Shares are summed in decimals, in which no order of
    adding matters.

    One shuffle by pair serves all steps; a pair has at most one row per date,
    as repeated rows are copies.
    """
    none = F.lit(0).cast(SHARES)
    shares = lambda value, quantity: F.coalesce(F.when(F.col(value) > 0, F.col(quantity)), none).cast(SHARES)
    rows = with_quantity(by_pair(facts.select(*FACT_KEY, "bval", "bavg", "sval", "savg")))
    rows = rows.dropDuplicates(list(FACT_KEY)).withColumns({"bought": shares("bval", "bq"), "sold": shares("sval", "sq")})
    pair = Window.partitionBy("broker_code", "symbol")
    up_to = pair.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({"b": F.sum("bought").over(up_to).cast(SHARES), "s": F.sum("sold").over(up_to).cast(SHARES)})
    over = F.greatest(F.max(F.col("s") - F.col("b")).over(up_to), none)
    matched = summed.withColumn("m", (F.col("s") - over).cast(SHARES))
    day = pair.orderBy("trade_date")
    parts = matched.withColumns(
        {
            "sale": F.col("m") - F.coalesce(F.lag("m").over(day), none),
            "purchase": F.greatest(F.least("b", F.max("m").over(pair)) - (F.col("b") - F.col("bought")), none),
        }
    )

    def money(part: str, whole: str, value: str, price: str):
        """A whole day's shares are worth its value, a part of them its share of that."""
        some = F.col(part).cast("double") * F.col(price).cast("double")
        return F.sum(F.when(F.col(part) <= 0, 0.0).when(F.col(part) == F.col(whole), F.col(value).cast("double")).otherwise(some))

    sums = parts.groupBy("broker_code", "symbol").agg(
        F.max("m").alias("m"),
        money("purchase", "bought", "bval", "bavg").alias("cost"),
        money("sale", "sold", "sval", "savg").alias("proceeds"),
    )
    return sums.where("m > 0").select("broker_code", "symbol", "cost", "proceeds", (F.col("proceeds") - F.col("cost")).alias("profit"))
