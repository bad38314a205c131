"""Which brokers are worth following: how alike they trade, and how prices moved after they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.functions.measures import weighted_price
from brokerflow.operators.insights import backfill_insights
from brokerflow.operators.periods import fact_dates
from brokerflow.sources.store import TableStore

HORIZONS = (5, 30)


def broker_similarity(facts: DataFrame) -> DataFrame:
    """Cosine of the net values of every two brokers that share a symbol and date.

    Facts move once, by symbol and date. Such a cell holds at most one row per
    broker, and the products of its pairs are summed before they move on. Net
    values are multiplied and summed as exact decimals.
    """
    net = F.coalesce("netval", F.lit(0).cast("decimal(15,4)"))
    positions = facts.select("broker_code", "symbol", "trade_date", net.alias("net"))
    cells = positions.groupBy("symbol", "trade_date").agg(
        F.sort_array(F.collect_list(F.struct("broker_code", "net"))).alias("brokers")
    )
    first = cells.select("brokers", F.posexplode("brokers").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("brokers", F.col("at") + 2, F.size("brokers"))).alias("b"))
    common = (
        pairs.where("a.broker_code <> b.broker_code")
        .groupBy(F.col("a.broker_code").alias("broker_a"), F.col("b.broker_code").alias("broker_b"))
        .agg(F.count("*").alias("common_rows"), F.try_sum(F.col("a.net") * F.col("b.net")).alias("product"))
    )
    norms = positions.groupBy("broker_code").agg(F.sqrt(F.try_sum(F.col("net") * F.col("net")).cast("double")).alias("norm"))
    joined = common.join(norms.toDF("broker_a", "norm_a"), "broker_a").join(norms.toDF("broker_b", "norm_b"), "broker_b")
    cosine = F.try_divide(F.col("product").cast("double"), F.col("norm_a") * F.col("norm_b"))
    return joined.select("broker_a", "broker_b", "common_rows", F.round(cosine, 6).try_cast("decimal(7,6)").alias("similarity"))


def _calendar(facts: DataFrame) -> DataFrame:
    """The trade dates, numbered from the oldest to -1: one row per trade date."""
    return fact_dates(facts).select("trade_date", (-F.col("rank")).alias("at"))


def _prices(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """A symbol's price on each date: the volume-weighted buy price over all brokers."""
    priced = facts.where("bval > 0 AND bavg > 0").groupBy("symbol", "trade_date").agg(
        F.sum("bval").alias("value"), F.sum(F.col("bval") / F.col("bavg")).alias("quantity")
    )
    price = weighted_price(F.col("value"), F.col("quantity"))
    return priced.join(F.broadcast(dates), "trade_date").select("symbol", "at", price.alias("buy")).where("buy > 0")


def broker_track_record(facts: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Returns of buying what a broker bought, one trade date later, and selling after each horizon.

    A symbol's price on a date is the volume-weighted buy price over all
    brokers. Prices are one row per symbol and date, and a window over a symbol
    is bounded by the calendar.
    """
    dates = _calendar(facts)
    prices = _prices(facts, dates)
    later = Window.partitionBy("symbol").orderBy("at")
    sales = [F.struct(F.lit(h).alias("horizon"), F.max("buy").over(later.rangeBetween(h, h)).alias("sell")) for h in horizons]
    trades = (
        prices.select("symbol", (F.col("at") - 1).alias("at"), "buy", F.array(*sales).alias("sales"))
        .join(F.broadcast(dates), "at")
        .select("symbol", "trade_date", "buy", F.filter("sales", lambda s: s["sell"].isNotNull()).alias("sales"))
    )
    signals = facts.where("netval > 0").select("broker_code", "symbol", "trade_date")
    followed = signals.join(trades, ["symbol", "trade_date"]).select("broker_code", "buy", F.inline("sales"))
    return followed.groupBy("broker_code", "horizon").agg(
        F.count("*").alias("signals"),
        F.count_if(F.col("sell") > F.col("buy")).alias("hits"),
        F.avg(F.col("sell").cast("double") / F.col("buy").cast("double") - 1).alias("mean_return"),
    )


def follow_movers_backtest(facts: DataFrame, store: TableStore) -> DataFrame:
    """What buying each date's top movers one trade date later and selling them on the next would have earned.

    The symbols of the 5-date list with net value above 0 are bought for equal
    amounts; costs are ignored. Growth is the mean of sale price over purchase
    price, 1 if nothing could be bought, and is compared with that of all
    symbols. Values are the products of the growths so far. A symbol's prices
    are one row per date, and the products run over one row per date. The movers
    history is staged in ``store``; release it once the result is written.
    """
    dates = _calendar(facts)
    movers = backfill_insights(facts, store, lists=(("top_netval_5d", 5),)).where("netval > 0")
    listed = movers.select(F.col("insight_date").alias("trade_date"), "symbol", F.lit(True).alias("listed")).distinct()
    # a price serves the list of the date before it
    next_price = F.max("buy").over(Window.partitionBy("symbol").orderBy("at").rangeBetween(1, 1))
    growths = _prices(facts, dates).select("symbol", (F.col("at") - 1).alias("at"), (next_price.cast("double") / F.col("buy").cast("double")).alias("growth"))
    held = growths.where("growth IS NOT NULL").join(F.broadcast(dates), "at").join(listed, ["trade_date", "symbol"], "left")
    means = held.groupBy("trade_date").agg(
        F.count("listed").alias("symbols"), F.avg(F.when(F.col("listed"), F.col("growth"))).alias("basket"), F.avg("growth").alias("market")
    )
    days = dates.where("at <= -3").join(means, "trade_date", "left").select(
        "trade_date",
        F.coalesce("symbols", F.lit(0)).cast("bigint").alias("symbols"),
        F.coalesce("basket", F.lit(1.0)).alias("basket_growth"),
        F.coalesce("market", F.lit(1.0)).alias("market_growth"),
    )
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumns({"basket_value": F.product("basket_growth").over(so_far), "market_value": F.product("market_growth").over(so_far)})
