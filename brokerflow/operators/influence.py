"""Which brokers and symbols attract flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.sources.store import TableStore

DAMPING = 0.85
DOUBLINGS = 7
"""2^7 steps there and back leave less than 1e-16 of a score out."""


def _shares(flows: DataFrame, giver: str) -> DataFrame:
    """Each flow as a share of all that its ``giver`` hands on."""
    weight = F.abs("net").cast("double")
    return flows.select("broker_code", "symbol", (weight / F.sum(weight).over(Window.partitionBy(giver))).alias("share"))


def flow_influence(facts: DataFrame, store: TableStore, damping: float = DAMPING) -> DataFrame:
    """Scores of brokers and symbols when flow runs from net sellers through symbols to net buyers.

    Every node gets an equal basic score and hands ``damping`` of its score on,
    in proportion to its net flows. A node without outgoing flow would hand it to
    all nodes alike; that raises all basic scores equally, so it is left out and
    the scores are scaled to a sum of 1 at the end.

    Flow returns to brokers after two steps, so the ways from broker to broker
    are enough. A null ``source`` stands for the basic scores. Joining the ways
    with themselves doubles their number of steps, which takes the place of a
    hundred rounds. The table has one row for each two brokers, however many
    facts there are. Steps are staged in ``store``; release them once the result
    is written.
    """
    flows = store.stage(facts.groupBy("broker_code", "symbol").agg(F.sum("netval").alias("net")), "flows")
    bought = _shares(flows.where("net > 0"), "symbol")
    sold = _shares(flows.where("net < 0"), "broker_code")
    brokers, symbols = flows.select("broker_code").distinct(), flows.select("symbol").distinct()

    basic = F.lit(None).cast("string").alias("source")
    direct = brokers.select(basic, F.col("broker_code").alias("target"), F.lit(1.0).alias("weight"))
    by_symbol = bought.select(basic, F.col("broker_code").alias("target"), (F.col("share") * damping).alias("weight"))
    returned = sold.withColumnsRenamed({"broker_code": "source", "share": "given"}).join(bought, "symbol")
    returned = returned.select("source", F.col("broker_code").alias("target"), (F.col("given") * F.col("share") * damping**2).alias("weight"))
    start = brokers.sparkSession.range(1).select(basic, basic.alias("target"), F.lit(1.0).alias("weight"))

    def summed(ways: DataFrame) -> DataFrame:
        return store.stage(ways.groupBy("source", "target").agg(F.sum("weight").alias("weight")), "ways")

    ways = summed(direct.union(by_symbol).union(returned).union(start))
    for _ in range(DOUBLINGS):
        further = ways.toDF("middle", "end", "next")
        joined = ways.join(further, F.col("target").eqNullSafe(F.col("middle")))
        ways = summed(joined.select("source", F.col("end").alias("target"), (F.col("weight") * F.col("next")).alias("weight")))

    scored = ways.where("source IS NULL AND target IS NOT NULL").select(F.col("target").alias("broker_code"), "weight")
    received = sold.join(scored, "broker_code").groupBy("symbol").agg(F.sum(F.col("share") * F.col("weight")).alias("received"))
    of_symbols = symbols.join(received, "symbol", "left").select(
        F.lit("symbol").alias("kind"), F.col("symbol").alias("code"), (1 + damping * F.coalesce("received", F.lit(0.0))).alias("score")
    )
    scores = store.stage(scored.select(F.lit("broker").alias("kind"), F.col("broker_code").alias("code"), F.col("weight").alias("score")).union(of_symbols), "scores")
    return scores.withColumn("score", F.col("score") / scores.agg(F.sum("score")).scalar())
