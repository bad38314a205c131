"""Groups of brokers that trade alike, and sets of symbols that brokers accumulate together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.sources.store import TableStore

LEAST_GAIN = 5e-7
LEAST_PERCENT = 3
BLOCK = 256
"""Symbols that are compared at once with as many others."""


def _changes(links: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """What raises modularity: a ``mover`` changing its group, or, without one, a group joining another.

    A null ``into`` is a new group. Only groups with links between them are
    compared, as joining any other gains less than standing alone.
    """
    sizes = members.groupBy("group").agg(F.sum("strength").alias("group_strength"))
    placed = members.join(sizes, "group")
    to_group = links.join(members.select(F.col("broker").alias("other"), F.col("group").alias("into")), "other")
    to_group = to_group.groupBy("broker", "into").agg(F.sum("weight").alias("weight"))
    into = sizes.toDF("into", "into_strength")
    linked = placed.join(to_group, "broker").join(into, "into")

    joined = linked.where("into < group").groupBy("group", "into").agg(
        (F.sum("weight") / total - F.first("group_strength") * F.first("into_strength") / (2 * total**2)).alias("gain")
    )
    inside = linked.where("into = group").select("broker", F.col("weight").alias("inside"))
    alone = placed.select("broker", "group", "strength", "group_strength", F.lit(None).cast("string").alias("into"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("into_strength"))
    moved = linked.where("into <> group").select(alone.columns).union(alone).join(inside, "broker", "left")
    gain = (F.col("weight") - F.coalesce("inside", F.lit(0.0))) / total - F.col("strength") * (
        F.col("into_strength") - F.col("group_strength") + F.col("strength")
    ) / (2 * total**2)
    return moved.select("group", "into", F.col("broker").alias("mover"), gain.alias("gain")).union(
        joined.select("group", "into", F.lit(None).cast("string").alias("mover"), "gain")
    )


def _regrouped(links: DataFrame, members: DataFrame, total: float) -> DataFrame:
    """``members`` after all changes that are the best one for every group they touch.

    Such changes share no group, so their gains add up, and the best of all is
    always among them. A group is named by its least member.
    """
    touched = F.explode(F.array_compact(F.array("group", "into"))).alias("touched")
    order = Window.partitionBy("touched").orderBy(F.desc("gain"), "group", "into", "mover")
    best = _changes(links, members, total).where(F.col("gain") > LEAST_GAIN).select("*", touched)
    best = best.withColumn("place", F.row_number().over(order)).where("place = 1")
    chosen = best.groupBy("group", "into", "mover").agg(F.count("*").alias("n")).where("n = IF(into IS NULL, 1, 2)")
    chosen = chosen.select(F.col("group").alias("left"), "into", "mover")
    changed = members.join(chosen, (F.col("group") == F.col("left")) & F.coalesce(F.col("mover") == F.col("broker"), F.lit(True)), "left")
    parts = Window.partitionBy(F.coalesce("into", "group"), F.col("left").isNotNull() & F.col("into").isNull())
    return changed.select("broker", F.min("broker").over(parts).alias("group"), "strength", F.col("left").isNotNull().alias("changed"))


def broker_groups(brokers: DataFrame, similar: DataFrame, store: TableStore) -> DataFrame:
    """Divide ``brokers`` (``broker_code``) so that links lie inside groups more than by chance.

    ``similar`` is the result of ``broker_similarity``; likeness above 0 links
    two brokers. Starting with each on its own, rounds of changes raise the
    division's modularity until no broker can move and no two groups can join
    for a gain. All tables have at most one row for each two brokers. Rounds are
    staged in ``store``; release them once the result is written.
    """
    liked = similar.where("similarity > 0").select("broker_a", "broker_b", F.col("similarity").cast("double").alias("weight"))
    links = store.stage(liked.union(liked.select("broker_b", "broker_a", "weight")).toDF("broker", "other", "weight"), "links")
    total = (links.agg(F.sum("weight")).first()[0] or 0.0) / 2
    strengths = links.groupBy("broker").agg(F.sum("weight").alias("strength"))
    members = strengths.select("broker", F.col("broker").alias("group"), "strength", F.lit(True).alias("changed"))
    members = store.stage(members, "members")
    while not members.where("changed").isEmpty():
        members = store.stage(_regrouped(links, members.drop("changed"), total), "members")

    group = members.select("broker", "group")
    within = links.join(group, "broker").join(group.toDF("other", "other_group"), "other").where("group = other_group")
    modularity = F.lit(None)
    if total:
        strength = members.groupBy("group").agg((F.sum("strength") / (2 * total)).alias("part"))
        chance = strength.agg(F.sum(F.col("part") * F.col("part"))).scalar()
        modularity = within.agg(F.coalesce(F.sum("weight"), F.lit(0.0)) / (2 * total)).scalar() - chance
    code = F.coalesce("group", "broker_code")
    return brokers.join(group.withColumnRenamed("broker", "broker_code"), "broker_code", "left").select(
        "broker_code",
        code.alias("group_code"),
        F.count("*").over(Window.partitionBy(code)).alias("group_size"),
        modularity.cast("double").alias("modularity"),
    )


def _numbered(bought: DataFrame) -> DataFrame:
    """The baskets, numbered from 0 without gaps. Only the dates, with their counts, meet in one task."""
    baskets = bought.select("broker_code", "trade_date").distinct()
    before = F.sum("count").over(Window.orderBy("trade_date")) - F.col("count")
    starts = baskets.groupBy("trade_date").count().select("trade_date", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("trade_date").orderBy("broker_code")) - 1
    return baskets.join(starts, "trade_date").select("broker_code", "trade_date", (F.col("start") + place).alias("basket"))


def _bits(column: pa.ChunkedArray) -> np.ndarray:
    """One row of 64-bit words per symbol or set, with a bit for each basket that holds it."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _shared(bits: np.ndarray, others: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``others`` share at least ``least`` baskets with ``bits``, how many, and the bits of these baskets."""
    both = others & bits
    support = np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    enough = np.flatnonzero(support >= least)
    return enough, support[enough], both[enough]


def _frequent_pairs(symbols: DataFrame, blocks: int, least: int) -> DataFrame:
    """Each two ``symbols`` (``symbol``, ``support``, ``bits``) that share enough baskets, the rarer one as ``first``.

    Symbols are dealt into blocks, and every two blocks meet in a task of their own.
    """

    def meet(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("support", "ascending"), ("symbol", "ascending")])
        names, support, bits, block = rows["symbol"].to_pylist(), rows["support"].to_numpy(), _bits(rows["bits"]), rows["block"].to_numpy()
        low, high = (np.flatnonzero(block == x.as_py()) for x in key)
        for i, name in enumerate(names):
            rest = high if block[i] == key[0].as_py() else low
            rest = rest[np.searchsorted(rest, i, "right") :]
            enough, _, both = _shared(bits[i], bits[rest], least)
            if n := len(enough):
                later = rest[enough]
                columns = [[name] * n, [support[i]] * n, [names[k] for k in later], support[later], [x.tobytes() for x in both]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["first", "first_support", "symbol", "support", "bits"])

    block = F.pmod(F.hash("symbol"), F.lit(blocks))
    dealt = symbols.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    meeting = dealt.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return meeting.applyInArrow(meet, "first string, first_support bigint, symbol string, support bigint, bits binary")


def _sets_of_pairs(pairs: DataFrame, count: int, least: int) -> DataFrame:
    """All sets of two or more symbols, found from the pairs that share their rarest symbol.

    A set grows by symbols that still share enough baskets with all of it, so
    only the baskets of one set's next symbols are held at each size.
    """

    def grow(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("support", "ascending"), ("symbol", "ascending")])
        names, shares, bits = np.array(rows["symbol"].to_pylist(), object), rows["support"].to_numpy() / count, _bits(rows["bits"])

        def larger(begun: list[str], chance: float, later: np.ndarray, support: np.ndarray, bits: np.ndarray):
            yield begun, names[later], support, support / count / (chance * shares[later])
            for i, k in enumerate(later[:-1]):
                enough, shared, both = _shared(bits[i], bits[i + 1 :], least)
                if len(enough):
                    yield from larger([*begun, names[k]], chance * shares[k], later[i + 1 :][enough], shared, both)

        first, support = (x.as_py() for x in key)
        found = larger([first], support / count, np.arange(len(names)), np.bitwise_count(bits).sum(axis=1, dtype=np.int64), bits)
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*part)], names=["begun", "symbol", "support", "lift"])

    schema = "begun array<string>, symbol array<string>, support array<bigint>, lift array<double>"
    found = pairs.groupBy("first", "first_support").applyInArrow(grow, schema)
    each = found.select("begun", F.inline(F.arrays_zip("symbol", "support", "lift")))
    return each.select(F.sort_array(F.concat("begun", F.array("symbol"))).alias("symbols"), "support", "lift")


def co_accumulated_symbols(facts: DataFrame, store: TableStore, percent: int = LEAST_PERCENT) -> DataFrame:
    """Sets of symbols that a broker bought on balance on one day, for at least ``percent`` of all such baskets.

    ``lift`` compares a set's share of the baskets with what chance would give.
    Each frequent symbol keeps one bit per basket. Sets are counted by comparing
    bits, so a basket may hold any number of symbols. Baskets and frequent
    symbols are staged in ``store``; release them once the result is written.
    """
    bought = facts.where("netval > 0").select("broker_code", "trade_date", "symbol")
    baskets = store.stage(_numbered(bought), "baskets")
    count = baskets.count()
    least, words = max(-(-count * percent // 100), 1), -(-count // 64)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for places in batch["baskets"]:
                held = np.zeros(words * 64, bool)
                held[places.values.to_numpy()] = True
                packed.append(np.packbits(held).tobytes())
            yield pa.RecordBatch.from_arrays([batch["symbol"], batch["support"], pa.array(packed, pa.binary())], names=["symbol", "support", "bits"])

    held = bought.join(baskets, ["broker_code", "trade_date"]).groupBy("symbol").agg(F.collect_set("basket").alias("baskets"))
    often = held.select("symbol", F.size("baskets").cast("bigint").alias("support"), "baskets").where(F.col("support") >= least)
    symbols = store.stage(often.mapInArrow(pack, "symbol string, support bigint, bits binary"), "symbols")
    pairs = _frequent_pairs(symbols, max(-(-symbols.count() // BLOCK), 1), least)
    return symbols.select(F.array("symbol").alias("symbols"), "support", F.lit(1.0).alias("lift")).union(_sets_of_pairs(pairs, count, least))
