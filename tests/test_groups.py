"""Groups, symbol sets, influence and level changes against brute-force versions on made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal as D
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from brokerflow.operators import followers, groups, influence, regimes, trends
from brokerflow.schemas import TRADE_FACTS
from brokerflow.sources.store import new_store

DAYS = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(60)]


def facts_of(spark, rows):
    """Facts from (broker, symbol, day, net, buy, buy price); None stays null."""
    number = lambda x: None if x is None else D(str(x))
    return spark.createDataFrame([(b, s, d, number(n), number(x), D(0), number(p), D(0), None, None) for b, s, d, n, x, p in rows], TRADE_FACTS)


def modularity(weights, group):
    total = sum(weights.values())
    inside, strength = {}, {}
    for (a, b), w in weights.items():
        for x in (a, b):
            strength[group[x]] = strength.get(group[x], 0) + w
        if group[a] == group[b]:
            inside[group[a]] = inside.get(group[a], 0) + w
    return sum(inside.get(g, 0) / total - (s / (2 * total)) ** 2 for g, s in strength.items())


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_no_step_improves_the_groups(spark, seed):
    codes = [f"B{i:02}" for i in range(15)]
    rng = random.Random(seed or 0)
    like = lambda a, b: (0.8 if int(a[1:]) % 3 == int(b[1:]) % 3 else 0.05) if seed is None else rng.choice([None, -0.4, 0, rng.random()])
    pairs = [(a, b, 1, None if (v := like(a, b)) is None else D(f"{v:.6f}")) for a, b in combinations(codes, 2)]
    similar = spark.createDataFrame(pairs, "broker_a string, broker_b string, common_rows bigint, similarity decimal(7,6)")
    brokers = spark.createDataFrame([(c,) for c in codes + ["alone"]], "broker_code string")
    rows = {r.broker_code: r for r in groups.broker_groups(brokers, similar, new_store(spark, "groups")).collect()}
    assert rows.keys() == {*codes, "alone"} and rows["alone"].group_size == 1
    group = {c: rows[c].group_code for c in codes}
    for r in rows.values():
        together = [c for c, other in rows.items() if other.group_code == r.group_code]
        assert (r.group_code, r.group_size) == (min(together), len(together))
    if seed is None:
        assert {c: f"B{int(c[1:]) % 3:02}" for c in codes} == group
    weights = {(a, b): float(v) for a, b, _, v in pairs if v is not None and v > 0}
    reached = modularity(weights, group)
    assert [*{r.modularity for r in rows.values()}] == [pytest.approx(reached)]
    steps = [group | {c: g} for c in codes for g in {*group.values(), "new"}]
    steps += [{c: a if g == b else g for c, g in group.items()} for a, b in combinations(set(group.values()), 2)]
    assert max(modularity(weights, step) for step in steps) <= reached + 1e-6


def test_brokers_without_links_stand_alone(spark):
    similar = spark.createDataFrame([], "broker_a string, broker_b string, common_rows bigint, similarity decimal(7,6)")
    brokers = spark.createDataFrame([("A",), ("B",)], "broker_code string")
    rows = groups.broker_groups(brokers, similar, new_store(spark, "groups")).collect()
    assert sorted(map(tuple, rows)) == [("A", "A", 1, None), ("B", "B", 1, None)]


def test_symbol_sets_equal_full_enumeration(spark):
    rng = random.Random(5)
    rows, baskets = [], {}
    for broker in ("X", "Y"):
        for day in DAYS[:50]:
            for symbol in ("a", "B", "Ba", "c", "é"):
                net = rng.choice([None, -1, 0, 1, 2, 3] if symbol != "é" else [None] * 15 + [1])
                rows.append((broker, symbol, day, net, 0, 0))
                if net is not None and net > 0:
                    baskets.setdefault((broker, day), set()).add(symbol)
    n = len(baskets)
    support = lambda items: sum(set(items) <= b for b in baskets.values())
    expected = {}
    for size in range(1, 6):
        for items in combinations(sorted({s for b in baskets.values() for s in b}), size):
            if support(items) * 100 >= 3 * n:
                expected[items] = (support(items), support(items) / n / math.prod(support([i]) / n for i in items))
    found = groups.co_accumulated_symbols(facts_of(spark, rows), new_store(spark, "sets")).collect()
    assert len(found) == len(expected) > 15
    for row in found:
        assert (row.support, row.lift) == (expected[tuple(row.symbols)][0], pytest.approx(expected[tuple(row.symbols)][1]))
    assert groups.co_accumulated_symbols(facts_of(spark, rows[:0]), new_store(spark, "sets")).count() == 0


def test_a_set_in_exactly_the_least_share_counts(spark):
    rows = [("X", "often", d, 1, 0, 0) for d in DAYS[:50]] + [("Y", "often", d, 1, 0, 0) for d in DAYS[:50]]
    rows += [("X", "bound", d, 1, 0, 0) for d in DAYS[:3]] + [("X", "below", d, 1, 0, 0) for d in DAYS[:2]]
    found = groups.co_accumulated_symbols(facts_of(spark, rows), new_store(spark, "sets")).collect()
    assert {tuple(r.symbols): r.support for r in found} == {("often",): 100, ("bound",): 3, ("bound", "often"): 3}


def test_baskets_may_hold_thousands_of_symbols(spark):
    held = np.random.default_rng(6).random((100, 3000)) < 0.5
    baskets = spark.createDataFrame([("X", DAYS[0] + dt.timedelta(i), [*map(str, np.flatnonzero(row))]) for i, row in enumerate(held)], "broker_code string, trade_date date, symbols array<string>")
    bought = baskets.select("broker_code", "trade_date", F.explode("symbols").alias("symbol"), F.lit(1).alias("netval"))
    found = groups.co_accumulated_symbols(bought, new_store(spark, "sets"), percent=40).collect()
    together = held.T.astype(int) @ held
    expected = {frozenset(map(str, (i, j))): together[i, j] for i, j in np.argwhere(np.triu(together >= 40)).tolist()}
    assert {frozenset(r.symbols): r.support for r in found if len(r.symbols) < 3} == expected
    assert sum(len(s) == 2 for s in expected) > 100


def test_influence_equals_a_dense_solution(spark):
    rng = random.Random(3)
    brokers, symbols = ["A", "B", "C", "S1", "idle"], ["S1", "S2", "S3", "A"]
    rows = [(b, s, d, rng.choice([None, -5, -1, 1, 2, 7]), 0, 0) for b in brokers[:4] for s in symbols for d in DAYS[:3]]
    rows.append(("idle", "S2", DAYS[0], None, 0, 0))
    nodes = [("broker", b) for b in brokers] + [("symbol", s) for s in symbols]
    flow = np.zeros((len(nodes), len(nodes)))
    for b in brokers:
        for s in symbols:
            net = sum(n or 0 for x, y, _, n, *_ in rows if (x, y) == (b, s))
            i, j = nodes.index(("broker", b)), nodes.index(("symbol", s))
            flow[(j, i) if net > 0 else (i, j)] = abs(net)
    given = flow.sum(axis=1, keepdims=True)
    handed = np.where(given > 0, flow / np.where(given > 0, given, 1), 1 / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * handed.T, np.full(len(nodes), 0.15 / len(nodes)))
    found = influence.flow_influence(facts_of(spark, rows), new_store(spark, "influence")).collect()
    assert {(r.kind, r.code): r.score for r in found} == {node: pytest.approx(x, rel=1e-9) for node, x in zip(nodes, scores)}


def divisions(n, least):
    yield [0, n]
    for last in range(least, n - least + 1):
        for rest in divisions(last, least):
            yield [*rest, n]


def test_level_changes_equal_a_search_of_all_divisions():
    rng = np.random.default_rng(4)
    series = rng.normal(size=(60, 11)) + np.where(np.arange(11) >= rng.integers(0, 11, (60, 1)), 4, 0)
    series[0], series[1] = 0.1, [0] * 6 + [5] * 5
    found = regimes.level_changes(series, least_days=2, caution=0.8)
    for row, changes in zip(series, found):
        price = 0.8 * math.log(11) * np.mean(np.diff(row) ** 2) / 2
        cost = lambda bounds: sum(((row[a:b] - row[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:])) + price * (len(bounds) - 2)
        assert cost([0, *changes, 11]) == pytest.approx(min(map(cost, divisions(11, 2))), abs=1e-9)
    assert found[:2] == [[], [6]] and sum(map(len, found)) > 40


def test_regimes_give_dates_and_levels(spark):
    nets = {"S": [0] * 20 + [2] * 20 + [-1] * 20, "T": [3] * 60}
    rows = [("A", s, d, n, 0, 0) for s, values in nets.items() for d, n in zip(DAYS, values) if n]
    rows += [("B", "S", d, None, 0, 0) for d in DAYS]
    found = regimes.flow_regimes(trends.broker_symbol_history(facts_of(spark, rows), days=None)).collect()
    assert sorted(map(tuple, found)) == [("A", "S", DAYS[20], 0, 2, 20, 20), ("A", "S", DAYS[40], 2, -1, 20, 20)]


def test_backtest_of_followed_movers(spark):
    prices = {"UP": [100, 100, 200, 300, 300], "FLAT": [50, 50, 50, 50, 50], "GAP": [10, 10, 0, 10, 10]}
    rows = [("M", s, d, -1, 10, p) for s, values in prices.items() for d, p in zip(DAYS, values)]
    # on the first date UP and GAP are bought; GAP has no price to sell at
    rows += [("A", "UP", DAYS[0], 5, 0, 0), ("A", "GAP", DAYS[0], 5, 0, 0), ("B", "UP", DAYS[0], 4, 0, 0)]
    found = followers.follow_movers_backtest(facts_of(spark, rows), new_store(spark, "backtest")).orderBy("trade_date").collect()
    # growth from the second to the third date, and so on; the list keeps UP and GAP for five dates
    expected = [(1, 2.0, 1.5), (1, 1.5, 1.25), (2, 1.0, 1.0)]
    value = market = 1.0
    for row, day, (symbols, basket, every) in zip(found, DAYS[:3], expected, strict=True):
        value, market = value * basket, market * every
        assert tuple(row) == (day, symbols, *map(pytest.approx, (basket, every, value, market)))
