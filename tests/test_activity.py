"""Range counts against exact ones, and name matches against all pairs of names."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from brokerflow.operators import activity, names
from brokerflow.sources.store import new_store
from brokerflow.sources.tables import read_table


def test_range_counts_are_near_and_renewed_by_date(spark, small):
    facts = read_table(spark, small, "trade_facts")
    store = new_store(spark, "activity")
    last = facts.agg(F.max("trade_date")).first()[0]
    activity.summarise(store, facts.where(F.col("trade_date") != last))
    activity.summarise(store, facts.where(F.col("trade_date") == last))
    days = {}
    for broker, symbol, day in facts.select("broker_code", "symbol", "trade_date").collect():
        days.setdefault(day, set()).add((broker, symbol))
    found = {tuple(row[:2]): row[2:] for row in activity.range_trader_counts(store.read(activity.SUMMARIES)).collect()}
    order, expected = sorted(days), {}
    for i, start in enumerate(order):
        pairs = set()
        for end in order[i:]:
            pairs |= days[end]
            expected[start, end] = len({b for b, _ in pairs}), len({s for _, s in pairs}), len(pairs)
    assert found.keys() == expected.keys()
    for key, exact in expected.items():
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(found[key], exact)), key


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_match_is_lost(spark):
    """Made-up broker names, altered in up to four places."""
    rng = random.Random(1)
    roster = [(f"C{i}", "".join(rng.choices("abé ", k=rng.choice([1, 2, 3, 4, 6, 9, 14])))) for i in range(60)] + [("C1", "New  Name")]
    landed = [(None, "C1"), (" ", "C1"), ("NEW name\t", "C1"), ("new name", "c1")]
    for _ in range(400):
        name = list(rng.choice(roster)[1])
        for _ in range(rng.randrange(5)):
            at = rng.randint(0, len(name))
            name[at : at + rng.randint(0, 1)] = rng.choices("abé ", k=rng.randint(0, 1))
        landed.append(("".join(name), f"C{rng.randrange(60)}"))
    plain = lambda name: " ".join(re.split(r"\s+", (name or "").lower())).strip()
    codes = {name: {code for n, code in landed if n == name} for name, _ in landed}
    expected = set()
    for name in codes:
        near = {}
        for code, known in roster:
            if plain(name) and plain(known):
                near[code] = min(near.get(code, 9), distance(plain(name), plain(known)))
        least = min(near.values(), default=9)
        expected |= {(name, code, d, code in codes[name]) for code, d in near.items() if d == least <= 2}
    found = names.roster_name_matches(
        spark.createDataFrame(landed, "broker_name string, broker_code string"), spark.createDataFrame(roster, "code string, name string")
    ).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected and len(expected) > 200
