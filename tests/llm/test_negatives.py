"""Hard negatives against a search over all pairs, on small made-up vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from brokerflow.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<double>, score string, a int"


def all_pairs(rows, is_anchor, most=5):
    sound = [r for r in rows if r[1] is not None and r[2] and all(x is not None and abs(x) < float("inf") for x in r[2])]
    found = []
    for anchor, label, vector, *_ in filter(lambda r: is_anchor(r[0]), sound):
        others = [(-sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v, *_ in sound if len(v) == len(vector)]
        others.sort()
        for p, positive, _ in [o for o in others if o[2] == label and o[1] != anchor][:most]:
            hard = [(n, i) for n, i, l in others if l != label and -80 * p <= -100 * n <= -100 * p][:most]
            found += [(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread, block", [(2, 50), (40, 100_000)])
def test_equal_to_all_pairs(spark, spread, block):
    rng = random.Random(spread)
    centres = [[rng.randint(-9, 9) for _ in range(6)] for _ in range(8)]
    rows = [(i, rng.randrange(4), [float(x + rng.randint(-spread, spread)) for x in rng.choice(centres)], "s", 1) for i in range(700)]
    rows += [(700 + i, i % 3, [5.0, 5.0, 0.0, 0.0, 1.0, 0.0], "s", 1) for i in range(200)]
    odd = [None, [], [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [0.0] * 6, [1.0, 2.0], [2.0, 1.0]]
    rows += [(900 + i, i % 2, v, "s", 1) for i, v in enumerate(odd * 5)] + [(950, None, [1.0] * 6, "s", 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine(vectors.union(vectors.limit(9)), F.col("vec_id") % 7 == 0, block=block)
    expected = all_pairs(rows, lambda i: i % 7 == 0)
    assert len(expected) > 500 and sorted(map(tuple, found.collect())) == expected


def test_no_vectors(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
