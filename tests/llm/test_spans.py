"""Span search and masking against plain Python, on texts with very many matches."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from brokerflow.llm import credentials, text_spans
from brokerflow.sources.store import new_store


def test_running_values(spark):
    rng = random.Random(1)
    lists = [[rng.randint(-9, 9) for _ in range(n)] for n in [*range(40), 1000]]
    rows = spark.createDataFrame([(x,) for x in lists], "x array<int>")
    sums = text_spans.running(F.col("x"), 0, lambda a, b: a + b)
    for x, before, most in rows.select("x", sums, text_spans.running(F.col("x"), 3, F.greatest)).collect():
        assert before == [sum(x[:i]) for i in range(len(x))]
        assert most == [max([3, *x[:i]]) for i in range(len(x))]


def test_parts_of_a_long_text(spark):
    rng = random.Random(2)
    text = "".join(rng.choices("aé😀\n", k=5 * text_spans.PIECE))
    places = [sorted(rng.choices([*range(len(text)), *range(0, len(text) + 1, text_spans.PIECE)], k=2)) for _ in range(300)]
    rows = spark.createDataFrame([(text, places)], "text string, places array<array<int>>")
    part = lambda pieces: F.transform("places", lambda p: text_spans.between(pieces, p[0], p[1]))
    assert rows.select(text_spans.given(text_spans.pieces(F.col("text")), part)).first()[0] == [text[a:b] for a, b in places]


def test_work_grows_with_the_matches_not_with_their_square(spark):
    """Made-up hexadecimal strings, as in a dump of keys."""
    rng = random.Random(3)
    taken = []
    for n in (4_000, 40_000):
        text = "".join(f"é{rng.getrandbits(72):018x} " for _ in range(n))
        docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
        start = time.monotonic()
        clean = credentials.redact(docs, new_store(spark, "long")).first().text
        taken.append(time.monotonic() - start)
        assert clean == re.sub("[0-9a-f]{16,}", "[SECRET]", text)
    assert taken[1] < 30 * taken[0]
