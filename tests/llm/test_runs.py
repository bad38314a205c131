"""Runs of repeated words against a search over all periods and places."""

from __future__ import annotations

import random

from brokerflow.llm import repeated_runs


def all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            size = end + period - start
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + size - p)) for p in range(1, period))
            if end > start and size >= max(6, 4 * period) and not shorter:
                found.append((start, size, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def drawn_text(rng):
    """Made-up words, often with a repeated part and one odd word in it."""
    words = rng.choices("abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 5, 26])], k=rng.choice([0, 1, 5, 6, 7, 30, 90, 200]))
    if len(words) > 6 and rng.random() < 0.6:
        a = rng.randrange(len(words))
        p = rng.randint(1, max(1, (len(words) - a) // 3))
        words = [words[i if i < a else a + (i - a) % p] for i in range(len(words))]
        words[rng.randrange(len(words))] = rng.choice("abz")
    return words


def test_all_runs_are_found_and_collapsed(spark):
    rng = random.Random(11)
    texts = [drawn_text(rng) for _ in range(1500)]
    rows = [(i, rng.choice([" ", "\n", "\t  "]).join(words), "r") for i, words in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None, "r"), (7, rows[7][1], "r")], "doc_id bigint, text string, runs string")
    results = repeated_runs.collapse_runs(docs).collect()
    assert len(results) == len(texts) + 2
    some = 0
    for doc_id, n_words, runs, collapsed in results:
        words = [] if doc_id is None else texts[doc_id]
        expected = all_runs(words)
        repeated = {i for start, size, period in expected for i in range(start + period, start + size)}
        assert n_words == len(words) and [tuple(run) for run in runs] == expected
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
        some += len(expected)
    assert some > 300


def test_report_names_the_first_of_the_longest_runs(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "y " + "c " * 8), (2, "no run here"), (3, None)], "doc_id bigint, text string")
    one, two, three = repeated_runs.report(docs).orderBy("doc_id").collect()
    assert one[1:6] == (2, 1, 8, 2, 4000)
    assert two[1:6] == three[1:6] == (0, None, None, None, None) and two.runs_sha256 == three.runs_sha256 == three.collapsed_sha256


def test_no_documents(spark):
    assert repeated_runs.report(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_a_very_long_run():
    texts = repeated_runs._Texts()
    texts.add("ab c " * 300_000)
    assert list(texts.collapsed()) == [(600_000, [{"start": 0, "length": 600_000, "period": 2}], "ab c")]
