"""Finds stretches of words that repeat with a period, and collapses them.

A run is a stretch of at least ``MIN_WORDS`` words that holds its smallest
period at least four times and that no neighbouring word extends. All runs of a
text are found, whatever their period, by internal pattern matching:

- A run with period ``p`` holds a whole aligned block of ``b`` words, ``b`` being
  the power of two with ``b/2 < p <= b`` (2 for ``p = 1``).
- The occurrences of that block in the windows of ``b`` words before and after
  it form an arithmetic progression with difference ``p``, so the nearest one
  gives the period.
- A suffix array puts all occurrences of a block side by side. A wavelet tree
  over it finds the one that follows or precedes the block in the text.

What two occurrences of a block span is then widened word by word to the whole
run. Many texts are worked on at once, where they were read; nothing is shuffled.

Null text counts as empty and, like a text without runs, has none to list. Null
ids and repeated rows stay rows of their own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = re.compile(r"[\x20\x09-\x0D]")
MIN_WORDS = 6
TIMES = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_SLICE = 1 << 20
_TOGETHER = 1 << 19


class WaveletTree:
    """A row of numbers, split by their bits from the highest down; answers many range queries at once."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            high = (values >> bit & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(high, dtype=np.int64)])
            self._levels.append((bit, ones, len(values) - ones[-1]))
            values = np.concatenate([values[~high], values[high]])

    def smaller(self, low: np.ndarray, high: np.ndarray, than: np.ndarray) -> np.ndarray:
        """How many of the numbers from place ``low`` to before ``high`` are smaller than ``than``."""
        total = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self._levels:
            a, b = ones[low], ones[high]
            up = (than >> bit & 1).astype(bool)
            total += np.where(up, high - b - low + a, 0)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return total

    def nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The ``n``-th smallest (from 0) of the numbers from place ``low`` to before ``high``."""
        value = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self._levels:
            a, b = ones[low], ones[high]
            below = high - b - low + a
            up = n >= below
            value += np.where(up, 1 << bit, 0)
            n = np.where(up, n - below, n)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return value


def repeated_blocks(words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of all places whose first two words occur again, and the aligned blocks that occur again.

    Blocks come by size as ``(size, place, low, high)``: the suffixes from ``low``
    to before ``high`` begin with the block at ``place``. The array is sorted by
    ever longer beginnings; each step only moves what the last one left tied.
    """
    size = len(words)
    key = words[:-1] * (int(words.max()) + 1) + words[1:]
    order = np.argsort(key)
    key = key[order]
    same = key[1:] == key[:-1]
    tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    suffixes, key = order[tied], key[tied]
    rank = np.arange(len(suffixes), len(suffixes) + size)
    slots, blocks, width = np.arange(len(suffixes)), [], 2
    while len(slots):
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(np.append(first, len(slots)))
        low = np.repeat(slots[first], sizes)
        places = suffixes[slots]
        rank[places] = low
        tied = np.repeat(sizes > 1, sizes)
        slots, places, low, sizes = slots[tied], places[tied], low[tied], np.repeat(sizes, sizes)[tied]
        aligned = places % width == 0
        blocks.append((width, places[aligned], low[aligned], (low + sizes)[aligned]))
        key = low * (len(suffixes) + size) + rank[np.minimum(places + width, size - 1)]
        order = np.argsort(key)
        suffixes[slots], key = places[order], key[order]
        width *= 2
    return suffixes, blocks


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches with one period that share at least that many words, put together."""
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    apart = period * (int(end.max(initial=0)) + 1)
    reach = np.maximum.accumulate(end + apart)
    first = np.flatnonzero(np.concatenate([[True], (start + period + apart)[1:] > reach[:-1]])) if len(start) else order
    last = np.append(first[1:], len(start)) - 1 if len(start) else order
    return start[first], (reach - apart)[last], period[first]


def _widened(words: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch after taking in up to ``most`` words on either side that keep its period."""
    starts, ends = [], []
    rows = max(1, _TOGETHER // most)
    steps = np.arange(most + 1)
    for at in range(0, len(start), rows):
        s, e, p = (x[at : at + rows, None] for x in (start, end, period))
        after = np.minimum(e + steps, len(words) - 1)
        before = np.maximum(s - 1 - steps, 0)
        right, left = words[after] == words[after - p], words[before] == words[before + p]
        right[:, most] = left[:, most] = False
        starts.append(s[:, 0] - left.argmin(axis=1))
        ends.append(e[:, 0] + right.argmin(axis=1))
    return np.concatenate(starts), np.concatenate(ends)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, end and period, in this order of sorting, of all runs in a row of numbered words.

    The first and last number, and any between two texts, must be found nowhere else.
    """
    suffixes, blocks = repeated_blocks(words)
    if not len(suffixes):
        return np.empty((0, 3), np.int64)
    tree = WaveletTree(suffixes)
    found = [np.empty((0, 3), np.int64)]
    for size, place, low, high in blocks:
        nth = tree.smaller(low, high, place)
        next_one, last_one = nth + 1 < high - low, nth > 0
        after = tree.nth(low[next_one], high[next_one], nth[next_one] + 1)
        before = tree.nth(low[last_one], high[last_one], nth[last_one] - 1)
        start = np.concatenate([place[next_one], before])
        other = np.concatenate([after, place[last_one]])
        period = other - start
        near = (period <= size) & ((period > size // 2) | (size == 2))
        if near.any():
            start, end, period = _merged(start[near], other[near] + size, period[near])
            # a run's outermost blocks lie less than a block from its ends
            start, end = _widened(words, start, end, period, size)
            whole = end - start >= np.maximum(MIN_WORDS, TIMES * period)
            found.append(np.stack([start, end, period], axis=1)[whole])
    return np.unique(np.concatenate(found), axis=0)


class _Texts:
    """Texts of which every distinct word has a number of its own in every text."""

    def __init__(self):
        self.parts, self.words, self.starts, self.size = [np.zeros(1, np.int64)], [], [], 1
        self._next = count(1)

    def add(self, text: str) -> None:
        known = defaultdict(self._next.__next__)
        self.starts.append(self.size)
        at = 0
        while at < len(text):
            cut = SPACE.search(text, at + _SLICE)
            end = cut.start() if cut else len(text)
            words = WORDS.findall(text, at, end)
            self.parts.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
            self.size += len(words)
            at = end
        self.words.append((next(iter(known.values()), 0), list(known)))
        self.parts.append(np.array([next(self._next)]))
        self.size += 1

    def collapsed(self) -> Iterator[tuple[int, list[dict], str]]:
        """Of each text the number of words, its runs, and the words outside repetitions, joined by blanks."""
        numbers = np.concatenate(self.parts)
        runs = find_runs(numbers)
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        kept = np.cumsum(change)[:-1] == 0
        bounds = np.searchsorted(runs[:, 0], [*self.starts, self.size])
        for i, start in enumerate(self.starts):
            end = (self.starts[i + 1] if i + 1 < len(self.starts) else self.size) - 1
            first, words = self.words[i]
            here = numbers[start:end][kept[start:end]] - first
            listed = [{"start": s - start, "length": e - s, "period": p} for s, e, p in runs[bounds[i] : bounds[i + 1]].tolist()]
            yield end - start, listed, " ".join(map(words.__getitem__, here.tolist()))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of each whole text.

    ``runs`` are in order of start, then period, and count words from 0.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by one blank.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < len(batch):
                texts, first = _Texts(), at
                while at < len(batch) and texts.size < _TOGETHER:
                    texts.add(batch["text"][at].as_py() or "")
                    at += 1
                n_words, runs, collapsed = zip(*texts.collapsed())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:at], pa.array(n_words, pa.int64()), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(collapse, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")


def report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run (nulls if none), and digests of all runs and of the collapsed text."""
    # of equally long runs the first stays, as only a longer one replaces it
    longer = lambda best, run: F.when(best.isNull() | (run["length"] > best["length"]), run).otherwise(best)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return (
        collapse_runs(docs)
        .withColumn("longest", F.aggregate("runs", none, longer))
        .select(
            "doc_id",
            F.size("runs").cast("bigint").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
