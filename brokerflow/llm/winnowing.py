"""Document fingerprints by winnowing.

Every run of ``k`` characters is hashed with a rolling polynomial. From each
window of ``w`` neighbouring hashes the smallest is kept, the rightmost one on
ties, together with its position. Two texts that share a passage of at least
``k + w - 1`` characters therefore share at least one kept hash, and nothing
shorter than ``k`` characters can match.

A fingerprint is the list of kept ``position:hash`` entries (position in
characters, hash in hex). Texts shorter than ``k`` are hashed whole; the empty
text and null have an empty fingerprint. Equal texts have equal fingerprints.
Likeness of two fingerprints is twice the number of shared hashes over the
number of hashes in both (1.0 for two empty ones), so positions do not matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# a text of 30 characters or more shares a hash with any copy that keeps half of it in one piece
GRAM = 8
WINDOW = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_POSITION_BITS = np.uint64(20)
_BLOCK = 1 << 19


def gram_hashes(codes: np.ndarray, k: int) -> np.ndarray:
    """44-bit hashes of all runs of ``k`` code points, each built from hashes of shorter runs."""
    with np.errstate(over="ignore"):
        power, done, total, length = _BASE, 0, None, 1
        run = codes.astype(np.uint64) + np.uint64(1)
        while k:
            if k & 1:
                if total is None:
                    total = run
                else:
                    size = min(len(total), len(run) - done)
                    total = total[:size] * power + run[done : done + size]
                done += length
            k >>= 1
            if k:
                run = run[:-length] * power + run[length:]
                power, length = power * power, length * 2
        total = (total ^ (total >> np.uint64(29))) * _MIX
        return (total ^ (total >> np.uint64(32))) >> _POSITION_BITS


def winnow(text: str, k: int = GRAM, w: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the kept grams of a whole text, in order."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    k = min(k, len(codes))
    grams = len(codes) - k + 1
    w = min(w, grams)
    kept = []
    # blocks overlap by one window, so every window lies whole in one of them
    for start in range(0, grams - w + 1, _BLOCK):
        stop = min(start + _BLOCK + w - 1, grams)
        hashes = gram_hashes(codes[start : stop + k - 1], k)
        places = np.arange(len(hashes), dtype=np.uint64)
        # smallest hash first, then the rightmost place
        low = (hashes << _POSITION_BITS) | (np.uint64((1 << 20) - 1) - places)
        width = 1
        while width * 2 <= w:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < w:
            low = np.minimum(low[: len(low) - (w - width)], low[w - width :])
        low = low[np.flatnonzero(np.diff(low, prepend=~low[:1]))]
        kept.append((start + (1 << 20) - 1 - (low & np.uint64((1 << 20) - 1)).astype(np.int64), low >> _POSITION_BITS))
    positions = np.concatenate([p for p, _ in kept])
    hashes = np.concatenate([h for _, h in kept])
    first = np.flatnonzero(np.diff(positions, prepend=-1))
    return positions[first], hashes[first]


def fingerprint(text: str | None, k: int = GRAM, w: int = WINDOW) -> str:
    """The fingerprint of one text as ``position:hash`` entries."""
    return listed(*winnow(text or "", k, w))


def listed(positions: np.ndarray, hashes: np.ndarray) -> str:
    """Kept grams as ``position:hash`` entries."""
    entries = np.column_stack((positions, hashes.astype(np.int64))).ravel().tolist()
    return ("%d:%x " * len(positions))[:-1] % tuple(entries)


def _distinct(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))]


def shared(a: np.ndarray, b: np.ndarray) -> float:
    """What ``likeness`` gives for two fingerprints, from their hashes."""
    both = np.concatenate((_distinct(a), _distinct(b)))
    both.sort(kind="stable")
    return 2.0 * np.count_nonzero(both[1:] == both[:-1]) / len(both) if len(both) else 1.0


def with_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint", k: int = GRAM, w: int = WINDOW) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in column ``into``."""

    @F.pandas_udf("string")
    def prints(texts):
        return texts.map(lambda t: fingerprint(t, k, w))

    return docs.withColumn(into, prints(F.col(text)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes of two fingerprints, from 0 to 1."""

    def hashes(c: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(c, F.lit(":([0-9a-f]+)"), 1))

    left, right = hashes(a), hashes(b)
    both = F.size(left) + F.size(right)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / both)
