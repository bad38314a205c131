"""Where patterns match in a text, in Spark expressions only.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``value``.
Positions count code points; the end is exclusive. Sorting an array of spans
puts them in order of start, then of kind as ranked by the caller.

Reading a text from its middle costs as much as reading up to there. So texts
are cut into ``pieces`` once, and positions are looked up in these.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
PIECE = 4096


def no_spans() -> Column:
    return F.array().cast(SPANS)


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, start: int, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of whole numbers the combination of all before it, from ``start`` on.

    An array grows by being copied. Blocks of about the root of the array's size
    keep the copies short.
    """
    first = F.lit(start).cast("int")

    def grown(values: Column, begin: Column) -> Column:
        state = F.struct(begin.alias("last"), F.array().cast("array<int>").alias("all"))
        add = lambda s, x: F.struct(combine(s["last"], x).alias("last"), F.array_append(s["all"], s["last"]).alias("all"))
        return F.aggregate(values, state, add, lambda s: s["all"])

    def in_blocks(numbers: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(numbers))).cast("int"), F.lit(1))
        places = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), size)
        blocks = F.transform(places, lambda i: F.slice(numbers, i, size))
        return given(
            blocks,
            lambda blocks: F.flatten(
                F.zip_with(blocks, grown(F.transform(blocks, lambda b: F.aggregate(b, first, lambda a, x: combine(a, x))), first), grown)
            ),
        )

    return given(numbers, in_blocks)


def find(text: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column], hint: Column) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` whose value passes ``keep``.

    The text between the matches gives their positions. ``hint`` is a cheap
    test that every text with a match passes.
    """
    steps = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
    )

    def span(step: Column, before: Column) -> Column:
        start, value = before + step["gap"], step["value"]
        end = start + F.length(value)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))

    def placed(steps: Column) -> Column:
        sizes = F.transform(steps, lambda step: step["gap"] + F.coalesce(F.length(step["value"]), F.lit(0)))
        spans = F.zip_with(steps, running(sizes, 0, lambda a, b: a + b), span)
        return F.filter(spans, lambda s: s["value"].isNotNull() & keep(s["value"]))

    return F.when(hint, given(steps, placed).cast(SPANS)).otherwise(no_spans())


def pieces(text: Column) -> Column:
    """The text in pieces of ``PIECE`` code points."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), 0)


def between(pieces: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to before ``end``, which must lie within it."""
    first, last = (start / PIECE).cast("int"), (end / PIECE).cast("int")
    piece = lambda i: F.coalesce(F.get(pieces, i), F.lit(""))
    head = F.substring(piece(first), start % PIECE + 1, F.lit(PIECE))
    inner = F.array_join(F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
    tail = F.substring(piece(last), F.lit(1), end % PIECE)
    return F.when(first == last, F.substring(piece(first), start % PIECE + 1, end - start)).otherwise(F.concat(head, inner, tail))


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, in their order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def masked(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with each sorted span replaced by its mark; of overlapping spans the first gives the mark."""

    def joined(both: Column) -> Column:
        parts, spans = both["pieces"], both["spans"]
        ends = F.transform(spans, lambda s: s["end"])
        replaced = F.zip_with(
            spans,
            running(ends, 0, F.greatest),
            lambda s, at: F.when(s["start"] >= at, F.concat(between(parts, at, s["start"]), mark(s["kind"]))).otherwise(""),
        )
        rest = between(parts, F.coalesce(F.array_max(ends), F.lit(0)), both["size"])
        return F.concat(F.array_join(replaced, ""), rest)

    return given(F.struct(pieces(text).alias("pieces"), spans.alias("spans"), F.length(text).alias("size")), joined)
