"""Text expressions: symbol cleanup, request lists and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A linked symbol looks like "[BBNI](/stock_detail/BBNI)"; the bracketed
# part must sit at the very start and hold upper-case letters, digits or "-".
LINKED_SYMBOL = r"^\[([A-Z0-9-]+)\]"


def clean_symbol(s: Column) -> Column:
    """The bracketed code of a linked symbol, else the text unchanged."""
    return F.when(s.rlike(LINKED_SYMBOL), F.regexp_extract(s, LINKED_SYMBOL, 1)).otherwise(s)


def request_list(s: Column) -> Column:
    """Split a typed comma list: trim, upper-case, drop later repeats.

    Empty items stay as the member "" while an empty text is an empty list.
    Returns array<struct<pos int, member string>> with 1-based positions.
    """
    items = F.transform(F.split(s, ",", -1), lambda x: F.upper(F.regexp_replace(x, r"^\s+|\s+$", "")))
    items = F.when(s == "", F.array().cast("array<string>")).otherwise(items)
    uniq = F.array_distinct(items)
    return F.transform(uniq, lambda m, i: F.struct((i + 1).alias("pos"), m.alias("member")))


def _half_away(x: Column, scale: int) -> Column:
    # decimal rounding is half away from zero; doubles are made decimal first
    return F.round(x.cast("decimal(38,6)"), scale)


def plain_number(x: Column) -> Column:
    """Magnitude rounded half away from zero to 2 places, grouped by ","."""
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), F.format_number(_half_away(F.abs(x), 2), 2))


def signed_number(x: Column) -> Column:
    """"+" for zero and above, "-" below, then the plain magnitude."""
    return F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("-")), F.format_number(_half_away(F.abs(x), 2), 2))


def percent_text(x: Column) -> Column:
    """Percent with 2 decimals and no grouping; "-" for null."""
    return F.when(x.isNull(), F.lit("-")).otherwise(
        F.concat(F.regexp_replace(F.format_number(_half_away(x, 2), 2), ",", ""), F.lit("%"))
    )


def cell_text(x: Column) -> Column:
    """Pivot cell: whole number from magnitude 1000, else 2 decimals."""
    mag = F.abs(x)
    body = F.when(mag >= 1000, F.format_number(_half_away(mag, 0), 0)).otherwise(
        F.format_number(_half_away(mag, 2), 2)
    )
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body)


def cell_class(x: Column) -> Column:
    return F.when(x > 0, "cell-positive").when(x < 0, "cell-negative").otherwise("cell-neutral")
