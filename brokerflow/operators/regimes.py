"""When a broker's flow in a symbol changes its level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 5
CAUTION = 3.0
BLOCK = 256


def level_changes(series: np.ndarray, least_days: int = LEAST_DAYS, caution: float = CAUTION) -> list[list[int]]:
    """Per row of ``series``, the places at which a new level starts.

    Levels are the stretches of at least ``least_days`` values that together
    have the least squared distance from their means, plus a price for each
    change: ``caution`` times the variance from one day to the next, times the
    logarithm of the length. Of equal divisions, the one whose last level starts
    first is taken. All rows are solved side by side.
    """
    rows, n = series.shape
    if n < 2 * least_days:
        return [[] for _ in range(rows)]
    price = caution * np.log(n) * np.mean(np.diff(series, axis=1) ** 2, axis=1) / 2
    shifted = series - series[:, :1]
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (shifted, shifted**2))
    best, start = np.full((rows, n + 1), np.inf), np.zeros((rows, n + 1), int)
    best[:, 0] = -price
    for end in range(least_days, n + 1):
        begins = np.arange(end - least_days + 1)
        spread = squares[:, [end]] - squares[:, begins] - (sums[:, [end]] - sums[:, begins]) ** 2 / (end - begins)
        cost = best[:, begins] + np.maximum(spread, 0) + price[:, None]
        start[:, end] = cost.argmin(axis=1)
        best[:, end] = cost.min(axis=1)
    found = []
    for row in start:
        changes, at = [], int(row[n])
        while at:
            changes.append(at)
            at = int(row[at])
        found.append(changes[::-1])
    return found


def flow_regimes(history: DataFrame, least_days: int = LEAST_DAYS, caution: float = CAUTION) -> DataFrame:
    """One row per date on which a pair's daily net value changes its level.

    ``history`` has a row per pair with ``trade_dates`` and ``netval`` for the
    same dates in every row, 0 where the pair did not trade. The result gives the
    mean daily net value before and after the change, and for how many trade
    dates each level held. Pairs with a steady flow have no row. Work grows with
    the number of pairs and the square of the number of dates.
    """

    def changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                part = batch.slice(first, BLOCK)
                series = part["netval"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)
                starts = level_changes(series, least_days, caution)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(starts, pa.list_(pa.int32()))], names=[*part.schema.names, "starts"])

    pairs = history.select("broker_code", "symbol", "trade_dates", F.col("netval").cast("array<double>"))
    found = pairs.mapInArrow(changed, "broker_code string, symbol string, trade_dates array<date>, netval array<double>, starts array<int>")
    # the start of the level before, and of the one after the next
    bounds = F.concat(F.array(F.lit(0)), "starts", F.array(F.size("netval")))
    each = found.where(F.size("starts") > 0).withColumn("bounds", bounds).select("*", F.posexplode("starts").alias("i", "at"))
    since, until = F.col("bounds")[F.col("i")], F.col("bounds")[F.col("i") + 2]

    def mean(first, end):
        values = F.slice("netval", first + 1, end - first)
        return F.round(F.aggregate(values, F.lit(0.0), lambda a, b: a + b) / (end - first), 4)

    return each.select(
        "broker_code",
        "symbol",
        F.col("trade_dates")[F.col("at")].alias("change_date"),
        mean(since, F.col("at")).alias("level_before"),
        mean(F.col("at"), until).alias("level_after"),
        (F.col("at") - since).alias("days_before"),
        (until - F.col("at")).alias("days_after"),
    )
