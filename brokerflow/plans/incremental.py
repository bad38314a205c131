"""Keeps stored rollups up to date by what each load changes.

Every stored sum is additive: money, implied quantities and the number of rows,
in exact decimals. So a load only needs the facts of dates that it changes, that
enter a period, or that leave one. Their old rows are subtracted and their new
ones added, and the result equals a full recomputation to the last digit. A
broker-symbol pair without rows left in a period disappears from it.

Rollups are stored in parts: a load writes, for each grain, the sums by which it
changes them, and reading adds up the parts. So a load costs what it changes and
not what is stored. Once the changes outgrow the rollups that they were added to,
the next load stores these whole again.

Each load is entered in the list of loads last. One that was cut off leaves the
parts before it in force and can be repeated. So can one that was completed: its
rows are then equal to the stored ones and cancel out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerflow.functions.measures import STATE, with_quantity
from brokerflow.operators.periods import STANDARD_PERIODS, period_days
from brokerflow.operators.rollups import GRAIN_KEYS, finish
from brokerflow.operators.runs import latest_success_date
from brokerflow.schemas import TRADE_FACTS
from brokerflow.sources.sinks import merge_facts
from brokerflow.sources.store import TableStore

LOADS = "loads"


class IncrementalRollups:
    """Rollups of ``facts`` in a store, and of what was loaded over them since.

    ``facts`` stay as they are; the store holds the dates that loads have merged.
    """

    def __init__(self, store: TableStore, facts: DataFrame, runs: DataFrame):
        self.store, self.given = store, facts.select(*TRADE_FACTS.fieldNames())
        self._latest = latest_success_date(runs).first()["latest_date"]
        if store.exists(LOADS):
            loads = sorted(store.read(LOADS).collect())
            self._enter(loads[-1]["number"], loads[-1]["whole"], loads[-1]["dates"])
            self._merged = {day: load["number"] for load in loads for day in load["changed"]}
        else:
            dates = [row[0] for row in facts.select("trade_date").distinct().collect()]
            self._merged: dict[dt.date, int] = {}
            windows = self._windows_of(dates)
            self._finish(0, 0, dates, windows, self._added_up(self._signed(self.given, self._steps([], windows)), "pair"), [])

    @staticmethod
    def _generation(name: str, number: int) -> str:
        return f"{name}/load={number}"

    def _windows_of(self, dates: list[dt.date]) -> list[tuple]:
        """``(period, date, first date, last date)`` of all periods: at most one row per label and date."""
        newest = sorted(dates, reverse=True)
        held = {label: newest[: period_days(label)] for label in STANDARD_PERIODS if period_days(label) <= len(dates)}
        held["today"] = [self._latest] if self._latest else []
        return [(label, day, days[-1], days[0]) for label, days in held.items() for day in days]

    def _enter(self, number: int, whole: int, dates: list[dt.date], windows: list[tuple] | None = None) -> None:
        """Take a complete load, and all fact dates after it, as the state to read and build on.

        ``whole`` is the last load that stored the rollups whole.
        """
        self._number, self._whole, self._dates = number, whole, dates
        self._windows = self._windows_of(dates) if windows is None else windows

    @staticmethod
    def _steps(old: list[tuple], new: list[tuple], changed: frozenset[dt.date] = frozenset()) -> list[tuple]:
        """``(period, date, sign)``: the dates whose old rows a load takes from a period (-1) or whose new ones it adds (1)."""
        held, holds = {row[:2] for row in old}, {row[:2] for row in new}
        gone = [(*key, -1) for key in held if key not in holds or key[1] in changed]
        return gone + [(*key, 1) for key in holds if key not in held or key[1] in changed]

    def _signed(self, facts: DataFrame, steps: list[tuple]) -> DataFrame:
        """What the facts on the dates that ``steps`` name, and no others, add to the sums of their pairs."""
        table = self.store.spark.createDataFrame(steps, "period string, trade_date date, sign int")
        near = with_quantity(facts.where(F.col("trade_date").isin(sorted({step[1] for step in steps}))))
        # not a product, which would cost decimal places
        signed = lambda c: F.when(F.col("sign") < 0, -F.col(c)).otherwise(F.col(c))
        values = zip(("netval", "bval", "sval", "bq", "sq"), STATE)
        return near.join(F.broadcast(table), "trade_date").select(
            "period", *GRAIN_KEYS["pair"], *(signed(value).alias(c) for value, c in values), F.col("sign").alias("n")
        )

    def _added_up(self, parts: DataFrame, grain: str) -> DataFrame:
        return parts.groupBy("period", *GRAIN_KEYS[grain]).agg(*(self._exact(F.sum(c), c).alias(c) for c in STATE))

    @staticmethod
    def _exact(value: Column, name: str) -> Column:
        kind = {"n": "bigint", "bq": "decimal(38,20)", "sq": "decimal(38,20)"}.get(name, "decimal(25,4)")
        return F.coalesce(value.cast(kind), F.lit(0).cast(kind))

    def _finish(
        self, number: int, whole: int, dates: list[dt.date], windows: list[tuple], pairs: DataFrame, changed: list[dt.date]
    ) -> None:
        """Store a load's part of all three rollups, given that of the pairs, then enter the load."""
        store = self.store
        store.write(pairs, self._generation("pair", number))
        for grain in ("broker", "ticker"):
            store.write(self._added_up(store.read(self._generation("pair", number)), grain), self._generation(grain, number))
        entry = store.spark.createDataFrame(
            [(number, whole, sorted(dates), changed)], "number int, whole int, dates array<date>, changed array<date>"
        )
        store.write(entry.coalesce(1), LOADS, mode="append")
        self._enter(number, whole, dates, windows)
        self._merged |= dict.fromkeys(changed, number)

    def facts(self, days: list[dt.date] | None = None) -> DataFrame:
        """All facts as loaded so far, or those of some dates."""
        day = F.col("trade_date")
        found = self.given.where(~day.isin(sorted(self._merged)))
        if days is not None:
            found = found.where(day.isin(days))
        for number in sorted(set(self._merged.values())):
            listed = [d for d, n in self._merged.items() if n == number and (days is None or d in days)]
            if listed:
                found = found.unionByName(self.store.read(self._generation("facts", number), TRADE_FACTS).where(day.isin(listed)))
        return found

    def load(self, batch: DataFrame, load_time: Column) -> None:
        """Merge a conformed batch into the facts and bring the stored rollups up to date."""
        changed = sorted(row[0] for row in batch.select("trade_date").distinct().collect())
        if not changed:
            return
        number, store = self._number + 1, self.store
        merged = merge_facts(self.facts(changed), batch, load_time).select(*TRADE_FACTS.fieldNames())
        store.write(merged, self._generation("facts", number))
        merged = store.read(self._generation("facts", number), TRADE_FACTS)

        dates = sorted({*self._dates, *changed})
        windows = self._windows if dates == sorted(self._dates) else self._windows_of(dates)
        steps = self._steps(self._windows, windows, frozenset(changed))
        new = [step for step in steps if step[1] in changed and step[2] > 0]
        old = [step for step in steps if step not in new]
        signed = self._signed(self.facts(sorted({step[1] for step in old})), old).unionByName(self._signed(merged, new))
        whole = self._whole
        if self._outgrown():
            whole, signed = number, signed.unionByName(self._parts("pair"))
        pairs = self._added_up(signed, "pair")
        # a whole rollup has no pairs without rows, and a part none that stay as they are
        kept = "n > 0" if whole == number else " OR ".join(f"{c} <> 0" for c in STATE)
        self._finish(number, whole, dates, windows, pairs.where(kept), changed)

    def _parts(self, grain: str) -> DataFrame:
        """All parts that add up to the stored rollup of one grain."""
        numbers = ",".join(map(str, range(self._whole, self._number + 1)))
        return self.store.read(f"{grain}/load={{{numbers}}}")

    def _outgrown(self) -> bool:
        """Whether the changes since the rollups were stored whole have more rows than these; file footers tell."""
        return self._parts("pair").count() > 2 * self.store.read(self._generation("pair", self._whole)).count()

    def rollup(self, grain: str) -> DataFrame:
        """The stored rollup of one grain (``broker``, ``ticker`` or ``pair``) after the last complete load."""
        sums = self._parts(grain)
        if self._number > self._whole:
            sums = self._added_up(sums, grain).where("n > 0")
        bounds = sorted({(period, *ends) for period, _, *ends in self._windows})
        periods = self.store.spark.createDataFrame(bounds, "period string, period_start date, period_end date")
        return finish(sums.join(F.broadcast(periods), "period"), grain)


def load_by_date(rollups: IncrementalRollups, batch: DataFrame, load_time: Column) -> None:
    """Load a conformed batch one trade date after the other."""
    for (day,) in batch.select("trade_date").distinct().orderBy("trade_date").collect():
        rollups.load(batch.where(F.col("trade_date") == F.lit(day)), load_time)
