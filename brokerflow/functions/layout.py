"""How fact rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASK_ROWS = 1 << 17


def by_pair(rows: DataFrame) -> DataFrame:
    """``rows`` with all those of a broker and symbol in one task.

    The number of tasks follows the number of rows, so that a task's memory does
    not grow with the table. Select the columns that are needed before: this is
    a shuffle. Counting the rows of a stored table only reads its file footers.
    """
    return rows.repartition(max(-(-rows.count() // TASK_ROWS), 1), "broker_code", "symbol")
