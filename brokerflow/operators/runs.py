"""The crawl run log.

Runs are stored as append-only events: a ``running`` event opens a run and
later events set its outcome.  A null count or message in an event means
"unchanged".  Folding the events gives one current record per run; the fold
is built from order-insensitive aggregates, so repeated or late events give
the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_VALUES = ("total_rows", "successful_brokers", "failed_brokers", "error_message")


def fold_runs(events: DataFrame) -> DataFrame:
    """One current record per run_id (run_log)."""
    t = F.col("event_time")
    status = F.col("status")

    def latest_set(c: str) -> Column:
        # the value of the latest event that sets it; ties by value
        order = F.when(F.col(c).isNotNull(), F.struct(t, F.col(c)))
        return F.max_by(c, order).alias(c)

    return events.groupBy("run_id").agg(
        F.max("crawl_date").alias("crawl_date"),
        F.min(F.when(status == "running", t)).alias("crawl_start"),
        F.max(F.when(status != "running", t)).alias("crawl_end"),
        F.max_by(status, F.struct(t, status)).alias("status"),
        *[latest_set(c) for c in RUN_VALUES],
    )


def successful_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "success")


def latest_success_date(runs: DataFrame) -> DataFrame:
    """One row: the newest crawl date with a successful run, or null."""
    return successful_runs(runs).agg(F.max("crawl_date").alias("latest_date"))


def latest_success(runs: DataFrame) -> Column:
    """The newest successful crawl date as a scalar column."""
    return latest_success_date(runs).scalar()


def last_successful_run(runs: DataFrame) -> DataFrame:
    """The successful run that ended last (null end counts as latest)."""
    return (
        successful_runs(runs)
        .orderBy(F.col("crawl_end").desc_nulls_first(), F.col("run_id").desc())
        .limit(1)
        .select("run_id", "crawl_date", "crawl_end", "total_rows")
    )


def pending_dates(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Landed crawl dates with no successful run yet."""
    landed = payloads.select(F.try_to_date(F.col("crawl_date"), "yyyy-MM-dd").alias("crawl_date")).distinct()
    done = successful_runs(runs).select("crawl_date")
    return landed.where(F.col("crawl_date").isNotNull()).join(done, "crawl_date", "left_anti")


# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.

RUN_LOG_SQL = """
SELECT run_id,
       max(crawl_date) AS crawl_date,
       min(event_time) FILTER (WHERE status = 'running') AS crawl_start,
       max(event_time) FILTER (WHERE status <> 'running') AS crawl_end,
       first(status ORDER BY event_time DESC, status DESC) AS status,
       first(total_rows ORDER BY event_time DESC, total_rows DESC) FILTER (WHERE total_rows IS NOT NULL) AS total_rows,
       first(successful_brokers ORDER BY event_time DESC, successful_brokers DESC)
         FILTER (WHERE successful_brokers IS NOT NULL) AS successful_brokers,
       first(failed_brokers ORDER BY event_time DESC, failed_brokers DESC)
         FILTER (WHERE failed_brokers IS NOT NULL) AS failed_brokers,
       first(error_message ORDER BY event_time DESC, error_message DESC)
         FILTER (WHERE error_message IS NOT NULL) AS error_message
FROM (SELECT DISTINCT * FROM run_events)
GROUP BY run_id
"""

LATEST_SUCCESS_DATE_SQL = f"""
SELECT max(crawl_date) AS latest_date FROM ({RUN_LOG_SQL}) WHERE status = 'success'
"""

LAST_SUCCESSFUL_RUN_SQL = f"""
SELECT run_id, crawl_date, crawl_end, total_rows
FROM ({RUN_LOG_SQL}) WHERE status = 'success'
ORDER BY crawl_end DESC NULLS FIRST, run_id DESC
LIMIT 1
"""

PENDING_DATES_SQL = f"""
SELECT DISTINCT CAST(try_strptime(crawl_date, '%Y-%m-%d') AS DATE) AS crawl_date
FROM broker_payloads
WHERE try_strptime(crawl_date, '%Y-%m-%d') IS NOT NULL
  AND CAST(try_strptime(crawl_date, '%Y-%m-%d') AS DATE) NOT IN
      (SELECT crawl_date FROM ({RUN_LOG_SQL}) WHERE status = 'success')
"""
