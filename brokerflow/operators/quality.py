"""Data-quality gates and audits: batch coverage, consistency, key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerflow.operators.runs import latest_success
from brokerflow.schemas import FACT_KEY, MEASURES

COVERAGE_THRESHOLD = 0.8
"""Share of roster brokers that must deliver rows for a batch to succeed."""


def batch_summary(payloads: DataFrame, parsed: DataFrame, brokers: DataFrame) -> DataFrame:
    """Per crawl date: which roster brokers delivered rows, counts and times.

    A roster code delivered when a payload of that date whose code matches
    it ignoring case gave at least one parsed row.  The roster is folded
    into one sorted array (a scalar subquery: its size is the member list of
    the exchange), so delivered and failed codes are array filters per date
    rather than a roster-by-date grid.
    """
    roster_codes = brokers.agg(F.sort_array(F.collect_set("code")).alias("c")).scalar()
    # one pass over the parsed rows: row count and the (upper-cased) codes
    # that delivered, per date; the code set is bounded by the brokers
    per_date = parsed.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("total_rows"), F.collect_set(F.upper("broker_code")).alias("_codes")
    )
    ts = F.col("crawl_timestamp").try_cast("timestamp_ntz")
    times = payloads.groupBy("crawl_date").agg(F.min(ts).alias("started"), F.max(ts).alias("ended"))
    out = times.join(per_date, "crawl_date", "left").withColumn("_roster", roster_codes)
    roster_codes = F.col("_roster")
    got = F.filter(roster_codes, lambda c: F.coalesce(F.array_contains(F.col("_codes"), F.upper(c)), F.lit(False)))
    return out.select(
        "crawl_date",
        F.size(roster_codes).cast("bigint").alias("roster_size"),
        F.size(got).cast("bigint").alias("delivered"),
        (F.size(roster_codes) - F.size(got)).cast("bigint").alias("failed"),
        got.alias("delivered_codes"),
        F.array_except(roster_codes, got).alias("failed_codes"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        "started",
        "ended",
        (F.timestamp_diff("MICROSECOND", "started", "ended") / 1e6).alias("duration_seconds"),
    )


def coverage_gate(summary: DataFrame, threshold: float = COVERAGE_THRESHOLD) -> DataFrame:
    """Pass a crawl date when at least ``threshold`` of the roster delivered."""
    coverage = F.when(F.col("roster_size") > 0, F.col("delivered") / F.col("roster_size"))
    passed = F.coalesce(coverage >= threshold, F.lit(False))
    return summary.select(
        "crawl_date",
        coverage.cast("double").alias("coverage"),
        passed.alias("passed"),
        F.when(passed, "success").otherwise("failed").alias("log_status"),
        F.when(passed, "success").otherwise("partial_failure").alias("result_status"),
    )


def consistency_audit(eligible: DataFrame, totals: DataFrame, runs: DataFrame) -> DataFrame:
    """Three checks of refreshed periods and totals against the latest run."""
    latest = latest_success(runs)
    today_end = eligible.where(F.col("period") == "today").agg(F.max("period_end")).scalar()
    late = eligible.agg(F.count_if(F.col("period_end") > latest)).scalar()
    has_total = totals.agg(F.count_if(F.col("trade_date") == latest)).scalar()
    spark = eligible.sparkSession
    none = latest.isNull()
    ok1 = none | F.coalesce(today_end == latest, F.lit(False))
    ok2 = none | (late == 0)
    ok3 = none | (has_total > 0)
    checks = [
        ("today_matches_latest", ok1, F.when(ok1, 0).otherwise(1)),
        ("no_period_after_latest", ok2, F.when(ok2, 0).otherwise(late)),
        ("daily_totals_has_latest", ok3, F.when(ok3, 0).otherwise(1)),
    ]
    rows = [
        F.struct(F.lit(n).alias("check_name"), ok.alias("passed"), v.cast("bigint").alias("violations"))
        for n, ok, v in checks
    ]
    return spark.range(1).select(F.inline(F.array(*rows)))


def recrawl_changes(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Keys whose measures a conformed ``batch`` changes, adds or no longer lists.

    Only brokers and dates with rows on both sides are compared. The batch is
    small beside the facts, so its brokers and dates select the facts first.
    """
    crawl = ["broker_code", "trade_date"]
    stored = facts.join(batch.select(*crawl).distinct(), crawl, "left_semi")
    old = stored.select(*FACT_KEY, F.struct(*MEASURES).alias("old"))
    new = batch.join(stored.select(*crawl).distinct(), crawl, "left_semi").select(*FACT_KEY, F.struct(*MEASURES).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").otherwise("changed")
    return (
        old.join(new, list(FACT_KEY), "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *FACT_KEY,
            change.alias("change"),
            *(F.col(f"{side}.{m}").alias(f"{side}_{m}") for side in ("old", "new") for m in MEASURES),
        )
    )


def duplicate_keys(legacy: DataFrame) -> DataFrame:
    """Fact keys that repeat once the side column is dropped."""
    return (
        legacy.groupBy("broker_code", "symbol", "trade_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


# The same results stated as DuckDB SQL over the tables (views under their
# names); the tests run both and compare.

DUPLICATE_KEYS_SQL = """
SELECT broker_code, symbol, trade_date, count(*) AS row_count
FROM legacy_trades GROUP BY broker_code, symbol, trade_date HAVING count(*) > 1
"""
