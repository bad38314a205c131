"""Every state that the facts have been in, as versions with the time they held.

A version says which measures a fact had from one landing of payloads
(``known_from``) until another (``known_until``). What a report showed at a past
time can be looked up by that time, after any number of corrections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerflow.operators.payloads import parse_trade_rows, validate_trades
from brokerflow.schemas import FACT_KEY, MEASURES, MONEY
from brokerflow.sources.store import TableStore

COLUMNS = (*FACT_KEY, "version", "known_from", "known_until", *MEASURES)


def landed_states(payloads: DataFrame) -> DataFrame:
    """Per fact key and landing time, the valid row of the newest crawl that landed then, with its ``rank``."""
    rows = validate_trades(parse_trade_rows(payloads, "landed_at")).where("reject_reason IS NULL")
    crawled = F.col("crawl_timestamp").try_cast("timestamp_ntz").alias("crawled")
    rows = rows.select(
        "broker_code",
        "symbol",
        F.try_to_date("crawl_date", "yyyy-MM-dd").alias("trade_date"),
        F.col("landed_at").alias("known_from"),
        F.struct(crawled, "payload_id", "position").alias("rank"),
        F.struct(*(F.col(m).cast(MONEY).alias(m) for m in MEASURES)).alias("measures"),
    )
    newest = rows.groupBy(*FACT_KEY, "known_from").agg(F.max_by(F.struct("rank", "measures"), "rank").alias("newest"))
    return newest.select(*FACT_KEY, "known_from", "newest.*")


def fact_versions(facts: DataFrame, states: DataFrame, store: TableStore) -> DataFrame:
    """Versions of all facts: ``facts`` as they were before the landed ``states``, then what these made of them.

    A landed crawl replaces the facts as given and older crawls, whatever order
    they land in. Only dates with landed rows are shuffled; a window holds one
    key's landings. All other facts have one version and are read in place.
    """
    states = store.stage(states, "landed-states")
    touched = F.broadcast(states.select("trade_date").distinct())
    given = facts.join(touched, "trade_date", "left_semi").select(
        *FACT_KEY,
        F.lit(None).cast("timestamp_ntz").alias("known_from"),
        F.lit(None).cast(states.schema["rank"].dataType).alias("rank"),
        F.struct(*MEASURES).alias("measures"),
    )
    by_time = Window.partitionBy(*FACT_KEY).orderBy("known_from")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    known = given.unionByName(states).withColumn("measures", F.max_by("measures", F.struct(F.col("rank").isNotNull(), "rank")).over(so_far))
    changes = known.withColumn("same", F.lag("measures").over(by_time).eqNullSafe(F.col("measures"))).where("NOT same")
    changed = changes.select(
        *FACT_KEY,
        F.row_number().over(by_time).alias("version"),
        "known_from",
        F.lead("known_from").over(by_time).alias("known_until"),
        "measures.*",
    )
    never = F.lit(None).cast("timestamp_ntz")
    untouched = facts.join(touched, "trade_date", "left_anti").select(
        *FACT_KEY, F.lit(1).alias("version"), never.alias("known_from"), never.alias("known_until"), *MEASURES
    )
    return untouched.unionByName(store.stage(changed, "fact-versions")).select(*COLUMNS)


def facts_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The facts as they were known at a time."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("known_from").isNull() | (F.col("known_from") <= at)
    return versions.where(begun & (F.col("known_until").isNull() | (F.col("known_until") > at))).select(*FACT_KEY, *MEASURES)


def as_known(reported: DataFrame, versions: DataFrame, made_at: str = "made_at") -> DataFrame:
    """``reported`` fact keys with the measures known when each was reported, null where there was no such fact."""
    v, r = versions.alias("v"), reported.alias("r")
    same = [F.col(f"r.{key}") == F.col(f"v.{key}") for key in FACT_KEY]
    at = F.col(f"r.{made_at}")
    held = (F.col("v.known_from").isNull() | (F.col("v.known_from") <= at)) & (F.col("v.known_until").isNull() | (F.col("v.known_until") > at))
    return r.join(v, [*same, held], "left").select("r.*", "v.version", *(f"v.{m}" for m in MEASURES))
