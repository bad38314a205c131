"""Links landed broker names to the roster despite misspellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDITS = 2


def plain_name(name: Column) -> Column:
    """Lower case, without outer white space and with one blank for each inner stretch of it."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _part(name: Column, size: Column, i: Column, shift: Column) -> Column:
    """Part ``i`` of the ``EDITS + 1`` equal parts that a name of ``size`` characters has, read ``shift`` further on."""
    start, end = F.floor(i * size / (EDITS + 1)), F.floor((i + 1) * size / (EDITS + 1))
    first = F.greatest(start + shift, F.lit(0))
    return F.substring(name, (first + 1).cast("int"), F.greatest(end + shift - first, F.lit(0)).cast("int"))


def roster_name_matches(payloads: DataFrame, roster: DataFrame) -> DataFrame:
    """Each landed name with the nearest roster codes, if at most ``EDITS`` characters must be changed.

    A name that differs from another in two characters still holds one of the
    other's three parts unchanged, at most two places away. So names meet by an
    equal part, and only those that meet are compared in full.
    """
    landed = payloads.groupBy("broker_name").agg(F.collect_set("broker_code").alias("codes"))
    landed = landed.withColumn("name", plain_name(F.col("broker_name"))).where("name <> ''")
    known = roster.select("code", plain_name(F.col("name")).alias("known")).where("known <> ''").distinct()

    parts = F.sequence(F.lit(0), F.lit(EDITS))
    shifts = F.sequence(F.lit(-EDITS), F.lit(EDITS))
    size = F.length("known")
    posted = known.withColumn("size", size).withColumn("i", F.explode(parts))
    posted = posted.withColumn("part", _part(F.col("known"), F.col("size"), F.col("i"), F.lit(0)))
    asked = landed.select("name").distinct().withColumn("size", F.explode(F.transform(shifts, lambda s: F.length("name") + s)))
    asked = asked.where("size > 0").withColumn("i", F.explode(parts)).withColumn("shift", F.explode(shifts))
    asked = asked.withColumn("part", _part(F.col("name"), F.col("size"), F.col("i"), F.col("shift"))).drop("shift").distinct()
    met = asked.join(posted, ["size", "i", "part"]).select("name", "known", "code").distinct()

    near = met.withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= EDITS)
    near = near.groupBy("name", "code").agg(F.min("distance").alias("distance"))
    least = near.groupBy("name").agg(F.min("distance").alias("distance"))
    return landed.join(near.join(least, ["name", "distance"]), "name").select(
        "broker_name", "code", "distance", F.array_contains("codes", F.col("code")).alias("code_landed")
    )
