"""Hourly reading series: their gaps, and the counties they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.columns import col, hour_floor


def missing_periods(kept: DataFrame, rejected: DataFrame, trips: DataFrame) -> DataFrame:
    """The unbroken runs of hours without a reading, within each series.

    ``kept`` and ``rejected`` have source, county and datetime of the readings in
    use and of all delivered ones; ``trips`` has source, county, hour and a count.
    Every hour is brought to the last reading at or before it, so a period's
    rejected hours and trips are found by grouping instead of a range join.
    Only one row per series and hour is sorted: no more than the calendar has.
    """
    count, no, yes = F.lit(0).cast("bigint"), F.lit(False), F.lit(True)
    hours = (
        kept.select("source", "county", hour_floor("datetime").alias("hour"), yes.alias("kept"), no.alias("raw"), count.alias("trips"))
        .unionByName(rejected.select("source", "county", hour_floor("datetime").alias("hour"), no.alias("kept"), yes.alias("raw"), count.alias("trips")))
        .unionByName(trips.select("source", "county", "hour", no.alias("kept"), no.alias("raw"), "trips"))
        .where("hour IS NOT NULL")
        .groupBy("source", "county", "hour")
        .agg(F.bool_or("kept").alias("kept"), F.bool_or("raw").alias("raw"), F.sum("trips").alias("trips"))
    )
    series = Window.partitionBy("source", "county").orderBy("hour")
    after = hours.withColumn("last_reading", F.max(F.when(F.col("kept"), F.col("hour"))).over(series)).where("last_reading IS NOT NULL")
    spans = after.groupBy("source", "county", "last_reading").agg(
        F.count_if(F.col("raw") & ~F.col("kept")).alias("rejected_hours"),
        F.sum(F.when(F.col("kept"), count).otherwise(F.col("trips"))).alias("trips"),
    )
    next_reading = F.lead("last_reading").over(Window.partitionBy("source", "county").orderBy("last_reading"))
    first, last = F.expr("last_reading + INTERVAL 1 HOUR"), F.expr("next_reading - INTERVAL 1 HOUR")
    return spans.withColumn("next_reading", next_reading).where(last >= first).select(
        "source", "county", first.alias("first_hour"), last.alias("last_hour"),
        (F.timestamp_diff("HOUR", first, last) + 1).alias("hours"), "rejected_hours", "trips",
    )


def county_spelling(name: str | Column) -> Column:
    """What two spellings of a county have in common: lower case without white
    space, hyphens, apostrophes and full stops. Accents count."""
    return F.regexp_replace(F.lower(col(name)), r"(?U)[\s\-'.]", "")


def matching_counties(zones: DataFrame, air: DataFrame) -> DataFrame:
    """(county, air_county): the counties of zones and of readings that agree but
    for their spelling; one without a partner has null beside it."""
    left = zones.select("county").distinct().withColumn("spelling", county_spelling("county"))
    right = air.select(F.col("county").alias("air_county")).distinct().withColumn("spelling", county_spelling("air_county"))
    return left.join(right, "spelling", "full").select("county", "air_county")


def readings_for_zone_counties(air: DataFrame, pairs: DataFrame) -> DataFrame:
    """Readings under the zone county's own name, once for each that they match."""
    matched = pairs.where("county IS NOT NULL AND air_county IS NOT NULL")
    return air.withColumnRenamed("county", "air_county").join(matched, "air_county").drop("air_county")
