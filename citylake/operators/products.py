"""The four demand data products and their lineage columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions.columns import hour_floor, ratio_half_up, weekday_name, whole_seconds_between
from citylake.functions.weather import classify_weather
from citylake.operators.enrich import join_zone_roles

PRODUCT_SOURCE = "integrated_taxi_trips"


def daily_county_demand(integrated: DataFrame) -> DataFrame:
    """Trips per pickup date and non-null pickup county."""
    return (
        integrated.filter(F.col("pu_county").isNotNull())
        .groupBy(F.to_date("pu_datetime").alias("trip_date"), "pu_county")
        .agg(F.count(F.lit(1)).alias("total_trips"))
    )


def _impact_hours(integrated: DataFrame) -> DataFrame:
    return integrated.filter(F.col("pu_county").isNotNull()).select(
        classify_weather().alias("weather_cond"), "pu_county", hour_floor("pu_datetime").alias("hour")
    )


def weather_impact_demand(integrated: DataFrame) -> DataFrame:
    """Per weather condition and pickup county: trips, distinct pickup hours
    with a trip, and trips per such hour (half up, 2 decimals).

    Counted in two aggregations, first per hour and then per group, instead
    of a distinct count: both steps combine map-side and no row is expanded.
    """
    per_hour = _impact_hours(integrated).groupBy("weather_cond", "pu_county", "hour").agg(
        F.count(F.lit(1)).alias("n")
    )
    per = per_hour.groupBy("weather_cond", "pu_county").agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("weather_hours")
    )
    return per.select(
        "weather_cond",
        "pu_county",
        F.col("trips").cast("bigint"),
        F.col("weather_hours").cast("bigint"),
        ratio_half_up("trips", "weather_hours").alias("trips_per_hour"),
    )


def approx_weather_impact_demand(integrated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`weather_impact_demand`, with active hours estimated by a
    HyperLogLog++ sketch (relative standard deviation ``rsd``): one pass and
    one small shuffle of sketches however many trips there are."""
    per = _impact_hours(integrated).groupBy("weather_cond", "pu_county").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("hour", rsd).alias("weather_hours"),
    )
    return per.select(
        "weather_cond",
        "pu_county",
        F.col("trips").cast("bigint"),
        F.col("weather_hours").cast("bigint"),
        ratio_half_up("trips", "weather_hours").alias("trips_per_hour"),
    )


def week_day_demand(integrated: DataFrame) -> DataFrame:
    """Trips per English weekday, fewest first (at most 7 rows, sorted in
    one partition)."""
    return (
        integrated.groupBy(weekday_name("pu_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .coalesce(1)
        .sortWithinPartitions("trips", "day")
    )


def county_trip_flow(integrated: DataFrame) -> DataFrame:
    """Exits, entries and net outflow per county over trips between two
    different known counties.

    One scan: each trip emits an exit for its pickup county and an entry for
    its drop-off county, then one aggregation sums both.
    """
    moves = integrated.filter(
        F.col("pu_county").isNotNull()
        & F.col("do_county").isNotNull()
        & (F.col("pu_county") != F.col("do_county"))
    ).select(
        F.inline(
            F.array(
                F.struct(F.col("pu_county").alias("county"), F.lit(1).alias("exit"), F.lit(0).alias("entry")),
                F.struct(F.col("do_county").alias("county"), F.lit(0).alias("exit"), F.lit(1).alias("entry")),
            )
        )
    )
    flows = moves.groupBy("county").agg(
        F.sum("exit").cast("bigint").alias("exits"), F.sum("entry").cast("bigint").alias("entries")
    )
    return flows.select(
        "county", "exits", "entries", (F.col("exits") - F.col("entries")).alias("net")
    ).orderBy("net", "county")


def zone_travel_times(trips: DataFrame, zones: DataFrame, zone_bound: int | None = None) -> DataFrame:
    """Median and 90th-percentile seconds and median fare of the trips between
    each two zones, by hour of day; values that occur, not interpolated ones.
    Spark merges counts per distinct value before the shuffle, so a busy pair of
    zones costs no more than its distinct values, and zone names join last."""
    times = trips.select(
        "pu_location_id", "do_location_id", F.hour("pu_datetime").alias("pu_hour"),
        whole_seconds_between("pu_datetime", "do_datetime").alias("seconds"), "fare_amount",
    ).groupBy("pu_location_id", "do_location_id", "pu_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.expr("CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds) AS BIGINT)").alias("median_seconds"),
        F.expr("CAST(percentile_disc(0.9) WITHIN GROUP (ORDER BY seconds) AS BIGINT)").alias("p90_seconds"),
        F.expr("CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY fare_amount) AS FLOAT)").alias("median_fare"),
    )
    return join_zone_roles(times, zones, zone_bound).select(
        "pu_location_id", "do_location_id", "pu_hour", "pu_zone", "do_zone", "trips", "median_seconds", "p90_seconds", "median_fare"
    )


# Product name -> (builder, lineage schema version, partition column).
PRODUCTS = {
    "daily_county_demand": (daily_county_demand, "1.1.0", "trip_date"),
    "weather_impact_demand": (weather_impact_demand, "1.0.0", None),
    "week_day_demand": (week_day_demand, "1.0.0", None),
    "county_trip_flow": (county_trip_flow, "1.0.0", None),
}


def add_lineage_columns(df: DataFrame, source_table: str, schema_version: str, clock: dt.datetime) -> DataFrame:
    """Add ``_metadata_source_table``, ``_metadata_schema_version``,
    ``_metadata_created`` and ``_metadata_updated``; the clock is passed in
    so a run stamps every product alike."""
    ts = F.lit(clock).cast("timestamp")
    return df.withColumns(
        {
            "_metadata_source_table": F.lit(source_table),
            "_metadata_schema_version": F.lit(schema_version),
            "_metadata_created": ts,
            "_metadata_updated": ts,
        }
    )
