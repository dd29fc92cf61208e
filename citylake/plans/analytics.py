"""Analytic jobs over a folder of raw sources: each takes a session and the
folder and returns a lazy DataFrame.  The "base" variants join the clean
source tables directly instead of reading the integrated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators import analytics as A
from citylake.operators import enrich
from citylake.operators import products as P
from citylake.operators.quality import duplicate_keys, rule_violations
from citylake.contracts import AIR_QUALITY, TAXI_TRIPS
from citylake.plans.platform import CleanPlatform

DEFAULT_DRILLDOWN_ZONE = "Portside International Airport"


def classify_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean weather hour with its weather condition."""
    return A.classify_weather_hours(CleanPlatform(spark, data_dir).weather)


def zone_month_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and month over the integrated trips."""
    return A.zone_month_demand(CleanPlatform(spark, data_dir).integrated())


def zone_month_demand_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and month from clean trips left-joined to zones."""
    p = CleanPlatform(spark, data_dir)
    return A.zone_month_demand(p.trips_with_county(how="left"))


def zone_drilldown(spark: SparkSession, data_dir: str, zone_name: str = DEFAULT_DRILLDOWN_ZONE) -> DataFrame:
    """Monthly and total trips of one named pickup zone."""
    months = A.zone_month_demand(CleanPlatform(spark, data_dir).integrated())
    return A.zone_drilldown(months, zone_name)


def distance_by_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean distance, rainy pickup hours against the rest."""
    return A.distance_by_rain(CleanPlatform(spark, data_dir).integrated())


def distance_by_rain_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rain split from clean trips joined to clean weather by hour."""
    p = CleanPlatform(spark, data_dir)
    trips = enrich.join_weather(p.trips, p.weather, p.weather_bound, columns=("prcp",))
    return A.distance_by_rain(trips)


def precipitation_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest hourly precipitation seen by any integrated trip."""
    return A.precipitation_range(CleanPlatform(spark, data_dir).integrated())


def distance_by_precip_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance per whole-millimetre precipitation bucket."""
    return A.distance_by_precip_bucket(CleanPlatform(spark, data_dir).integrated())


def count_unmatched_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrated trips whose pickup location has no county."""
    return A.count_unmatched_county(CleanPlatform(spark, data_dir).integrated())


def trips_by_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per exact air measurement of the pickup county and hour."""
    return A.trips_by_air_quality(CleanPlatform(spark, data_dir).integrated())


def trips_by_air_quality_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a pickup county per air measurement, taking the latest
    reading of the county's hour and keeping trips without one."""
    p = CleanPlatform(spark, data_dir)
    trips = p.trips_with_county(how="inner")
    with_air = enrich.join_air_quality(trips, p.air_hourly(latest=True), p.air_bound)
    return A.trips_per_measurement(with_air)


def weather_demand_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per active hour by county and weather condition."""
    p = CleanPlatform(spark, data_dir)
    return A.weather_demand(p.trips_with_county(how="inner"), A.classify_weather_hours(p.weather))


def hourly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly trips of every pickup county, hours without trips included, with
    the trips one day and one week earlier."""
    p = CleanPlatform(spark, data_dir)
    return A.hourly_series(p.trips_with_county(how="inner").where("pu_county is not null"), p.zones, p.weather)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and pickup hour of the integrated trips.  The
    integration only widens trips (one row in, one row out, pickup time
    unchanged), so the count is taken over the clean trips and no lookup
    table is read."""
    return A.weekday_hour_demand(CleanPlatform(spark, data_dir).trips)


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month name of the integrated trips, counted over the clean
    trips for the same reason as :func:`weekday_hour_demand`."""
    return A.monthly_demand(CleanPlatform(spark, data_dir).trips)


def trips_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup county for trips with a known zone, largest first."""
    return A.trips_by_county(CleanPlatform(spark, data_dir).trips_with_county(how="inner"))


def daily_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole-second trip length per pickup date."""
    return A.daily_avg_duration(CleanPlatform(spark, data_dir).trips)


def avg_fare_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per pickup county for trips with a known zone."""
    return A.avg_fare_by_county(CleanPlatform(spark, data_dir).trips_with_county(how="inner"))


def describe_integrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric integrated column."""
    return A.describe_columns(CleanPlatform(spark, data_dir).integrated())


def trip_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the main integrated measures."""
    return A.value_quartiles(CleanPlatform(spark, data_dir).integrated())


def daily_county_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date and known pickup county."""
    return P.daily_county_demand(CleanPlatform(spark, data_dir).integrated())


def weather_impact_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, active hours and trips per hour by weather condition and county."""
    return P.weather_impact_demand(CleanPlatform(spark, data_dir).integrated())


def approx_weather_impact_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather impact with active hours counted by HyperLogLog sketches."""
    return P.approx_weather_impact_demand(CleanPlatform(spark, data_dir).integrated())


def week_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday of the integrated trips, counted over the clean
    trips (the integration keeps every trip and its pickup time)."""
    return P.week_day_demand(CleanPlatform(spark, data_dir).trips)


def county_trip_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits, entries and net outflow per county between different counties."""
    return P.county_trip_flow(CleanPlatform(spark, data_dir).integrated())


def county_hour_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and pickup hour: trips, mean fare and distance, weather
    condition and air reading.  Equal to grouping the integrated trips, since
    every trip of a county's hour carries that hour's weather and reading."""
    p = CleanPlatform(spark, data_dir)
    return A.county_hour_conditions(
        p.trips_with_county(how="inner"), A.classify_weather_hours(p.weather), p.air_hourly()
    )


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the clean and the integrated trips, to expose fan-out or loss."""
    p = CleanPlatform(spark, data_dir)
    return enrich.reconcile_row_counts({"taxi_trips": p.trips, "integrated_taxi_trips": p.integrated()})


def trip_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips the cleaning rules remove, with the first rule broken."""
    return rule_violations(CleanPlatform(spark, data_dir).trip_frames.conformed, TAXI_TRIPS)


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys held by several rows that pass the rules, with how often."""
    return duplicate_keys(CleanPlatform(spark, data_dir).trip_frames.passed, TAXI_TRIPS.primary_key)


def duplicate_air_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air keys held by several valid readings, with the spread of values."""
    passed = CleanPlatform(spark, data_dir).air_frames.passed
    return passed.groupBy(*AIR_QUALITY.primary_key).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct("measurement").alias("distinct_values"),
        F.min("measurement").alias("min_measurement"),
        F.max("measurement").alias("max_measurement"),
    ).filter(F.col("count") > 1)
