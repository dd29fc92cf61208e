"""Demand, fare, duration and weather questions over trips.

Each function takes DataFrames and returns a lazy DataFrame; group-bys carry
partial (map-side) aggregation, so a hot pickup zone costs one partial row
per task before the shuffle.  Presentation order is applied last and only
where the answer is defined as ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.columns import (
    hour_floor,
    month_name,
    ratio_half_up,
    weekday_name,
    whole_seconds_between,
)
from citylake.functions.weather import classify_weather

DESCRIBED_COLUMNS = (
    "fare_amount", "trip_distance", "measurement", "temp", "rhum", "prcp", "snwd", "wdir",
    "wspd", "cldc", "coco",
)
QUARTILE_COLUMNS = ("fare_amount", "trip_distance", "measurement", "temp", "prcp", "wspd")


def zone_month_demand(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone and month number 1..12, years pooled; a null
    zone is a group of its own."""
    return trips.groupBy(
        "pu_zone", F.month("pu_datetime").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def zone_drilldown(zone_months: DataFrame, zone_name: str) -> DataFrame:
    """The monthly rows of one zone (exact text) and ``zone_total``, their
    sum, on every row.  At most twelve rows reach the window."""
    rows = zone_months.filter(F.col("pu_zone") == F.lit(zone_name))
    total = F.sum("row_count").over(Window.partitionBy("pu_zone")).cast("bigint")
    return rows.select("pu_zone", "month", "row_count", total.alias("zone_total")).orderBy("month")


def rain_group(prcp="prcp"):
    return F.when(F.col(prcp) > 0, F.lit("greater_than_0")).otherwise(F.lit("zero_or_null"))


def distance_by_rain(trips: DataFrame) -> DataFrame:
    """Trip count and mean distance for trips in hours with precipitation
    (``greater_than_0``) against all others (``zero_or_null``)."""
    return trips.groupBy(rain_group().alias("column_group")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_trip_distance"),
    )


def precipitation_range(trips: DataFrame) -> DataFrame:
    """Largest and smallest non-null ``prcp``; one row."""
    return trips.agg(F.max("prcp").alias("max_prcp"), F.min("prcp").alias("min_prcp"))


def distance_by_precip_bucket(trips: DataFrame) -> DataFrame:
    """Trips and mean distance per whole-millimetre precipitation bucket;
    null precipitation is one bucket, listed first."""
    return (
        trips.groupBy(F.floor("prcp").cast("bigint").alias("prcp_interval"))
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.avg(F.col("trip_distance").cast("double")).alias("avg_trip_distance"),
        )
        .orderBy(F.col("prcp_interval").asc_nulls_first())
    )


def count_unmatched_county(trips: DataFrame) -> DataFrame:
    """Number of trips whose pickup county is null; one row."""
    return trips.agg(F.count_if(F.col("pu_county").isNull()).alias("rows"))


def trips_by_air_quality(trips: DataFrame) -> DataFrame:
    """Trips with a known pickup county per exact non-null measurement."""
    return (
        trips.filter(F.col("measurement").isNotNull())
        .groupBy("measurement")
        .agg(F.count("pu_county").alias("trips"))
        .orderBy("measurement")
    )


def trips_per_measurement(trips: DataFrame) -> DataFrame:
    """Trips per measurement value, null readings as one group."""
    return trips.groupBy("measurement").agg(F.count(F.lit(1)).alias("trips")).orderBy(
        F.col("measurement").asc_nulls_first()
    )


def classify_weather_hours(weather: DataFrame) -> DataFrame:
    """Each weather hour with its ``weather_cond``."""
    return weather.select("datetime", classify_weather().alias("weather_cond"))


def weather_totals(trips_with_county: DataFrame, weather_conditions: DataFrame) -> DataFrame:
    """Active hours and trips (``total``) by county and weather condition.

    Trips are counted per (county, hour) first, so only those small groups
    meet the weather; hours without weather drop out in the inner join.
    """
    hourly = trips_with_county.groupBy(
        F.col("pu_county").alias("county"), hour_floor("pu_datetime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    cond = weather_conditions.select(F.col("datetime").alias("hour"), "weather_cond")
    joined = hourly.join(cond, "hour", "inner")
    return joined.groupBy("county", "weather_cond").agg(
        F.count(F.lit(1)).alias("weather_hours"), F.sum("trips").alias("total")
    )


def weather_demand(trips_with_county: DataFrame, weather_conditions: DataFrame) -> DataFrame:
    """Average trips per active hour by county and weather condition."""
    return weather_totals(trips_with_county, weather_conditions).select(
        "county",
        "weather_cond",
        F.col("weather_hours").cast("bigint"),
        ratio_half_up("total", "weather_hours").alias("trips_per_hour"),
    ).orderBy("county", "trips_per_hour")


def hourly_series(trips_with_county: DataFrame, zones: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips of every county in every covered hour, hours without trips
    included, with the county's trips 24 and 168 hours earlier (null if that
    hour isn't covered).  An hour is covered by a weather row or by any trip.

    Trips are counted first; the counties, gathered into one array (a lookup's
    distinct names), then spread over the hours."""
    counted = trips_with_county.groupBy("pu_county", hour_floor("pu_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    names = [r[0] for r in zones.select("county").where("county is not null").distinct().collect()]
    hours = counted.select("pickup_hour").union(weather.select(hour_floor("datetime"))).distinct()
    every = hours.select(F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("pu_county"), "pickup_hour")
    number = F.floor(F.unix_timestamp("pickup_hour") / 3600)
    span = Window.partitionBy("pu_county").orderBy(number)
    trips = F.coalesce("n", F.lit(0))
    return every.join(counted, ["pu_county", "pickup_hour"], "left").select(
        "pu_county", "pickup_hour", trips.alias("trips"),
        *(F.sum(trips).over(span.rangeBetween(-back, -back)).alias(name)
          for back, name in ((24, "trips_day_before"), (168, "trips_week_before"))),
    )


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Trips per English weekday and pickup hour; by day text, then trips
    descending.  At most 7 x 24 rows, so they are sorted in one partition
    without a range shuffle."""
    return (
        trips.groupBy(
            weekday_name("pu_datetime").alias("day"),
            F.hour("pu_datetime").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
        .coalesce(1)
        .sortWithinPartitions(F.col("day"), F.col("trips").desc(), F.col("hour"))
    )


def monthly_demand(trips: DataFrame) -> DataFrame:
    """Trips per English month name, years pooled; by month text.  At most
    12 rows, sorted in one partition."""
    return (
        trips.groupBy(month_name("pu_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .coalesce(1)
        .sortWithinPartitions("month")
    )


def trips_by_county(trips_with_county: DataFrame) -> DataFrame:
    """Trips per pickup county, largest first."""
    return (
        trips_with_county.groupBy(F.col("pu_county").alias("county"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("county"))
    )


def daily_avg_duration(trips: DataFrame) -> DataFrame:
    """Mean whole seconds from pickup to drop-off per pickup date."""
    return (
        trips.filter(F.col("do_datetime").isNotNull())
        .groupBy(F.to_date("pu_datetime").alias("trip_date"))
        .agg(F.avg(whole_seconds_between("pu_datetime", "do_datetime")).alias("avg_trip_seconds"))
        .orderBy("trip_date")
    )


def avg_fare_by_county(trips_with_county: DataFrame) -> DataFrame:
    """Mean non-null fare per pickup county."""
    return trips_with_county.groupBy(F.col("pu_county").alias("county")).agg(
        F.avg(F.col("fare_amount").cast("double")).alias("avg_fare_amount")
    )


def _unpivot_stats(stats: DataFrame, columns, fields) -> DataFrame:
    """Turn one wide row of ``<field>_<i>`` aggregates into one row per
    column."""
    pieces = []
    for i, c in enumerate(columns):
        pieces.append(f"'{c}'")
        pieces.extend(f"`{f}_{i}`" for f in fields)
    names = ", ".join(("column_name",) + tuple(fields))
    return stats.selectExpr(f"stack({len(columns)}, {', '.join(pieces)}) as ({names})")


def describe_columns(df: DataFrame, columns=DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric
    column, as doubles, from a single aggregate pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"count_{i}"),
            F.avg(v).alias(f"mean_{i}"),
            F.stddev_samp(v).alias(f"stddev_{i}"),
            F.min(v).alias(f"min_{i}"),
            F.max(v).alias(f"max_{i}"),
        ]
    return _unpivot_stats(df.agg(*aggs), columns, ("count", "mean", "stddev", "min", "max"))


def value_quartiles(df: DataFrame, columns=QUARTILE_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Exact non-null count and approximate quartiles per column (rank error
    at most ``1/accuracy`` of the count), from one pass of mergeable
    quantile sketches."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        aggs += [F.count(v).alias(f"count_{i}"), q.alias(f"q_{i}")]
    stats = df.agg(*aggs)
    flat = stats.select(
        *[
            e
            for i in range(len(columns))
            for e in (
                F.col(f"count_{i}"),
                F.col(f"q_{i}")[0].alias(f"q25_{i}"),
                F.col(f"q_{i}")[1].alias(f"q50_{i}"),
                F.col(f"q_{i}")[2].alias(f"q75_{i}"),
            )
        ]
    )
    return _unpivot_stats(flat, columns, ("count", "q25", "q50", "q75"))


def county_hour_conditions(trips_with_county: DataFrame, weather_conditions: DataFrame, air_hourly: DataFrame) -> DataFrame:
    """Per pickup county and hour: trips, mean fare and distance, the hour's
    weather condition ('moderate' without weather) and the county's reading.

    Trips are aggregated before meeting the hourly tables, so the joins see
    one row per county and hour rather than one per trip.
    """
    per = trips_with_county.filter(F.col("pu_county").isNotNull()).groupBy(
        "pu_county", hour_floor("pu_datetime").alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("fare_amount").cast("double")).alias("avg_fare"),
        F.avg(F.col("trip_distance").cast("double")).alias("avg_distance"),
    )
    cond = weather_conditions.select(F.col("datetime").alias("pickup_hour"), "weather_cond")
    air = air_hourly.select(
        F.col("county").alias("pu_county"), F.col("hour").alias("pickup_hour"), "measurement"
    )
    return (
        per.join(cond, "pickup_hour", "left")
        .join(air, ["pu_county", "pickup_hour"], "left")
        .select(
            "pu_county", "pickup_hour", "trips", "avg_fare", "avg_distance",
            F.coalesce("weather_cond", F.lit("moderate")).alias("weather_cond"),
            "measurement",
        )
    )
