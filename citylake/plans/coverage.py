"""Jobs that judge the sources before people rely on them: hours without
readings, counties spelled differently, deliveries that drift from earlier
ones, and the travel times that riders are quoted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.contracts import AIR_QUALITY, TAXI_TRIPS, TAXI_ZONE_LOOKUP, WEATHER
from citylake.functions.columns import hour_floor
from citylake.operators import enrich
from citylake.operators import readings as R
from citylake.operators.conform import conform
from citylake.operators.drift import value_drift
from citylake.operators.products import zone_travel_times as travel_times
from citylake.plans.ingest import SOURCES, build_integrated, load_tables, store_integrated
from citylake.plans.platform import CleanPlatform
from citylake.sources.readers import RawTables
from citylake.store import TableStore

TRAVEL_TIMES = "zone_travel_times"


def zone_travel_times(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the median and slow travel times and the median fare between each
    two zones by hour of day, and return them as stored."""
    store = load_tables(spark, data_dir, store or TableStore.fresh(spark, "travel-times"), "trips", "zones")
    times = travel_times(store.read(TAXI_TRIPS.name), store.read(TAXI_ZONE_LOOKUP.name), store.row_count(TAXI_ZONE_LOOKUP.name))
    store.write(TRAVEL_TIMES, times, rows_read=store.row_count(TAXI_TRIPS.name), source_version=store.version(TAXI_TRIPS.name))
    return store.read(TRAVEL_TIMES)


def missing_reading_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods without weather or without a county's air readings, how many of
    their hours were delivered but rejected, and the trips left without."""
    p = CleanPlatform(spark, data_dir)
    no_county = F.lit(None).cast("string").alias("county")
    weather, air = F.lit("weather").alias("source"), F.lit("air_quality").alias("source")

    def series(weather_rows: DataFrame, air_rows: DataFrame) -> DataFrame:
        return weather_rows.select(weather, no_county, "datetime").unionByName(air_rows.where("county IS NOT NULL").select(air, "county", "datetime"))

    counted = p.trips_with_county(how="left").groupBy("pu_county", hour_floor("pu_datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    both = F.array(F.struct(weather, no_county), F.struct(air, F.col("pu_county").alias("county")))
    trips = counted.select("hour", "trips", F.inline(both)).where("source = 'weather' OR county IS NOT NULL")
    return R.missing_periods(series(p.weather, p.air), series(p.weather_frames.conformed, p.air_frames.conformed), trips)


def reconcile_county_names(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Counties of zones and of air readings that agree but for their spelling,
    with the trips concerned. The integrated trips are stored with the readings
    that exact names miss."""
    store = load_tables(spark, data_dir, store or TableStore.fresh(spark, "county-names"), *(key for key, _ in SOURCES))
    trips, zones, air = (store.read(c.name) for c in (TAXI_TRIPS, TAXI_ZONE_LOOKUP, AIR_QUALITY))
    pairs = R.matching_counties(zones, air)
    # A reading is repeated for every zone county that it matches.
    bound = store.row_count(AIR_QUALITY.name) * max(pairs.count(), 1)
    store_integrated(store, build_integrated(store, air=R.readings_for_zone_counties(air, pairs), air_bound=bound))

    hours = enrich.with_pickup_county(trips, zones, store.row_count(TAXI_ZONE_LOOKUP.name)).groupBy(
        F.col("pu_county").alias("county"), hour_floor("pu_datetime").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    readings = enrich.one_reading_per_hour(air).where("measurement IS NOT NULL").select(F.col("county").alias("air_county"), "hour", F.lit(True).alias("read"))
    return (
        pairs.join(hours, "county", "left").join(readings, ["air_county", "hour"], "left")
        .groupBy("county", "air_county")
        .agg(
            F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
            F.coalesce(F.sum(F.when(F.col("read"), F.col("trips"))), F.lit(0)).alias("trips_with_reading"),
        )
    )


def update_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null shares and value distances between each update batch and the source
    it adds to, column by column, before any row is removed."""
    raw = RawTables(spark, data_dir)
    compared = (
        (TAXI_TRIPS, raw.trips(), raw.trip_updates(), {"pu_location_id", "do_location_id"}),
        (WEATHER, raw.weather(), raw.weather_updates(), {"coco"}),
        (AIR_QUALITY, raw.air_quality(), raw.air_quality_updates(), {"county"}),
    )
    return reduce(DataFrame.unionByName, (
        value_drift(conform(base, contract), conform(batch, contract), categories, contract.name)
        for contract, base, batch, categories in compared
    ))
