"""The loading jobs restated as SQL over the raw sources, for cross-checks
with DuckDB.  Builds on the cleaning rules of ``analytics_sql``."""

from citylake.plans.analytics_sql import CLEAN_TABLES

INGEST_TAXI_TRIPS_SQL = CLEAN_TABLES + "SELECT * FROM clean_trips"
INGEST_ZONE_LOOKUP_SQL = CLEAN_TABLES + "SELECT * FROM clean_zones"
INGEST_WEATHER_SQL = CLEAN_TABLES + "SELECT * FROM clean_weather"
INGEST_AIR_QUALITY_SQL = CLEAN_TABLES + "SELECT * FROM clean_air"
BUILD_INTEGRATED_TRIPS_SQL = CLEAN_TABLES + "SELECT * FROM integrated"

BUILD_PLATFORM_SQL = CLEAN_TABLES + """
, counts AS (
    SELECT 'taxi_trips' AS table_name, (SELECT count(*) FROM trip_records) AS raw_rows,
           (SELECT count(*) FROM clean_trips) AS rows_written
    UNION ALL
    SELECT 'taxi_zone_lookup', (SELECT count(*) FROM zone_lookup), (SELECT count(*) FROM clean_zones)
    UNION ALL
    SELECT 'weather', (SELECT count(*) FROM weather_hourly), (SELECT count(*) FROM clean_weather)
    UNION ALL
    SELECT 'air_quality', (SELECT count(*) FROM air_quality_hourly), (SELECT count(*) FROM clean_air)
    UNION ALL
    SELECT 'integrated_taxi_trips', (SELECT count(*) FROM clean_trips), (SELECT count(*) FROM integrated)
)
SELECT table_name, raw_rows, rows_written, raw_rows - rows_written AS rows_removed FROM counts
"""

CONTRACT_VALIDATION_REPORT_SQL = CLEAN_TABLES + """
, issues AS (
    SELECT 'taxi_trips' AS table_name, 'pu_datetime' AS column_name,
           count(*) FILTER (WHERE pu_datetime IS NULL) AS rows FROM conformed_trips
    UNION ALL SELECT 'taxi_trips', 'do_datetime', count(*) FILTER (WHERE do_datetime IS NULL) FROM conformed_trips
    UNION ALL SELECT 'taxi_zone_lookup', 'location_id', count(*) FILTER (WHERE LocationID IS NULL) FROM zone_lookup
    UNION ALL SELECT 'taxi_zone_lookup', 'county', count(*) FILTER (WHERE Borough IS NULL) FROM zone_lookup
    UNION ALL SELECT 'taxi_zone_lookup', 'zone', count(*) FILTER (WHERE Zone IS NULL) FROM zone_lookup
    UNION ALL SELECT 'weather', 'datetime', count(*) FILTER (WHERE datetime IS NULL) FROM conformed_weather
    UNION ALL SELECT 'air_quality', 'county', count(*) FILTER (WHERE county_name IS NULL) FROM air_quality_hourly
    UNION ALL SELECT 'air_quality', 'datetime',
        count(*) FILTER (WHERE try_strptime(date_local || ' ' || time_local, '%Y-%m-%d %H:%M') IS NULL)
        FROM air_quality_hourly
),
empties AS (
    SELECT 'taxi_trips' AS table_name, count(*) AS n FROM trip_records
    UNION ALL SELECT 'taxi_zone_lookup', count(*) FROM zone_lookup
    UNION ALL SELECT 'weather', count(*) FROM weather_hourly
    UNION ALL SELECT 'air_quality', count(*) FROM air_quality_hourly
)
SELECT table_name, column_name, 'null_in_required' AS issue, rows FROM issues WHERE rows > 0
UNION ALL
SELECT table_name, CAST(NULL AS VARCHAR), 'empty', CAST(0 AS BIGINT) FROM empties WHERE n = 0
"""

INGEST_SQL = {
    "ingest_taxi_trips": INGEST_TAXI_TRIPS_SQL,
    "ingest_zone_lookup": INGEST_ZONE_LOOKUP_SQL,
    "ingest_weather": INGEST_WEATHER_SQL,
    "ingest_air_quality": INGEST_AIR_QUALITY_SQL,
    "build_integrated_trips": BUILD_INTEGRATED_TRIPS_SQL,
    "build_platform": BUILD_PLATFORM_SQL,
    "contract_validation_report": CONTRACT_VALIDATION_REPORT_SQL,
}

PARTITION_TRIPS_BY_DATE_SQL = CLEAN_TABLES + "SELECT *, CAST(pu_datetime AS DATE) AS pu_date FROM clean_trips"
PARTITION_TRIPS_BY_COUNTY_SQL = CLEAN_TABLES + """
SELECT t.pu_datetime, t.do_datetime, t.pu_location_id, t.do_location_id, t.fare_amount, z.county AS pu_county
FROM clean_trips t JOIN clean_zones z ON z.location_id = t.pu_location_id
"""
EXPORT_WEATHER_CSV_SQL = CLEAN_TABLES + "SELECT * FROM clean_weather"
EXPORT_TRIP_BATCH_PARQUET_SQL = "SELECT * FROM trip_updates"

LAYOUT_SQL = {
    "partition_trips_by_date": PARTITION_TRIPS_BY_DATE_SQL,
    "partition_trips_by_county": PARTITION_TRIPS_BY_COUNTY_SQL,
    "export_weather_csv": EXPORT_WEATHER_CSV_SQL,
    "export_trip_batch_parquet": EXPORT_TRIP_BATCH_PARQUET_SQL,
}
