"""SQL restatements of the streaming jobs' final results, for DuckDB
cross-checks: once all input is processed each equals a batch answer."""

from citylake.plans.analytics_sql import CLEAN_TABLES

STREAM_INGEST_TRIPS_SQL = CLEAN_TABLES + "SELECT * FROM clean_trips"

STREAM_HOURLY_COUNTY_DEMAND_SQL = CLEAN_TABLES + """
SELECT z.county AS pu_county, date_trunc('hour', t.pu_datetime) AS window_start,
       date_trunc('hour', t.pu_datetime) + INTERVAL 1 HOUR AS window_end, count(*) AS trips
FROM clean_trips t LEFT JOIN clean_zones z ON z.location_id = t.pu_location_id
GROUP BY 1, 2, 3
"""

STREAM_RUN_FAILURES_SQL = """
SELECT table_name, count(*) AS failure_count
FROM (SELECT DISTINCT table_name, delta_version FROM load_runs WHERE validation_failures > 0)
GROUP BY 1
"""

STREAMING_SQL = {
    "stream_ingest_trips": STREAM_INGEST_TRIPS_SQL,
    "stream_hourly_county_demand": STREAM_HOURLY_COUNTY_DEMAND_SQL,
    "stream_run_failures": STREAM_RUN_FAILURES_SQL,
}
