"""The jobs of ``coverage`` restated as SQL over the raw sources, for
cross-checks with DuckDB.  Builds on the cleaning rules of ``analytics_sql``."""

from citylake.plans.analytics_sql import CLEAN_TABLES

ZONE_TRAVEL_TIMES_SQL = CLEAN_TABLES + """
, timed AS (
    SELECT pu_location_id, do_location_id, CAST(hour(pu_datetime) AS INTEGER) AS pu_hour, fare_amount,
           CAST(floor((epoch_us(do_datetime) - epoch_us(pu_datetime)) / 1000000) AS BIGINT) AS seconds
    FROM clean_trips
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY pu_location_id, do_location_id, pu_hour ORDER BY seconds) AS by_time,
           row_number() OVER (PARTITION BY pu_location_id, do_location_id, pu_hour ORDER BY fare_amount NULLS LAST) AS by_fare,
           count(*) OVER (PARTITION BY pu_location_id, do_location_id, pu_hour) AS n,
           count(fare_amount) OVER (PARTITION BY pu_location_id, do_location_id, pu_hour) AS fares
    FROM timed
)
SELECT r.pu_location_id, r.do_location_id, r.pu_hour, any_value(pz.zone) AS pu_zone, any_value(dz.zone) AS do_zone,
       count(*) AS trips, min(seconds) FILTER (WHERE 2 * by_time >= n) AS median_seconds,
       min(seconds) FILTER (WHERE 10 * by_time >= 9 * n) AS p90_seconds,
       min(fare_amount) FILTER (WHERE 2 * by_fare >= fares) AS median_fare
FROM ranked r
LEFT JOIN clean_zones pz ON pz.location_id = r.pu_location_id
LEFT JOIN clean_zones dz ON dz.location_id = r.do_location_id
GROUP BY 1, 2, 3
"""

MISSING_READING_PERIODS_SQL = CLEAN_TABLES + """
, readings AS (
    SELECT DISTINCT 'weather' AS source, CAST(NULL AS VARCHAR) AS county, date_trunc('hour', datetime) AS hour FROM clean_weather
    UNION ALL SELECT DISTINCT 'air_quality', county, date_trunc('hour', datetime) FROM clean_air
),
delivered AS (
    SELECT DISTINCT 'weather' AS source, CAST(NULL AS VARCHAR) AS county, datetime AS hour FROM conformed_weather
    UNION ALL SELECT DISTINCT 'air_quality', county_name, date_trunc('hour', try_strptime(date_local || ' ' || time_local, '%Y-%m-%d %H:%M')) FROM air_quality_hourly
),
gaps AS (
    SELECT source, county, hour + INTERVAL 1 HOUR AS first_hour, next - INTERVAL 1 HOUR AS last_hour
    FROM (SELECT *, lead(hour) OVER (PARTITION BY source, county ORDER BY hour) AS next FROM readings)
    WHERE next > hour + INTERVAL 1 HOUR
)
SELECT source, county, first_hour, last_hour, date_diff('hour', first_hour, last_hour) + 1 AS hours,
       (SELECT count(*) FROM delivered d WHERE d.source = g.source AND d.county IS NOT DISTINCT FROM g.county
          AND d.hour BETWEEN g.first_hour AND g.last_hour) AS rejected_hours,
       (SELECT count(*) FROM clean_trips t LEFT JOIN clean_zones z ON z.location_id = t.pu_location_id
        WHERE date_trunc('hour', t.pu_datetime) BETWEEN g.first_hour AND g.last_hour
          AND (g.source = 'weather' OR z.county = g.county)) AS trips
FROM gaps g
"""

COUNTY_PAIRS = CLEAN_TABLES + r"""
, pairs AS (
    SELECT z.county, a.air_county
    FROM (SELECT DISTINCT county, regexp_replace(lower(county), '[\s\-''.]', '', 'g') AS spelling FROM clean_zones) z
    FULL JOIN (SELECT DISTINCT county AS air_county, regexp_replace(lower(county), '[\s\-''.]', '', 'g') AS spelling FROM clean_air) a
    ON a.spelling = z.spelling
)
"""

RECONCILE_COUNTY_NAMES_SQL = COUNTY_PAIRS + """
SELECT p.county, p.air_county, count(t.pu_datetime) AS trips, count(a.measurement) AS trips_with_reading
FROM pairs p
LEFT JOIN (SELECT t.*, z.county FROM clean_trips t JOIN clean_zones z ON z.location_id = t.pu_location_id) t ON t.county = p.county
LEFT JOIN air_hourly a ON a.county = p.air_county AND a.hour = date_trunc('hour', t.pu_datetime)
GROUP BY 1, 2
"""

# The readings of the integrated trips once counties are matched by spelling.
RECONCILED_READINGS_SQL = COUNTY_PAIRS + """
SELECT t.pu_datetime, t.do_datetime, z.county AS pu_county,
       (SELECT first(a.measurement ORDER BY a.datetime, a.measurement NULLS LAST) FROM clean_air a JOIN pairs p ON p.air_county = a.county
        WHERE p.county = z.county AND date_trunc('hour', a.datetime) = date_trunc('hour', t.pu_datetime)) AS measurement
FROM clean_trips t LEFT JOIN clean_zones z ON z.location_id = t.pu_location_id
"""


def _whole(name: str) -> str:
    number = f"TRY_CAST({name} AS DOUBLE)"
    return f"CASE WHEN {number} = floor({number}) THEN CAST({number} AS INTEGER) END"


_COMPARED = [
    ("taxi_trips", "trip_records", "trip_updates", {
        "pu_location_id": "PULocationID", "do_location_id": "DOLocationID",
        "fare_amount": "CAST(fare_amount AS FLOAT)", "trip_distance": "CAST(trip_distance AS FLOAT)"}),
    ("weather", "weather_hourly", "weather_updates", {
        **{c: f"TRY_CAST({c} AS FLOAT)" for c in ("temp", "prcp", "snwd", "wspd")}, **{c: _whole(c) for c in ("rhum", "wdir", "cldc", "coco")}}),
    ("air_quality", "air_quality_hourly", "air_quality_updates", {
        "county": "county_name", "measurement": "TRY_CAST(sample_measurement AS FLOAT)"}),
]
_CELLS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {side} AS side, "
    + (f"CAST({value} AS VARCHAR) AS category, CAST(NULL AS DOUBLE) AS number" if column in ("pu_location_id", "do_location_id", "coco", "county")
       else f"CAST(NULL AS VARCHAR) AS category, CAST({value} AS DOUBLE) AS number")
    + f" FROM {source}"
    for table, base, batch, columns in _COMPARED for side, source in enumerate((base, batch)) for column, value in columns.items()
)

UPDATE_BATCH_DRIFT_SQL = f"""
WITH cells AS ({_CELLS}),
sizes AS (
    SELECT table_name, column_name,
           count(*) FILTER (WHERE side = 0) AS base_rows, count(*) FILTER (WHERE side = 1) AS batch_rows,
           count(coalesce(category, CAST(number AS VARCHAR))) FILTER (WHERE side = 0) AS base_filled,
           count(coalesce(category, CAST(number AS VARCHAR))) FILTER (WHERE side = 1) AS batch_filled
    FROM cells GROUP BY 1, 2
),
counts AS (
    SELECT table_name, column_name, category, number, count(*) FILTER (WHERE side = 0) AS base, count(*) FILTER (WHERE side = 1) AS batch
    FROM cells WHERE category IS NOT NULL OR number IS NOT NULL GROUP BY ALL
),
apart AS (
    SELECT table_name, column_name, category IS NOT NULL AS is_category,
           abs(base / nullif(base_filled, 0) - batch / nullif(batch_filled, 0)) AS single,
           abs(sum(base) OVER up / nullif(base_filled, 0) - sum(batch) OVER up / nullif(batch_filled, 0)) AS cumulated
    FROM counts JOIN sizes USING (table_name, column_name)
    WINDOW up AS (PARTITION BY table_name, column_name ORDER BY number ROWS UNBOUNDED PRECEDING)
),
distances AS (
    SELECT table_name, column_name, CASE WHEN any_value(is_category) THEN sum(single) / 2 ELSE max(cumulated) END AS distance
    FROM apart GROUP BY 1, 2
)
SELECT table_name, column_name, (base_rows - base_filled) / nullif(base_rows, 0) AS base_null_share,
       (batch_rows - batch_filled) / nullif(batch_rows, 0) AS batch_null_share, distance
FROM sizes LEFT JOIN distances USING (table_name, column_name)
"""

COVERAGE_SQL = {
    "zone_travel_times": ZONE_TRAVEL_TIMES_SQL,
    "missing_reading_periods": MISSING_READING_PERIODS_SQL,
    "reconcile_county_names": RECONCILE_COUNTY_NAMES_SQL,
    "update_batch_drift": UPDATE_BATCH_DRIFT_SQL,
}
