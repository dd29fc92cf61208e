"""The incremental-load, product and profile jobs restated as SQL over the raw
sources, for DuckDB cross-checks.  A merge is the clean table plus the valid
batch rows that no clean row equals (``IS NOT DISTINCT FROM`` on every base
column); an upsert is the batch survivor per key plus the clean rows whose
key the batch lacks."""

from citylake.plans.analytics_sql import (
    CLEAN_TABLES,
    COUNTY_TRIP_FLOW_SQL,
    DAILY_COUNTY_DEMAND_SQL,
    WEATHER_IMPACT_DEMAND_SQL,
    WEEK_DAY_DEMAND_SQL,
)


def _int(c: str) -> str:
    return f"CASE WHEN TRY_CAST({c} AS DOUBLE) = floor(TRY_CAST({c} AS DOUBLE)) THEN CAST(TRY_CAST({c} AS DOUBLE) AS INTEGER) END"


UPDATE_TABLES = CLEAN_TABLES + f"""
, trip_batch AS (
    SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS pu_datetime,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS do_datetime,
           CAST(PULocationID AS INTEGER) AS pu_location_id,
           CAST(DOLocationID AS INTEGER) AS do_location_id,
           CAST(fare_amount AS FLOAT) AS fare_amount,
           CAST(trip_distance AS FLOAT) AS trip_distance
    FROM trip_updates
),
trip_batch_flags AS (
    SELECT *, (pu_location_id IS NULL OR do_location_id IS NULL OR coalesce(fare_amount < 0, false)
               OR coalesce(trip_distance < 0, false) OR coalesce(pu_datetime > do_datetime, false)) AS bad
    FROM trip_batch
),
new_trips AS (
    SELECT b.pu_datetime, b.do_datetime, b.pu_location_id, b.do_location_id, b.fare_amount, b.trip_distance
    FROM trip_batch_flags b
    WHERE NOT b.bad AND NOT EXISTS (
        SELECT 1 FROM clean_trips t
        WHERE t.pu_datetime IS NOT DISTINCT FROM b.pu_datetime AND t.do_datetime IS NOT DISTINCT FROM b.do_datetime
          AND t.pu_location_id IS NOT DISTINCT FROM b.pu_location_id
          AND t.do_location_id IS NOT DISTINCT FROM b.do_location_id
          AND t.fare_amount IS NOT DISTINCT FROM b.fare_amount
          AND t.trip_distance IS NOT DISTINCT FROM b.trip_distance)
),
weather_batch AS (
    SELECT try_strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS datetime,
           TRY_CAST(temp AS FLOAT) AS temp, {_int('rhum')} AS rhum, TRY_CAST(prcp AS FLOAT) AS prcp,
           TRY_CAST(snwd AS FLOAT) AS snwd, {_int('wdir')} AS wdir, TRY_CAST(wspd AS FLOAT) AS wspd,
           {_int('cldc')} AS cldc, {_int('coco')} AS coco, {_int('humidity')} AS humidity
    FROM weather_updates
),
weather_batch_flags AS (
    SELECT *, (datetime IS NULL OR coalesce(rhum NOT BETWEEN 0 AND 100, false) OR coalesce(prcp < 0, false)
               OR coalesce(snwd < 0, false) OR coalesce(wdir NOT BETWEEN 0 AND 360, false)
               OR coalesce(wspd < 0, false) OR coalesce(cldc NOT BETWEEN 0 AND 100, false)) AS bad
    FROM weather_batch
),
new_weather AS (
    SELECT b.datetime, b.temp, b.rhum, b.prcp, b.snwd, b.wdir, b.wspd, b.cldc, b.coco, b.humidity
    FROM weather_batch_flags b
    WHERE NOT b.bad AND NOT EXISTS (
        SELECT 1 FROM clean_weather w
        WHERE w.datetime IS NOT DISTINCT FROM b.datetime AND w.temp IS NOT DISTINCT FROM b.temp
          AND w.rhum IS NOT DISTINCT FROM b.rhum AND w.prcp IS NOT DISTINCT FROM b.prcp
          AND w.snwd IS NOT DISTINCT FROM b.snwd AND w.wdir IS NOT DISTINCT FROM b.wdir
          AND w.wspd IS NOT DISTINCT FROM b.wspd AND w.cldc IS NOT DISTINCT FROM b.cldc
          AND w.coco IS NOT DISTINCT FROM b.coco)
),
air_batch AS (
    SELECT county_name AS county,
           try_strptime(date_local || ' ' || time_local, '%Y-%m-%d %H:%M') AS datetime,
           TRY_CAST(sample_measurement AS FLOAT) AS measurement,
           TRY_CAST(aqi AS FLOAT) AS aqi
    FROM air_quality_updates
),
air_batch_flags AS (
    SELECT *, (county IS NULL OR datetime IS NULL OR coalesce(measurement < 0, false)) AS bad FROM air_batch
),
new_air AS (
    SELECT b.county, b.datetime, b.measurement, b.aqi
    FROM air_batch_flags b
    WHERE NOT b.bad AND NOT EXISTS (
        SELECT 1 FROM clean_air a
        WHERE a.county IS NOT DISTINCT FROM b.county AND a.datetime IS NOT DISTINCT FROM b.datetime
          AND a.measurement IS NOT DISTINCT FROM b.measurement)
)
"""

APPLY_TRIP_UPDATES_SQL = UPDATE_TABLES + "SELECT * FROM clean_trips UNION ALL SELECT * FROM new_trips"

APPLY_WEATHER_UPDATES_SQL = UPDATE_TABLES + """
SELECT *, CAST(NULL AS INTEGER) AS humidity FROM clean_weather UNION ALL SELECT * FROM new_weather
"""

APPLY_AIR_QUALITY_UPDATES_SQL = UPDATE_TABLES + """
SELECT *, CAST(NULL AS FLOAT) AS aqi FROM clean_air UNION ALL SELECT * FROM new_air
"""

APPLY_ALL_UPDATES_SQL = UPDATE_TABLES + """
SELECT 'taxi_trips' AS table_name, (SELECT count(*) FROM trip_batch) AS processed_records,
       (SELECT count(*) FROM new_trips) AS inserted_records,
       (SELECT count(*) FROM trip_batch) - (SELECT count(*) FROM new_trips) AS rejected_records,
       (SELECT count(*) FILTER (WHERE bad) FROM trip_batch_flags) AS validation_failures,
       CAST(0 AS BIGINT) AS schema_version
UNION ALL
SELECT 'weather', (SELECT count(*) FROM weather_batch), (SELECT count(*) FROM new_weather),
       (SELECT count(*) FROM weather_batch) - (SELECT count(*) FROM new_weather),
       (SELECT count(*) FILTER (WHERE bad) FROM weather_batch_flags), 1
UNION ALL
SELECT 'air_quality', (SELECT count(*) FROM air_batch), (SELECT count(*) FROM new_air),
       (SELECT count(*) FROM air_batch) - (SELECT count(*) FROM new_air),
       (SELECT count(*) FILTER (WHERE bad) FROM air_batch_flags), 1
"""

UPSERT_WEATHER_BY_KEY_SQL = UPDATE_TABLES + """
, batch_best AS (
    SELECT datetime, temp, rhum, prcp, snwd, wdir, wspd, cldc, coco, humidity FROM (
        SELECT *, row_number() OVER (
            PARTITION BY datetime
            ORDER BY temp NULLS LAST, rhum NULLS LAST, prcp NULLS LAST, snwd NULLS LAST, wdir NULLS LAST,
                     wspd NULLS LAST, cldc NULLS LAST, coco NULLS LAST, humidity NULLS LAST) AS rn
        FROM weather_batch_flags WHERE NOT bad)
    WHERE rn = 1
)
SELECT * FROM batch_best
UNION ALL
SELECT w.*, CAST(NULL AS INTEGER) AS humidity FROM clean_weather w
WHERE w.datetime NOT IN (SELECT datetime FROM batch_best)
"""

UPSERT_AIR_QUALITY_BY_KEY_SQL = UPDATE_TABLES + """
, batch_best AS (
    SELECT county, datetime, measurement, aqi FROM (
        SELECT *, row_number() OVER (PARTITION BY county, datetime
                                     ORDER BY measurement NULLS LAST, aqi NULLS LAST) AS rn
        FROM air_batch_flags WHERE NOT bad)
    WHERE rn = 1
)
SELECT * FROM batch_best
UNION ALL
SELECT a.*, CAST(NULL AS FLOAT) AS aqi FROM clean_air a
WHERE NOT EXISTS (SELECT 1 FROM batch_best b WHERE b.county = a.county AND b.datetime = a.datetime)
"""

VALIDATE_UPDATE_BATCHES_SQL = UPDATE_TABLES + """
, checks AS (
    SELECT 'taxi_trips' AS table_name, 'not_null:pu_datetime' AS check_name, count(*) FILTER (WHERE pu_datetime IS NULL) AS rows FROM trip_batch
    UNION ALL SELECT 'taxi_trips', 'not_null:do_datetime', count(*) FILTER (WHERE do_datetime IS NULL) FROM trip_batch
    UNION ALL SELECT 'taxi_trips', 'not_null:pu_location_id', count(*) FILTER (WHERE pu_location_id IS NULL) FROM trip_batch
    UNION ALL SELECT 'taxi_trips', 'not_null:do_location_id', count(*) FILTER (WHERE do_location_id IS NULL) FROM trip_batch
    UNION ALL SELECT 'taxi_trips', 'rule:fare_amount', count(*) FILTER (WHERE fare_amount < 0) FROM trip_batch
    UNION ALL SELECT 'taxi_trips', 'rule:trip_distance', count(*) FILTER (WHERE trip_distance < 0) FROM trip_batch
    UNION ALL SELECT 'taxi_trips', 'row_rule', count(*) FILTER (WHERE pu_datetime > do_datetime) FROM trip_batch
    UNION ALL SELECT 'taxi_trips', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM trip_batch
    UNION ALL SELECT 'weather', 'not_null:datetime', count(*) FILTER (WHERE datetime IS NULL) FROM weather_batch
    UNION ALL SELECT 'weather', 'rule:rhum', count(*) FILTER (WHERE rhum NOT BETWEEN 0 AND 100) FROM weather_batch
    UNION ALL SELECT 'weather', 'rule:prcp', count(*) FILTER (WHERE prcp < 0) FROM weather_batch
    UNION ALL SELECT 'weather', 'rule:snwd', count(*) FILTER (WHERE snwd < 0) FROM weather_batch
    UNION ALL SELECT 'weather', 'rule:wdir', count(*) FILTER (WHERE wdir NOT BETWEEN 0 AND 360) FROM weather_batch
    UNION ALL SELECT 'weather', 'rule:wspd', count(*) FILTER (WHERE wspd < 0) FROM weather_batch
    UNION ALL SELECT 'weather', 'rule:cldc', count(*) FILTER (WHERE cldc NOT BETWEEN 0 AND 100) FROM weather_batch
    UNION ALL SELECT 'weather', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM weather_batch
    UNION ALL SELECT 'air_quality', 'not_null:county', count(*) FILTER (WHERE county IS NULL) FROM air_batch
    UNION ALL SELECT 'air_quality', 'not_null:datetime', count(*) FILTER (WHERE datetime IS NULL) FROM air_batch
    UNION ALL SELECT 'air_quality', 'rule:measurement', count(*) FILTER (WHERE measurement < 0) FROM air_batch
    UNION ALL SELECT 'air_quality', 'empty', CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM air_batch
)
SELECT table_name, check_name, CAST(rows AS BIGINT) AS rows FROM checks WHERE rows > 0
"""


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


PUBLISH_DATA_PRODUCTS_SQL = f"""
SELECT 'daily_county_demand' AS product_name, {_count_of(DAILY_COUNTY_DEMAND_SQL)} AS row_count,
       '1.1.0' AS schema_version, 'trip_date' AS partition_column
UNION ALL SELECT 'weather_impact_demand', {_count_of(WEATHER_IMPACT_DEMAND_SQL)}, '1.0.0', NULL
UNION ALL SELECT 'week_day_demand', {_count_of(WEEK_DAY_DEMAND_SQL)}, '1.0.0', NULL
UNION ALL SELECT 'county_trip_flow', {_count_of(COUNTY_TRIP_FLOW_SQL)}, '1.0.0', NULL
"""

REFRESH_STALE_PRODUCTS_SQL = """
SELECT * FROM (VALUES ('daily_county_demand', 'built'), ('weather_impact_demand', 'built'),
                      ('week_day_demand', 'built'), ('county_trip_flow', 'built')) AS t(product_name, action)
"""

UPDATES_SQL = {
    "apply_trip_updates": APPLY_TRIP_UPDATES_SQL,
    "apply_weather_updates": APPLY_WEATHER_UPDATES_SQL,
    "apply_air_quality_updates": APPLY_AIR_QUALITY_UPDATES_SQL,
    "apply_all_updates": APPLY_ALL_UPDATES_SQL,
    "upsert_weather_by_key": UPSERT_WEATHER_BY_KEY_SQL,
    "upsert_air_quality_by_key": UPSERT_AIR_QUALITY_BY_KEY_SQL,
    "validate_update_batches": VALIDATE_UPDATE_BATCHES_SQL,
}

PRODUCTS_SQL = {
    "publish_data_products": PUBLISH_DATA_PRODUCTS_SQL,
    "refresh_stale_products": REFRESH_STALE_PRODUCTS_SQL,
}


REFRESH_AFTER_UPDATES_SQL = UPDATE_TABLES + """
, merged_weather AS (
    SELECT datetime, temp, rhum, prcp, snwd, wdir, wspd, cldc, coco, humidity FROM (
        SELECT *, row_number() OVER (
            PARTITION BY datetime
            ORDER BY origin DESC, temp NULLS LAST, rhum NULLS LAST, prcp NULLS LAST, snwd NULLS LAST,
                     wdir NULLS LAST, wspd NULLS LAST, cldc NULLS LAST, coco NULLS LAST, humidity NULLS LAST) AS rn
        FROM (SELECT *, CAST(NULL AS INTEGER) AS humidity, 0 AS origin FROM clean_weather
              UNION ALL SELECT *, 1 AS origin FROM new_weather))
    WHERE rn = 1
),
merged_air AS (
    SELECT county, datetime, measurement, aqi FROM (
        SELECT *, row_number() OVER (PARTITION BY county, datetime
                                     ORDER BY origin DESC, measurement NULLS LAST, aqi NULLS LAST) AS rn
        FROM (SELECT *, CAST(NULL AS FLOAT) AS aqi, 0 AS origin FROM clean_air
              UNION ALL SELECT *, 1 AS origin FROM new_air))
    WHERE rn = 1
),
merged_air_hourly AS (
    SELECT county, hour, measurement, aqi FROM (
        SELECT county, date_trunc('hour', datetime) AS hour, measurement, aqi,
               row_number() OVER (PARTITION BY county, date_trunc('hour', datetime)
                                  ORDER BY datetime, measurement NULLS LAST, aqi NULLS LAST) AS rn
        FROM merged_air)
    WHERE rn = 1
),
merged_trips AS (SELECT * FROM clean_trips UNION ALL SELECT * FROM new_trips)
SELECT t.pu_datetime, t.do_datetime, t.fare_amount, t.trip_distance,
       pz.zone AS pu_zone, pz.county AS pu_county, dz.zone AS do_zone, dz.county AS do_county,
       a.measurement, w.temp, w.rhum, w.prcp, w.snwd, w.wdir, w.wspd, w.cldc, w.coco, a.aqi, w.humidity
FROM merged_trips t
LEFT JOIN clean_zones pz ON pz.location_id = t.pu_location_id
LEFT JOIN clean_zones dz ON dz.location_id = t.do_location_id
LEFT JOIN merged_air_hourly a ON a.county = pz.county AND a.hour = date_trunc('hour', t.pu_datetime)
LEFT JOIN merged_weather w ON w.datetime = date_trunc('hour', t.pu_datetime)
"""

UPDATES_SQL["refresh_after_updates"] = REFRESH_AFTER_UPDATES_SQL
