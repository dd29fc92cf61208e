"""The analytic jobs restated as plain SQL over the raw sources, for checking
the Spark plans against an independent engine (DuckDB).

Each constant is a complete query over views named after the raw tables
(``trip_records``, ``zone_lookup``, ``weather_hourly``,
``air_quality_hourly``).  The shared ``WITH`` clause states the cleaning
rules a second time in SQL: typed columns, rule filters, and one survivor
per key by window ranking.
"""

CLEAN_TABLES = """
WITH conformed_trips AS (
    SELECT CAST(tpep_pickup_datetime AS TIMESTAMP) AS pu_datetime,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS do_datetime,
           CAST(PULocationID AS INTEGER) AS pu_location_id,
           CAST(DOLocationID AS INTEGER) AS do_location_id,
           CAST(fare_amount AS FLOAT) AS fare_amount,
           CAST(trip_distance AS FLOAT) AS trip_distance
    FROM trip_records
),
passed_trips AS (
    SELECT * FROM conformed_trips
    WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
      AND NOT coalesce(fare_amount < 0, false)
      AND NOT coalesce(trip_distance < 0, false)
      AND NOT coalesce(pu_datetime > do_datetime, false)
),
clean_trips AS (
    SELECT pu_datetime, do_datetime, pu_location_id, do_location_id, fare_amount, trip_distance
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY pu_datetime, do_datetime, pu_location_id, do_location_id
            ORDER BY fare_amount ASC NULLS LAST, trip_distance ASC NULLS LAST) AS rn
        FROM passed_trips)
    WHERE rn = 1
),
clean_zones AS (
    SELECT location_id, county, zone FROM (
        SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS county, Zone AS zone,
               row_number() OVER (PARTITION BY CAST(LocationID AS INTEGER)
                                  ORDER BY Borough ASC NULLS LAST, Zone ASC NULLS LAST) AS rn
        FROM zone_lookup
        WHERE LocationID IS NOT NULL AND Borough IS NOT NULL)
    WHERE rn = 1
),
conformed_weather AS (
    SELECT try_strptime(year || '-' || month || '-' || day || ' ' || hour, '%Y-%m-%d %H') AS datetime,
           TRY_CAST(temp AS FLOAT) AS temp,
           CASE WHEN TRY_CAST(rhum AS DOUBLE) = floor(TRY_CAST(rhum AS DOUBLE)) THEN CAST(TRY_CAST(rhum AS DOUBLE) AS INTEGER) END AS rhum,
           TRY_CAST(prcp AS FLOAT) AS prcp,
           TRY_CAST(snwd AS FLOAT) AS snwd,
           CASE WHEN TRY_CAST(wdir AS DOUBLE) = floor(TRY_CAST(wdir AS DOUBLE)) THEN CAST(TRY_CAST(wdir AS DOUBLE) AS INTEGER) END AS wdir,
           TRY_CAST(wspd AS FLOAT) AS wspd,
           CASE WHEN TRY_CAST(cldc AS DOUBLE) = floor(TRY_CAST(cldc AS DOUBLE)) THEN CAST(TRY_CAST(cldc AS DOUBLE) AS INTEGER) END AS cldc,
           CASE WHEN TRY_CAST(coco AS DOUBLE) = floor(TRY_CAST(coco AS DOUBLE)) THEN CAST(TRY_CAST(coco AS DOUBLE) AS INTEGER) END AS coco
    FROM weather_hourly
),
clean_weather AS (
    SELECT datetime, temp, rhum, prcp, snwd, wdir, wspd, cldc, coco FROM (
        SELECT *, row_number() OVER (
            PARTITION BY datetime
            ORDER BY temp NULLS LAST, rhum NULLS LAST, prcp NULLS LAST, snwd NULLS LAST,
                     wdir NULLS LAST, wspd NULLS LAST, cldc NULLS LAST, coco NULLS LAST) AS rn
        FROM conformed_weather
        WHERE datetime IS NOT NULL
          AND NOT coalesce(rhum NOT BETWEEN 0 AND 100, false)
          AND NOT coalesce(prcp < 0, false)
          AND NOT coalesce(snwd < 0, false)
          AND NOT coalesce(wdir NOT BETWEEN 0 AND 360, false)
          AND NOT coalesce(wspd < 0, false)
          AND NOT coalesce(cldc NOT BETWEEN 0 AND 100, false))
    WHERE rn = 1
),
clean_air AS (
    SELECT county, datetime, measurement FROM (
        SELECT *, row_number() OVER (PARTITION BY county, datetime ORDER BY measurement NULLS LAST) AS rn
        FROM (SELECT county_name AS county,
                     try_strptime(date_local || ' ' || time_local, '%Y-%m-%d %H:%M') AS datetime,
                     TRY_CAST(sample_measurement AS FLOAT) AS measurement
              FROM air_quality_hourly)
        WHERE county IS NOT NULL AND datetime IS NOT NULL AND NOT coalesce(measurement < 0, false))
    WHERE rn = 1
),
air_hourly AS (
    SELECT county, hour, measurement FROM (
        SELECT county, date_trunc('hour', datetime) AS hour, measurement,
               row_number() OVER (PARTITION BY county, date_trunc('hour', datetime)
                                  ORDER BY datetime, measurement NULLS LAST) AS rn
        FROM clean_air)
    WHERE rn = 1
),
weather_conditions AS (
    SELECT datetime,
           CASE WHEN prcp > 3 THEN 'rain' WHEN temp > 25 THEN 'heatwave' WHEN temp < 0 THEN 'cold'
                WHEN rhum > 65 THEN 'humid' WHEN rhum < 25 THEN 'dry' WHEN wspd > 8 THEN 'stormy'
                ELSE 'moderate' END AS weather_cond
    FROM clean_weather
),
integrated AS (
    SELECT t.pu_datetime, t.do_datetime, t.fare_amount, t.trip_distance,
           pz.zone AS pu_zone, pz.county AS pu_county, dz.zone AS do_zone, dz.county AS do_county,
           a.measurement, w.temp, w.rhum, w.prcp, w.snwd, w.wdir, w.wspd, w.cldc, w.coco
    FROM clean_trips t
    LEFT JOIN clean_zones pz ON pz.location_id = t.pu_location_id
    LEFT JOIN clean_zones dz ON dz.location_id = t.do_location_id
    LEFT JOIN air_hourly a ON a.county = pz.county AND a.hour = date_trunc('hour', t.pu_datetime)
    LEFT JOIN clean_weather w ON w.datetime = date_trunc('hour', t.pu_datetime)
)
"""

CLASSIFY_WEATHER_HOURS_SQL = CLEAN_TABLES + "SELECT datetime, weather_cond FROM weather_conditions"

ZONE_MONTH_DEMAND_SQL = CLEAN_TABLES + """
SELECT pu_zone, CAST(month(pu_datetime) AS INTEGER) AS month, count(*) AS row_count
FROM integrated GROUP BY 1, 2
"""

ZONE_MONTH_DEMAND_BASE_SQL = CLEAN_TABLES + """
SELECT z.zone AS pu_zone, CAST(month(t.pu_datetime) AS INTEGER) AS month, count(*) AS row_count
FROM clean_trips t LEFT JOIN clean_zones z ON z.location_id = t.pu_location_id
GROUP BY 1, 2
"""

ZONE_DRILLDOWN_SQL = CLEAN_TABLES + """
SELECT pu_zone, month, row_count, CAST(sum(row_count) OVER () AS BIGINT) AS zone_total
FROM (SELECT pu_zone, CAST(month(pu_datetime) AS INTEGER) AS month, count(*) AS row_count
      FROM integrated WHERE pu_zone = 'Portside International Airport' GROUP BY 1, 2)
ORDER BY month
"""

DISTANCE_BY_RAIN_SQL = CLEAN_TABLES + """
SELECT CASE WHEN prcp > 0 THEN 'greater_than_0' ELSE 'zero_or_null' END AS column_group,
       count(*) AS cnt, avg(CAST(trip_distance AS DOUBLE)) AS avg_trip_distance
FROM integrated GROUP BY 1
"""

DISTANCE_BY_RAIN_BASE_SQL = CLEAN_TABLES + """
SELECT CASE WHEN w.prcp > 0 THEN 'greater_than_0' ELSE 'zero_or_null' END AS column_group,
       count(*) AS cnt, avg(CAST(t.trip_distance AS DOUBLE)) AS avg_trip_distance
FROM clean_trips t LEFT JOIN clean_weather w ON w.datetime = date_trunc('hour', t.pu_datetime)
GROUP BY 1
"""

PRECIPITATION_RANGE_SQL = CLEAN_TABLES + "SELECT max(prcp) AS max_prcp, min(prcp) AS min_prcp FROM integrated"

DISTANCE_BY_PRECIP_BUCKET_SQL = CLEAN_TABLES + """
SELECT CAST(floor(prcp) AS BIGINT) AS prcp_interval, count(*) AS cnt,
       avg(CAST(trip_distance AS DOUBLE)) AS avg_trip_distance
FROM integrated GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

COUNT_UNMATCHED_COUNTY_SQL = CLEAN_TABLES + """
SELECT CAST(count(*) FILTER (WHERE pu_county IS NULL) AS BIGINT) AS rows FROM integrated
"""

TRIPS_BY_AIR_QUALITY_SQL = CLEAN_TABLES + """
SELECT measurement, count(pu_county) AS trips FROM integrated
WHERE measurement IS NOT NULL GROUP BY 1 ORDER BY 1
"""

TRIPS_BY_AIR_QUALITY_BASE_SQL = CLEAN_TABLES + """
, latest_air AS (
    SELECT county, hour, measurement FROM (
        SELECT county, date_trunc('hour', datetime) AS hour, measurement,
               row_number() OVER (PARTITION BY county, date_trunc('hour', datetime)
                                  ORDER BY datetime DESC, measurement DESC NULLS LAST) AS rn
        FROM clean_air)
    WHERE rn = 1
)
SELECT a.measurement, count(*) AS trips
FROM clean_trips t
JOIN clean_zones z ON z.location_id = t.pu_location_id
LEFT JOIN latest_air a ON a.county = z.county AND a.hour = date_trunc('hour', t.pu_datetime)
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

WEATHER_DEMAND_BASE_SQL = CLEAN_TABLES + """
, hourly AS (
    SELECT z.county, date_trunc('hour', t.pu_datetime) AS hour, count(*) AS trips
    FROM clean_trips t JOIN clean_zones z ON z.location_id = t.pu_location_id
    GROUP BY 1, 2
)
SELECT county, weather_cond, count(*) AS weather_hours,
       ((200 * sum(trips) + count(*)) // (2 * count(*))) / 100.0::DOUBLE AS trips_per_hour
FROM hourly h JOIN weather_conditions w ON w.datetime = h.hour
GROUP BY 1, 2 ORDER BY county, trips_per_hour
"""

WEEKDAY_HOUR_DEMAND_SQL = CLEAN_TABLES + """
SELECT strftime(pu_datetime, '%a') AS day, CAST(hour(pu_datetime) AS INTEGER) AS hour, count(*) AS trips
FROM integrated GROUP BY 1, 2 ORDER BY day, trips DESC, hour
"""

MONTHLY_DEMAND_SQL = CLEAN_TABLES + """
SELECT strftime(pu_datetime, '%b') AS month, count(*) AS trips FROM integrated GROUP BY 1 ORDER BY 1
"""

TRIPS_BY_COUNTY_SQL = CLEAN_TABLES + """
SELECT z.county, count(*) AS row_count
FROM clean_trips t JOIN clean_zones z ON z.location_id = t.pu_location_id
GROUP BY 1 ORDER BY row_count DESC, county
"""

DAILY_AVG_DURATION_SQL = CLEAN_TABLES + """
SELECT CAST(pu_datetime AS DATE) AS trip_date,
       avg(date_sub('second', pu_datetime, do_datetime)) AS avg_trip_seconds
FROM clean_trips WHERE do_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""

AVG_FARE_BY_COUNTY_SQL = CLEAN_TABLES + """
SELECT z.county, avg(CAST(t.fare_amount AS DOUBLE)) AS avg_fare_amount
FROM clean_trips t JOIN clean_zones z ON z.location_id = t.pu_location_id
GROUP BY 1
"""

DESCRIBE_INTEGRATED_SQL = CLEAN_TABLES + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min,
       CAST(max({c}) AS DOUBLE) AS max FROM integrated
"""
    for c in ("fare_amount", "trip_distance", "measurement", "temp", "rhum", "prcp", "snwd",
              "wdir", "wspd", "cldc", "coco")
)

DAILY_COUNTY_DEMAND_SQL = CLEAN_TABLES + """
SELECT CAST(pu_datetime AS DATE) AS trip_date, pu_county, count(*) AS total_trips
FROM integrated WHERE pu_county IS NOT NULL GROUP BY 1, 2
"""

WEATHER_IMPACT_DEMAND_SQL = CLEAN_TABLES + """
, labelled AS (
    SELECT CASE WHEN prcp > 3 THEN 'rain' WHEN temp > 25 THEN 'heatwave' WHEN temp < 0 THEN 'cold'
                WHEN rhum > 65 THEN 'humid' WHEN rhum < 25 THEN 'dry' WHEN wspd > 8 THEN 'stormy'
                ELSE 'moderate' END AS weather_cond,
           pu_county, date_trunc('hour', pu_datetime) AS hour
    FROM integrated WHERE pu_county IS NOT NULL
)
SELECT weather_cond, pu_county, count(*) AS trips, count(DISTINCT hour) AS weather_hours,
       ((200 * count(*) + count(DISTINCT hour)) // (2 * count(DISTINCT hour))) / 100.0::DOUBLE AS trips_per_hour
FROM labelled GROUP BY 1, 2
"""

WEEK_DAY_DEMAND_SQL = CLEAN_TABLES + """
SELECT strftime(pu_datetime, '%a') AS day, count(*) AS trips FROM integrated GROUP BY 1 ORDER BY trips, day
"""

COUNTY_TRIP_FLOW_SQL = CLEAN_TABLES + """
, moves AS (
    SELECT pu_county, do_county FROM integrated
    WHERE pu_county IS NOT NULL AND do_county IS NOT NULL AND pu_county <> do_county
),
exits AS (SELECT pu_county AS county, count(*) AS n FROM moves GROUP BY 1),
entries AS (SELECT do_county AS county, count(*) AS n FROM moves GROUP BY 1)
SELECT coalesce(x.county, e.county) AS county, coalesce(x.n, 0) AS exits, coalesce(e.n, 0) AS entries,
       coalesce(x.n, 0) - coalesce(e.n, 0) AS net
FROM exits x FULL OUTER JOIN entries e ON x.county = e.county
ORDER BY net, county
"""

COUNTY_HOUR_CONDITIONS_SQL = CLEAN_TABLES + """
SELECT i.pu_county, date_trunc('hour', i.pu_datetime) AS pickup_hour, count(*) AS trips,
       avg(CAST(i.fare_amount AS DOUBLE)) AS avg_fare, avg(CAST(i.trip_distance AS DOUBLE)) AS avg_distance,
       max(CASE WHEN prcp > 3 THEN 'rain' WHEN temp > 25 THEN 'heatwave' WHEN temp < 0 THEN 'cold'
                WHEN rhum > 65 THEN 'humid' WHEN rhum < 25 THEN 'dry' WHEN wspd > 8 THEN 'stormy'
                ELSE 'moderate' END) AS weather_cond,
       max(i.measurement) AS measurement
FROM integrated i WHERE i.pu_county IS NOT NULL GROUP BY 1, 2
"""

RECONCILE_ROW_COUNTS_SQL = CLEAN_TABLES + """
SELECT 'taxi_trips' AS table_name, count(*) AS row_count FROM clean_trips
UNION ALL
SELECT 'integrated_taxi_trips', count(*) FROM integrated
"""

TRIP_RULE_VIOLATIONS_SQL = CLEAN_TABLES + """
SELECT * FROM (
    SELECT *, CASE WHEN pu_location_id IS NULL THEN 'null_pu_location'
                   WHEN do_location_id IS NULL THEN 'null_do_location'
                   WHEN fare_amount < 0 THEN 'negative_fare'
                   WHEN trip_distance < 0 THEN 'negative_distance'
                   WHEN pu_datetime > do_datetime THEN 'dropoff_before_pickup' END AS reason
    FROM conformed_trips)
WHERE reason IS NOT NULL
"""

DUPLICATE_TRIP_KEYS_SQL = CLEAN_TABLES + """
SELECT pu_datetime, do_datetime, pu_location_id, do_location_id, count(*) AS count
FROM passed_trips GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

DUPLICATE_AIR_KEYS_SQL = CLEAN_TABLES + """
SELECT county, datetime, count(*) AS count, count(DISTINCT measurement) AS distinct_values,
       min(measurement) AS min_measurement, max(measurement) AS max_measurement
FROM (SELECT county_name AS county,
             try_strptime(date_local || ' ' || time_local, '%Y-%m-%d %H:%M') AS datetime,
             TRY_CAST(sample_measurement AS FLOAT) AS measurement
      FROM air_quality_hourly)
WHERE county IS NOT NULL AND datetime IS NOT NULL AND NOT coalesce(measurement < 0, false)
GROUP BY 1, 2 HAVING count(*) > 1
"""

# Query name -> reference SQL.
ANALYTICS_SQL = {
    "classify_weather_hours": CLASSIFY_WEATHER_HOURS_SQL,
    "zone_month_demand": ZONE_MONTH_DEMAND_SQL,
    "zone_month_demand_base": ZONE_MONTH_DEMAND_BASE_SQL,
    "zone_drilldown": ZONE_DRILLDOWN_SQL,
    "distance_by_rain": DISTANCE_BY_RAIN_SQL,
    "distance_by_rain_base": DISTANCE_BY_RAIN_BASE_SQL,
    "precipitation_range": PRECIPITATION_RANGE_SQL,
    "distance_by_precip_bucket": DISTANCE_BY_PRECIP_BUCKET_SQL,
    "count_unmatched_county": COUNT_UNMATCHED_COUNTY_SQL,
    "trips_by_air_quality": TRIPS_BY_AIR_QUALITY_SQL,
    "trips_by_air_quality_base": TRIPS_BY_AIR_QUALITY_BASE_SQL,
    "weather_demand_base": WEATHER_DEMAND_BASE_SQL,
    "weekday_hour_demand": WEEKDAY_HOUR_DEMAND_SQL,
    "monthly_demand": MONTHLY_DEMAND_SQL,
    "trips_by_county": TRIPS_BY_COUNTY_SQL,
    "daily_avg_duration": DAILY_AVG_DURATION_SQL,
    "avg_fare_by_county": AVG_FARE_BY_COUNTY_SQL,
    "describe_integrated": DESCRIBE_INTEGRATED_SQL,
    "daily_county_demand": DAILY_COUNTY_DEMAND_SQL,
    "weather_impact_demand": WEATHER_IMPACT_DEMAND_SQL,
    "week_day_demand": WEEK_DAY_DEMAND_SQL,
    "county_trip_flow": COUNTY_TRIP_FLOW_SQL,
    "county_hour_conditions": COUNTY_HOUR_CONDITIONS_SQL,
    "reconcile_row_counts": RECONCILE_ROW_COUNTS_SQL,
    "trip_rule_violations": TRIP_RULE_VIOLATIONS_SQL,
    "duplicate_trip_keys": DUPLICATE_TRIP_KEYS_SQL,
    "duplicate_air_keys": DUPLICATE_AIR_KEYS_SQL,
}
