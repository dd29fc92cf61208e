"""Laws of the incremental loads, the schema registry and product refresh."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.contracts import AIR_QUALITY, AIR_QUALITY_UPDATE, TAXI_TRIPS, TAXI_TRIPS_UPDATE, WEATHER, WEATHER_UPDATE
from citylake.operators.incremental import insert_new_rows
from citylake.plans import ingest, products, updates
from citylake.sources.readers import RawTables
from citylake.store import TableStore


@pytest.fixture()
def platform(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    ingest.run_platform(spark, small_dir, store)
    return store


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_trip_merge_replay_inserts_nothing(spark, small_dir, platform):
    raw = RawTables(spark, small_dir)
    before = platform.row_count("taxi_trips")
    first = updates.apply_update(platform, raw.trip_updates(), TAXI_TRIPS_UPDATE, TAXI_TRIPS)
    assert first.inserted > 0
    assert first.processed == first.inserted + first.rejected
    assert platform.read("taxi_trips").count() == before + first.inserted
    version = platform.version("taxi_trips")
    monitor_rows = platform.read(updates.PIPELINE_MONITOR).count()
    again = updates.apply_update(platform, raw.trip_updates(), TAXI_TRIPS_UPDATE, TAXI_TRIPS)
    assert again.inserted == 0
    assert platform.version("taxi_trips") == version
    assert platform.read(updates.PIPELINE_MONITOR).count() == monitor_rows


def test_weather_merge_adds_humidity(spark, small_dir, platform):
    raw = RawTables(spark, small_dir)
    base = platform.read("weather").count()
    assert updates.register_schema_version(platform, "weather") == 0
    run = updates.apply_update(platform, raw.weather_updates(), WEATHER_UPDATE, WEATHER)
    merged = platform.read("weather")
    assert "humidity" in merged.columns
    assert merged.count() == base + run.inserted
    assert merged.filter(F.col("humidity").isNotNull()).count() <= run.inserted
    assert updates.current_schema_version(platform, "weather") == 1
    replay = updates.apply_update(platform, raw.weather_updates(), WEATHER_UPDATE, WEATHER)
    assert replay.inserted == 0


def test_row_differing_only_in_new_column_is_not_inserted(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    schema = T.StructType([T.StructField("county", T.StringType()), T.StructField("datetime", T.TimestampType()),
                           T.StructField("measurement", T.FloatType())])
    import datetime as dt
    t = dt.datetime(2024, 1, 1, 5)
    store.write("air_quality", spark.createDataFrame([("A", t, 1.0), ("B", t, None)], schema))
    raw_schema = T.StructType([T.StructField(c, T.StringType()) for c in
                               ("county_name", "date_local", "time_local", "sample_measurement", "aqi")])
    batch = spark.createDataFrame(
        [("A", "2024-01-01", "05:00", "1.0", "10"),   # same reading, new aqi: not inserted
         ("B", "2024-01-01", "05:00", None, "11"),    # null equals null: not inserted
         ("C", "2024-01-01", "05:00", "2.0", "12"),   # new
         ("C", "2024-01-01", "05:00", "2.0", "12"),   # repeat inside the batch: also inserted
         ("D", "2024-01-01", "05:00", "-1.0", "3")],  # negative: rejected
        raw_schema)
    run = updates.apply_update(store, batch, AIR_QUALITY_UPDATE, AIR_QUALITY)
    assert (run.processed, run.inserted, run.rejected, run.failures) == (5, 2, 3, 1)
    out = store.read("air_quality")
    assert out.filter(F.col("aqi").isNull()).count() == 2
    assert out.filter(F.col("county") == "C").count() == 2


def test_schema_versions_a_b_a(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1, "y")], "x int, y string")
    store.write("t", a)
    assert updates.register_schema_version(store, "t") == 0
    assert updates.register_schema_version(store, "t") == 0
    store.write("t", b)
    assert updates.register_schema_version(store, "t") == 1
    store.write("t", a)
    assert updates.register_schema_version(store, "t") == 2
    hashes = [r.schema_hash for r in updates.registry_rows(store, "t")]
    assert hashes[0] == hashes[2] != hashes[1] and all(len(h) == 64 for h in hashes)


def test_refresh_builds_skips_then_rebuilds(spark, platform):
    assert {a for _, a in products.refresh_products(platform)} == {"built"}
    assert {a for _, a in products.refresh_products(platform)} == {"skipped"}
    ingest.store_integrated(platform)
    assert {a for _, a in products.refresh_products(platform)} == {"rebuilt"}


def test_published_products_carry_lineage(spark, platform):
    summary = {r[0]: r for r in products.publish_products(platform)}
    assert summary["daily_county_demand"][2:] == ("1.1.0", "trip_date")
    daily = platform.read("daily_county_demand")
    assert set(daily.select("_metadata_schema_version").distinct().toPandas().iloc[:, 0]) == {"1.1.0"}
    assert daily.count() == summary["daily_county_demand"][1]
    flow = platform.read("county_trip_flow")
    assert flow.agg(F.sum("net")).collect()[0][0] == 0


def test_platform_rerun_gives_same_tables(spark, small_dir, platform):
    first = {n: _rows(platform.read(n)) for n in ("taxi_trips", "weather", ingest.INTEGRATED)}
    ingest.run_platform(spark, small_dir, platform)
    again = {n: _rows(platform.read(n)) for n in first}
    assert first == again


def test_upsert_replay_changes_nothing(spark, small_dir, platform):
    raw = RawTables(spark, small_dir)
    updates.upsert_update(platform, raw.weather_updates(), WEATHER_UPDATE, WEATHER)
    once = _rows(platform.read("weather"))
    assert len(once) == len({r[0] for r in once})
    updates.upsert_update(platform, raw.weather_updates(), WEATHER_UPDATE, WEATHER)
    assert _rows(platform.read("weather")) == once


def test_store_versions_list_every_write(spark, small_dir, platform):
    raw = RawTables(spark, small_dir)
    updates.apply_update(platform, raw.trip_updates(), TAXI_TRIPS_UPDATE, TAXI_TRIPS)
    versions = platform.versions("taxi_trips").collect()
    assert [v.table_version for v in versions] == [1, 0]
    assert [v.operation for v in versions] == ["append", "overwrite"]
    platform.drop("taxi_trips")
    assert not platform.exists("taxi_trips")
    platform.write("taxi_trips", platform.spark.createDataFrame([(1,)], "x int"))
    assert platform.version("taxi_trips") == 3


def test_platform_stores_validation_reports(spark, platform):
    issues = {(r.table_name, r.column_name, r.issue) for r in platform.read("validation_report").collect()}
    assert ("taxi_zone_lookup", "zone", "null_in_required") in issues
    assert ("weather", "datetime", "null_in_required") in issues


def test_merge_shuffles_its_target_once(spark, capsys):
    def made_up(values):  # made-up trips for the test
        return spark.sql(f"SELECT timestamp(t) t, int(zone) zone, float(fare) fare FROM VALUES {values} AS v(t, zone, fare)")

    target = made_up("('2024-01-01 10:00', 1, 5.0), ('2024-01-01 10:00', 1, 5.0), ('2024-01-02 10:00', 2, NULL)")
    batch = made_up("('2024-01-01 10:00', 1, 5.0), ('2024-01-02 10:00', 2, NULL), ('2024-01-02 10:00', NULL, NULL), "
                    "('2024-01-03 10:00', 3, 7.5), ('2024-01-03 10:00', 3, 7.5)")
    new = insert_new_rows(target, batch, batch.columns)
    assert new.dtypes == batch.dtypes
    assert [(r.t.day, r.zone, r.fare) for r in new.orderBy("t").collect()] == [(2, None, None), (3, 3, 7.5), (3, 3, 7.5)]
    new.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
