"""Loads that meet unusual input: part files, restarts, missing columns, odd text."""

from pyspark.sql import functions as F

from citylake.contracts import AIR_QUALITY, AIR_QUALITY_UPDATE, TAXI_TRIPS, WEATHER, WEATHER_UPDATE
from citylake.plans.ingest import contract_validation_report, load_tables
from citylake.plans.updates import apply_update, upsert_update
from citylake.sources.readers import RAW_TRIP_SCHEMA, RawTables
from citylake.sources.sinks import export_csv, read_csv_export, storage_stats
from citylake.store import TableStore
from citylake.streaming import jobs


def test_streams_into_one_table_read_every_file_and_survive_a_restart(spark, small_dir, scratch_dir):
    arriving = f"{scratch_dir}/in/trip_updates.parquet"
    batch = RawTables(spark, small_dir).trip_updates()
    batch.coalesce(1).write.parquet(arriving)
    store = load_tables(spark, small_dir, TableStore(spark, f"{scratch_dir}/store"), "zones")
    jobs.ingest_trip_stream(store, jobs.file_stream(spark, small_dir, "trip_records", RAW_TRIP_SCHEMA), f"{scratch_dir}/a")
    before = store.row_count(TAXI_TRIPS.name)

    def merge():
        again = TableStore(spark, store.root)
        jobs.merge_trip_stream(again, jobs.file_stream(spark, f"{scratch_dir}/in", "trip_updates", RAW_TRIP_SCHEMA), f"{scratch_dir}/b")
        return again.row_count(TAXI_TRIPS.name) - before

    once = merge()
    assert once > 0 and merge() == once
    batch.coalesce(1).write.mode("append").parquet(arriving)  # an equal file, after a restart
    assert merge() == 2 * once


def test_upsert_keeps_columns_and_a_repeated_batch_changes_nothing(spark, small_dir, scratch_dir):
    store = load_tables(spark, small_dir, TableStore(spark, scratch_dir), "air_quality")
    raw = RawTables(spark, small_dir).air_quality_updates()
    upsert_update(store, raw, AIR_QUALITY_UPDATE, AIR_QUALITY)
    version, known = store.version(AIR_QUALITY.name), store.read(AIR_QUALITY.name).where("aqi is not null").count()
    assert upsert_update(store, raw, AIR_QUALITY_UPDATE, AIR_QUALITY).updated == 0
    assert store.version(AIR_QUALITY.name) == version
    changed = raw.drop("aqi").withColumn("sample_measurement", F.lit("1.5"))
    upsert_update(store, changed, AIR_QUALITY, AIR_QUALITY)
    assert store.read(AIR_QUALITY.name).where("aqi is not null").count() == known


def test_new_column_joins_the_table_without_new_rows(spark, small_dir, scratch_dir):
    store = load_tables(spark, small_dir, TableStore(spark, scratch_dir), "weather")
    raw = RawTables(spark, small_dir)
    assert apply_update(store, raw.weather_updates().limit(0), WEATHER_UPDATE, WEATHER).inserted == 0
    table = store.read(WEATHER.name)
    assert "humidity" in table.columns and table.count() == store.row_count(WEATHER.name)
    stats = storage_stats(*map(spark.read.parquet, store.paths(WEATHER.name))).first()
    assert stats.row_count == table.count()


def test_text_survives_export(spark, scratch_dir):
    rows = [(1, "a "), (2, " b"), (3, "two\nlines"), (4, ""), (5, None), (6, 'say "x", \\'), (7, "é")]
    frame = spark.createDataFrame(rows, "id int, text string")
    export_csv(frame, f"{scratch_dir}/csv")
    assert sorted(map(tuple, read_csv_export(spark, f"{scratch_dir}/csv", frame.schema).collect())) == rows


def test_wall_clock_times_stay_in_another_zone(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        RawTables(spark, small_dir)
        night = spark.sql("select cast(timestamp_ntz'2024-03-10 02:30:00' as timestamp) as t").selectExpr("date_format(t, 'HH:mm')")
        assert night.first()[0] == "02:30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_missing_and_mistyped_columns_are_reported(spark, small_dir, scratch_dir):
    for name in ("trip_records", "zone_lookup", "weather_hourly", "air_quality_hourly"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet").limit(50)
        if name == "weather_hourly":
            table = table.drop("temp").withColumn("prcp", F.col("prcp").cast("double"))
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    issues = {(r.table_name, r.column_name, r.issue) for r in contract_validation_report(spark, scratch_dir).collect()}
    schema = {i for i in issues if i[2] in ("missing_column", "type_mismatch")}
    assert schema == {(WEATHER.name, "temp", "missing_column"), (WEATHER.name, "prcp", "type_mismatch")}
