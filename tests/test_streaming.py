"""Streams end equal to the batch answers, and a restart from saved
progress applies nothing twice."""

import glob

import pytest

from citylake.contracts import TAXI_TRIPS
from citylake.plans import updates
from citylake.streaming import jobs
from citylake.streaming.jobs_sql import STREAMING_SQL
from citylake.sources.readers import RAW_TRIP_SCHEMA
from citylake.store import TableStore
from tests.compare import assert_same_rows

#: Jobs with the source that they stream and the name of their progress folder.
STREAMED = {
    "stream_hourly_county_demand": ("trip_records", "demand"),
    "stream_merge_trip_updates": ("trip_updates", "merge"),
    "stream_run_failures": ("load_runs", "failures"),
    "stream_ingest_trips": ("trip_records", "ingest"),
    "stream_integrated_trips": ("trip_records", "integrated"),
}


@pytest.mark.parametrize("name", sorted(STREAMING_SQL))
def test_matches_sql(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), STREAMING_SQL[name], small_dir)


def test_restart_applies_nothing_twice(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    checkpoint = f"{scratch_dir}/_streams/ingest"
    jobs.ingest_trip_stream(store, jobs.file_stream(spark, small_dir, "trip_records", RAW_TRIP_SCHEMA), checkpoint)
    first = sorted(map(tuple, store.read(TAXI_TRIPS.name).collect()), key=repr)
    version = store.version(TAXI_TRIPS.name)
    restarted = TableStore(spark, scratch_dir)
    jobs.ingest_trip_stream(restarted, jobs.file_stream(spark, small_dir, "trip_records", RAW_TRIP_SCHEMA), checkpoint)
    assert restarted.version(TAXI_TRIPS.name) == version
    assert sorted(map(tuple, restarted.read(TAXI_TRIPS.name).collect()), key=repr) == first


def test_stream_merge_equals_batch_merge(spark, small_dir):
    streamed = sorted(map(repr, jobs.stream_merge_trip_updates(spark, small_dir).collect()))
    batch = sorted(map(repr, updates.apply_trip_updates(spark, small_dir).collect()))
    assert streamed == batch


def test_many_micro_batches_equal_batch_cleaning(spark, small_dir, scratch_dir):
    from citylake.plans.platform import CleanPlatform

    source = f"{scratch_dir}/arriving/trip_records.parquet"
    spark.read.parquet(f"{small_dir}/trip_records.parquet").repartition(4).write.parquet(source)
    store = TableStore(spark, f"{scratch_dir}/store")
    stream = spark.readStream.schema(RAW_TRIP_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    jobs.ingest_trip_stream(store, stream, f"{scratch_dir}/store/_streams/ingest")
    assert len(store.table_history(TAXI_TRIPS.name)) >= 2
    got = sorted(map(repr, store.read(TAXI_TRIPS.name).collect()))
    assert got == sorted(map(repr, CleanPlatform(spark, small_dir).trips.collect()))


def test_only_days_with_a_better_trip_are_written_again(spark, scratch_dir):
    """Trips made up for the test: two days, then new keys, then a cheaper copy."""
    schema = "pu_datetime timestamp, do_datetime timestamp, pu_location_id int, do_location_id int, fare_amount float, trip_distance float"

    def trips(*rows):
        made = [(f"2024-05-{day:02} 10:00:00", f"2024-05-{day:02} 11:00:00", zone, 2, fare, 1.0) for day, zone, fare in rows]
        text = spark.createDataFrame(made, "a string, b string, c int, d int, e double, f double")
        return text.selectExpr("cast(a as timestamp)", "cast(b as timestamp)", "c", "d", "cast(e as float)", "cast(f as float)").toDF(*[c.split()[0] for c in schema.split(", ")])

    def state():
        table = store.read(TAXI_TRIPS.name)
        files = {r[0] for r in table.select("_metadata.file_path").distinct().collect()}
        return files, sorted((r.pu_datetime.day, r.pu_location_id, r.fare_amount) for r in table.collect())

    store = TableStore(spark, scratch_dir)
    jobs.add_trips(store, trips((1, 1, 5.0), (2, 1, 5.0), (2, 1, None)))
    first, rows = state()
    assert rows == [(1, 1, 5.0), (2, 1, 5.0)]
    jobs.add_trips(store, trips((1, 7, 9.0), (2, 1, 6.0), (3, 1, 1.0)))
    second, rows = state()
    assert first < second and rows == [(1, 1, 5.0), (1, 7, 9.0), (2, 1, 5.0), (3, 1, 1.0)]
    version = store.version(TAXI_TRIPS.name)
    jobs.add_trips(store, trips((1, 7, 9.0), (2, 1, 6.0), (3, 1, 1.0)))
    assert store.version(TAXI_TRIPS.name) == version
    jobs.add_trips(store, trips((2, 1, 4.0), (1, 8, 2.0)))
    third, rows = state()
    assert {f for f in second if "=2024-05-02" not in f} < third and not {f for f in second if "=2024-05-02" in f} & third
    assert rows == [(1, 1, 5.0), (1, 7, 9.0), (1, 8, 2.0), (2, 1, 4.0), (3, 1, 1.0)]


@pytest.mark.parametrize("name", sorted(STREAMED))
def test_small_files_share_a_micro_batch(spark, small_dir, scratch_dir, name):
    source, progress = STREAMED[name]
    for table in ("trip_records", "trip_updates", "zone_lookup", "weather_hourly", "air_quality_hourly", "load_runs"):
        parts = 5 if table == source else 1
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(parts).write.parquet(f"{scratch_dir}/{table}.parquet")
    kept = f"{spark.conf.get('spark.checkpoint.dir')}/citylake-*/_streams/{progress}/commits/[0-9]*"
    before = set(glob.glob(kept))
    got = sorted(map(repr, getattr(jobs, name)(spark, scratch_dir).collect()))
    assert len(set(glob.glob(kept)) - before) == 1
    assert got == sorted(map(repr, getattr(jobs, name)(spark, small_dir).collect()))
