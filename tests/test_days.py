"""Trips stored by pickup day: replaced, merged and compacted partitions."""

import pytest
from pyspark.sql import functions as F

from citylake.contracts import TAXI_TRIPS
from citylake.plans import layouts, updates
from citylake.plans.ingest import build_integrated_trips, load_tables
from citylake.store import TableStore
from citylake.streaming import jobs


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_replacing_write_takes_the_place_of_its_partitions_only(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "n int, k string"), partition_by="upper(k)")
    store.write("t", spark.createDataFrame([(4, "a"), (5, "a")], "n int, k string"), mode="replace", replaces=["A"])
    assert rows(store.read("t").select("n")) == [f"Row(n={n})" for n in (2, 3, 4, 5)] and store.row_count("t") == 4
    store.write("t", spark.createDataFrame([(6, None)], "n int, k string"), mode="replace", replaces=[""])
    store.write("t", spark.createDataFrame([(7, "a")], "n int, k string"), mode="append")
    again = TableStore(spark, scratch_dir)
    assert [r.n for r in again.read("t").orderBy("n").collect()] == [2, 4, 5, 6, 7]
    assert [r.n for r in again.read("t", partitions=["A"]).orderBy("n").collect()] == [4, 5, 7]
    assert [r.n for r in again.read("t", as_of=0).orderBy("n").collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        store.write("t", spark.createDataFrame([(8, "a")], "n int, k string"), mode="append", partition_by="k")


def test_a_batch_reads_only_its_own_days(spark, small_dir, scratch_dir):
    store = load_tables(spark, small_dir, TableStore(spark, scratch_dir), "trips")
    day = store.read(TAXI_TRIPS.name, partitions=["2024-03-01"])
    stored = store.read(TAXI_TRIPS.name).where("to_date(pu_datetime) = '2024-03-01'")
    assert rows(day) == rows(stored) and day.count() > 0
    assert len(day.inputFiles()) > 0
    files = day.select(F.col("_metadata.file_path")).distinct().collect()
    assert all("_partition=2024-03-01" in f[0] for f in files)
    assert updates.new_batch_rows(store, stored, TAXI_TRIPS).isEmpty()


def test_compaction_keeps_the_rows_and_runs_once(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    result = layouts.compact_trip_partitions(spark, small_dir, store).collect()
    table = store.read(layouts.BY_DATE)
    assert rows(table.drop("pu_date")) == rows(store.read(TAXI_TRIPS.name))
    assert all(r.files_after == 1 <= r.files_before for r in result) and any(r.files_before > 1 for r in result)
    assert sum(r.row_count for r in result) == table.count()
    version = store.version(layouts.BY_DATE)
    again = layouts.compact_partitions(store, layouts.BY_DATE).collect()
    assert store.version(layouts.BY_DATE) == version and all(r.files_before == 1 for r in again)


def test_compaction_of_large_partitions_ends(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    made = spark.range(4000).selectExpr("id", "cast(id % 2 as int) as part")
    for _ in range(3):
        store.write("t", made.repartition(4), mode="append" if store.exists("t") else "overwrite", partition_by="part")
    size = store.read("t").select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0]
    first = layouts.compact_partitions(store, "t", size // 6).collect()
    assert all(1 < r.files_after < r.files_before for r in first) and store.read("t").count() == 12000
    version = store.version("t")
    layouts.compact_partitions(store, "t", size // 6)
    assert store.version("t") == version


def test_streamed_integrated_trips_equal_the_batch(spark, small_dir, scratch_dir):
    arriving = f"{scratch_dir}/in"
    for name in ("zone_lookup", "weather_hourly", "air_quality_hourly"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{arriving}/{name}.parquet")
    trips = spark.read.parquet(f"{small_dir}/trip_records.parquet")
    first, second = trips.where("PULocationID % 2 = 0"), trips.where("PULocationID % 2 = 0 is not true")
    first.coalesce(1).write.parquet(f"{arriving}/trip_records.parquet")
    store = TableStore(spark, f"{scratch_dir}/store")
    jobs.stream_integrated_trips(spark, arriving, store)
    second.unionByName(first.limit(20)).repartition(2).write.mode("append").parquet(f"{arriving}/trip_records.parquet")
    streamed = jobs.stream_integrated_trips(spark, arriving, TableStore(spark, store.root))
    assert rows(streamed) == rows(build_integrated_trips(spark, small_dir))
