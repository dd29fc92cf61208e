"""Tables with texts, copies and gaps that plain input doesn't have."""

import pytest
from pyspark.sql import functions as F

from citylake.operators import enrich
from citylake.operators import synth as S
from citylake.operators.quality import validation_report
from citylake.contracts import AIR_QUALITY
from citylake.operators.conform import conform
from citylake.plans import synth as jobs
from citylake.plans.layouts import compact_partitions
from citylake.sources.readers import AIR_SITE_COLUMNS, RawTables
from citylake.store import TableStore


def scans(frame):
    """How often a plan reads files."""
    return frame._jdf.queryExecution().executedPlan().toString().count("FileScan")


def test_update_batches_of_text_come_back_as_drawn(spark, small_dir, scratch_dir):
    """Quotes, line breaks, outer blanks and empty text, made up for the test, in
    the columns that batches copy."""
    odd = F.when(F.col("site_num") < "0050", 'two\r\nlines, "quoted" \\').when(F.col("site_num") < "0100", "").otherwise("  outer blanks ")
    raw = RawTables(spark, small_dir)
    air = raw.air_quality().withColumn("method_name", odd).withColumn("qualifier", F.lit("\n"))
    air.write.parquet(f"{scratch_dir}/air_quality_hourly.parquet")
    weather = raw.weather().withColumn("temp_source", F.when(F.col("hour") == "3", "").when(F.col("hour") == "4", 'a\n"b"'))
    weather.write.parquet(f"{scratch_dir}/weather_hourly.parquet")
    batch = jobs.generate_air_quality_update_batch(spark, scratch_dir)
    assert batch.count() == jobs.share_of(air.count(), 0.1)
    sites = set(map(tuple, air.select(*AIR_SITE_COLUMNS).distinct().collect()))
    assert set(map(tuple, batch.select(*AIR_SITE_COLUMNS).distinct().collect())) <= sites
    drawn = jobs.generate_weather_update_batch(spark, scratch_dir)
    assert drawn.count() == weather.count()
    assert {r[0] for r in drawn.select("temp_source").distinct().collect()} == {None, "", 'a\n"b"'}


def test_profile_and_validation_read_a_table_once_or_twice(spark, small_dir):
    raw = RawTables(spark, small_dir)
    assert scans(S.profile_columns(raw.trips())) == 2
    assert scans(validation_report(conform(raw.air_quality(), AIR_QUALITY), AIR_QUALITY)) == 1


def test_copies_are_sampled_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(S, "COPIES", 1000)
    rows = spark.range(60_000).selectExpr("if(id < 20000, 0, id) AS n", "if(id < 20000, null, 'x') AS copy")
    taken = S.sample_copies(rows, 0.02, 42)
    found = sorted(map(str, taken.collect()))
    assert 0.015 <= len(found) / 60_000 <= 0.025
    assert 300 <= taken.where("n = 0").count() <= 500
    assert taken.where("n > 0").groupBy("n").count().where("count > 1").isEmpty()
    assert found == sorted(map(str, S.sample_copies(rows.repartition(7), 0.02, 42).collect()))


def test_empty_and_null_partitions_stay_apart(spark, scratch_dir):
    values = ["", None, "%", "%x", "West Field", "a/b=c"]
    rows = [(i, v) for i in range(3) for v in values]
    store = TableStore(spark, scratch_dir)
    store.write("t", spark.createDataFrame(rows, "id int, county string"), partition_by="county")
    store.write("t", spark.createDataFrame([(9, ""), (9, None)], "id int, county string"), mode="append")
    compact_partitions(store, "t")
    expected = sorted([*rows, (9, ""), (9, None)], key=str)
    assert sorted(map(tuple, store.read("t").select("id", "county").collect()), key=str) == expected
    one = store.read("t").where("county = 'West Field'")
    assert len(one.select("_metadata.file_path").distinct().collect()) == 1
    assert "PartitionFilters: []" not in one._jdf.queryExecution().executedPlan().toString()
    assert store.read("t", partitions=["%"]).where("county = ''").count() == 4


@pytest.mark.parametrize("limit", [3, 8, 100])
def test_readings_join_alike_however_many_there_are(spark, limit):
    """Broadcast by the bound, broadcast by their count, or by shuffle."""
    hours = [f"2024-01-01 0{h}:00:00" for h in range(8)]
    air = spark.createDataFrame([("A", h, float(i)) for i, h in enumerate(hours)], "county string, hour string, measurement double")
    air = air.withColumn("hour", F.col("hour").cast("timestamp"))
    trips = spark.range(400).selectExpr("id", "if(id % 9 = 0, null, 'A') AS pu_county", "timestamp'2024-01-01 00:10:00' + make_interval(0, 0, 0, 0, cast(if(id < 300, 1, id % 10) AS int)) AS pu_datetime")
    joined = enrich.join_air_quality(trips, air, row_bound=50, limit=limit)
    expected = [(i, None if i % 9 == 0 or (i >= 300 and i % 10 > 7) else 1.0 if i < 300 else float(i % 10)) for i in range(400)]
    assert sorted(map(tuple, joined.select("id", "measurement").collect())) == expected
