"""Generator properties: profiles equal a brute-force count, draws stay in
range, repeat across partition counts, and replays are a seeded ~2%."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from citylake.operators import synth as S
from citylake.plans import synth as jobs
from citylake.sources.readers import RawTables
from tests.compare import assert_same_rows


def test_profile_matches_pandas(spark, small_dir):
    raw = RawTables(spark, small_dir).trips()
    pdf = pd.read_parquet(f"{small_dir}/trip_records.parquet")
    prof = {r.column_name: r for r in S.profile_columns(raw).collect()}
    assert set(prof) == set(pdf.columns)
    for c in ("VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID"):
        assert prof[c].distinct_count == pdf[c].nunique(dropna=False), c
    assert prof["fare_amount"].mean == pytest.approx(pdf["fare_amount"].mean())
    assert prof["fare_amount"].stddev == pytest.approx(pdf["fare_amount"].std())
    assert prof["tpep_pickup_datetime"].min_time == pdf["tpep_pickup_datetime"].min().to_pydatetime()


def test_trip_batch_shape_and_determinism(spark, small_dir):
    raw = RawTables(spark, small_dir).trips()
    a = S.sample_copies(raw, 0.0, 1)  # empty sample keeps the test about the draws
    assert a.count() == 0
    one = jobs.generate_trip_batch(raw, seed=7, duplicate_fraction=0.0)
    other = jobs.generate_trip_batch(raw.repartition(5), seed=7, duplicate_fraction=0.0)
    assert one.schema == raw.schema
    rows_one = sorted(map(repr, one.collect()))
    assert rows_one == sorted(map(repr, other.collect()))
    assert len(rows_one) == (raw.count() + 5) // 10  # a tenth, rounded half up
    stats = raw.agg(F.min("fare_amount"), F.max("fare_amount")).collect()[0]
    drawn = one.agg(F.min("fare_amount"), F.max("fare_amount")).collect()[0]
    assert stats[0] <= drawn[0] <= drawn[1] <= stats[1]
    pool = {r[0] for r in raw.select("PULocationID").distinct().collect()}
    assert {r[0] for r in one.select("PULocationID").distinct().collect()} <= pool


def test_inject_duplicates_share(spark, mid_dir):
    raw = RawTables(spark, mid_dir)
    out = jobs.inject_duplicates(spark, mid_dir)
    extra = out.count() - raw.trip_updates().count()
    share = extra / raw.trips().count()
    assert 0.015 <= share <= 0.025


def test_weather_batch_humidity(spark, small_dir):
    batch = jobs.generate_weather_batch(RawTables(spark, small_dir).weather())
    bad = batch.filter(
        F.col("humidity").isNotNull()
        & ((F.col("humidity").cast("int") < 20) | (F.col("humidity").cast("int") > 100))
    ).count()
    assert bad == 0
    assert batch.filter(F.col("rhum").isNull() != F.col("humidity").isNull()).count() == 0
    assert batch.select("year", "month", "day", "hour").distinct().count() == batch.count()


def test_air_site_combinations(spark, small_dir):
    assert_same_rows(jobs.air_site_combinations(spark, small_dir), jobs.AIR_SITE_COMBINATIONS_SQL, small_dir)


def test_air_batch_keeps_sites_whole(spark, small_dir):
    raw = RawTables(spark, small_dir).air_quality()
    batch = jobs.generate_air_batch(raw)
    combos = raw.select(*jobs.AIR_SITE_COLUMNS).distinct()
    assert batch.select(*jobs.AIR_SITE_COLUMNS).distinct().join(combos, on=[
        batch[c].eqNullSafe(combos[c]) for c in jobs.AIR_SITE_COLUMNS], how="left_anti").count() == 0
    aqi = batch.select(F.col("aqi").cast("int").alias("a")).agg(F.min("a"), F.max("a")).collect()[0]
    assert 0 <= aqi[0] <= aqi[1] <= 499


def test_dense_index_is_a_bijection(spark):
    df = spark.range(1000).selectExpr("id % 3 AS g", "CAST(id AS STRING) AS v").union(
        spark.createDataFrame([(0, None)], "g long, v string"))
    out = S.dense_index(df, ["g"], ["v"], buckets=7).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append(r.idx)
    for g, idx in by_group.items():
        assert sorted(idx) == list(range(len(idx))), g
    again = {(r.g, r.v): r.idx for r in S.dense_index(df.repartition(5), ["g"], ["v"], buckets=7).collect()}
    assert again == {(r.g, r.v): r.idx for r in out}
