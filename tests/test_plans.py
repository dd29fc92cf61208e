"""Physical-plan properties and invariants: dimensions are broadcast, no
Cartesian product or Python UDF appears, filters and column pruning reach
the scan, and layout or engine settings do not change answers."""

import pytest
from pyspark.sql import functions as F

from citylake.operators import analytics as A
from citylake.plans import analytics as jobs
from citylake.plans import layouts
from citylake.plans.ingest import INTEGRATED
from citylake.plans.platform import CleanPlatform
from citylake.store import TableStore


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_integrated_plan_broadcasts_dimensions(spark, mid_dir):
    plan = _plan(CleanPlatform(spark, mid_dir).integrated())
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, mid_dir):
    df = A.monthly_demand(CleanPlatform(spark, mid_dir).integrated())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(PULocationID), IsNotNull(DOLocationID)]" in plan
    assert "passenger_count" not in plan and "tip_amount" not in plan
    # unused dimension joins are removed entirely
    assert "zone_lookup" not in plan and "weather_hourly" not in plan


@pytest.mark.parametrize("pair", [("zone_month_demand", "zone_month_demand_base"),
                                  ("distance_by_rain", "distance_by_rain_base")])
def test_integrated_and_base_variants_agree(spark, mid_dir, pair):
    a, b = pair
    assert _rows(getattr(jobs, a)(spark, mid_dir)) == _rows(getattr(jobs, b)(spark, mid_dir))


def test_counts_agree_with_clean_trips(spark, mid_dir):
    p = CleanPlatform(spark, mid_dir)
    assert _rows(A.weekday_hour_demand(p.integrated())) == _rows(A.weekday_hour_demand(p.trips))
    assert _rows(A.monthly_demand(p.integrated())) == _rows(A.monthly_demand(p.trips))


def test_layouts_give_the_same_county_counts(spark, small_dir):
    plain = _rows(jobs.trips_by_county(spark, small_dir))
    by_date = layouts.partition_trips_by_date(spark, small_dir)
    by_county = layouts.partition_trips_by_county(spark, small_dir)
    zones = CleanPlatform(spark, small_dir).zones
    from citylake.operators.enrich import with_pickup_county

    assert _rows(A.trips_by_county(with_pickup_county(by_date.drop("pu_date"), zones))) == plain
    assert _rows(A.trips_by_county(by_county)) == plain


def test_engine_settings_do_not_change_answers(spark, small_dir):
    baseline = _rows(jobs.weather_demand_base(spark, small_dir))
    keys = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k) for k in keys}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert _rows(jobs.weather_demand_base(spark, small_dir)) == baseline
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_net_flow_sums_to_zero(spark, mid_dir):
    flow = jobs.county_trip_flow(spark, mid_dir)
    assert flow.agg(F.sum("net")).collect()[0][0] == 0


def test_stored_platform_answers_like_the_raw_one(spark, small_dir, scratch_dir):
    from citylake.plans.ingest import run_platform
    from citylake.plans.platform import StoredPlatform

    store = TableStore(spark, scratch_dir)
    run_platform(spark, small_dir, store)
    raw, stored = CleanPlatform(spark, small_dir), StoredPlatform(store)
    assert _rows(A.zone_month_demand(stored.integrated())) == _rows(A.zone_month_demand(raw.integrated()))
    assert _rows(A.weather_demand(stored.trips_with_county(), A.classify_weather_hours(stored.weather))) == _rows(
        A.weather_demand(raw.trips_with_county(), A.classify_weather_hours(raw.weather)))
