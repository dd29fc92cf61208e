"""Jobs on a kept store: stops, repeats, both trip layouts."""

import pytest
from pyspark.sql import functions as F

from citylake.contracts import WEATHER, WEATHER_UPDATE
from citylake.operators.analytics import hourly_series
from citylake.plans import analytics
from citylake.plans.ingest import load_tables
from citylake.plans.products import refresh_stale_products
from citylake.plans.stored import product_versions, scheduled_platform_run, stored_monthly_demand
from citylake.plans.updates import PIPELINE_MONITOR, apply_update, merge_batch
from citylake.sources.readers import RawTables
from citylake.store import TableStore


@pytest.fixture(scope="module")
def scheduled(spark, small_dir):
    store = TableStore.fresh(spark, "scheduled-test")
    return store, scheduled_platform_run(spark, small_dir, store).collect()


def test_scheduled_runs_build_then_update_then_skip(scheduled):
    store, rows = scheduled
    actions = {run: {r.table_name: r.action for r in rows if r.run == run} for run in (1, 2, 3)}
    assert len(rows) == 27 and set(actions[1].values()) == {"built"} and set(actions[3].values()) == {"skipped"}
    assert [t for t, a in actions[2].items() if a == "skipped"] == ["taxi_zone_lookup"]
    for r in rows[-9:]:
        assert store.read(r.table_name).count() == r.row_count


def test_products_keep_their_history(scheduled):
    versions = {(r.product_version, r.source_load_version, r.source_schema_version) for r in product_versions(scheduled[0]).collect()}
    assert versions == {(0, 1, 0), (1, 2, 1)}


def test_both_layouts_answer_alike_without_the_raw_data(spark, small_dir):
    store = TableStore.fresh(spark, "layouts-test")
    stored_monthly_demand(spark, small_dir, store)
    answers = stored_monthly_demand(spark, "no such folder", store).withColumn("average", F.round("average", 6)).collect()
    plain, dated = ({tuple(r)[1:] for r in answers if r.layout == layout} for layout in ("taxi_trips", "taxi_trips_by_date"))
    assert plain == dated and len({r[0] for r in plain}) == 6
    direct = {(r.month, r.trips) for r in analytics.monthly_demand(spark, small_dir).collect()}
    assert {(r[1], r[4]) for r in plain if r[0] == "monthly_demand"} == direct


def test_a_run_stopped_before_logging_is_logged_by_the_next(spark, small_dir, scratch_dir):
    store = load_tables(spark, small_dir, TableStore(spark, scratch_dir), "weather")
    batch = RawTables(spark, small_dir).weather_updates()
    stored = merge_batch(store, batch, WEATHER_UPDATE, WEATHER)
    assert stored.inserted > 0 and not store.exists(PIPELINE_MONITOR)
    for _ in range(2):
        assert apply_update(TableStore(spark, scratch_dir), batch, WEATHER_UPDATE, WEATHER).inserted == 0
    logged = TableStore(spark, scratch_dir).read(PIPELINE_MONITOR).collect()
    assert [(r.processed_records, r.inserted_records, r.validation_failures, r.delta_version) for r in logged] == [
        (stored.processed, stored.inserted, stored.failures, stored.table_version)]


def test_appended_tables_are_read_in_one_scan(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    for i in range(5):
        frame = spark.range(i, i + 1).withColumn("text", F.lit("a"))
        store.write("t", frame if i > 2 else frame.drop("text"), mode="append" if i else "overwrite")
    table = store.read("t", with_load_version=True)
    assert table._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert sorted(map(tuple, table.collect())) == [(i, "a" if i > 2 else None, i) for i in range(5)]


def test_hourly_series_fills_covered_hours(spark):
    trips = spark.sql("select 'A' pu_county, timestamp'2024-01-02 05:10:00' pu_datetime union all select 'A', timestamp'2024-01-02 05:50:00'")
    zones = spark.sql("select 'A' county union all select 'B' union all select 'A'")
    weather = spark.sql("select timestamp'2024-01-03 05:00:00' datetime union all select timestamp'2024-01-03 06:00:00'")
    rows = {(r.pu_county, r.pickup_hour.day, r.pickup_hour.hour): tuple(r)[2:] for r in hourly_series(trips, zones, weather).collect()}
    assert rows == {("A", 2, 5): (2, None, None), ("A", 3, 5): (0, 2, None), ("A", 3, 6): (0, None, None),
                    ("B", 2, 5): (0, None, None), ("B", 3, 5): (0, 0, None), ("B", 3, 6): (0, None, None)}
