"""Jobs that judge the sources, against SQL and small tables built here."""

import pytest
from pyspark.sql import functions as F

from citylake.operators import readings as R
from citylake.operators.drift import value_drift
from citylake.plans import coverage as jobs
from citylake.plans.coverage_sql import COVERAGE_SQL, RECONCILED_READINGS_SQL
from citylake.plans.ingest import INTEGRATED
from citylake.store import TableStore
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(COVERAGE_SQL))
def test_matches_sql(spark, mid_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), COVERAGE_SQL[name], mid_dir)


@pytest.mark.parametrize("name", sorted(COVERAGE_SQL))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), COVERAGE_SQL[name], odd_dir)


def test_integrated_trips_gain_the_readings_of_other_spellings(spark, small_dir):
    store = TableStore.fresh(spark, "test-counties")
    names = jobs.reconcile_county_names(spark, small_dir, store)
    assert names.where("county != air_county AND trips_with_reading > 0").count() == 1
    stored = store.read(INTEGRATED).select("pu_datetime", "do_datetime", "pu_county", "measurement")
    assert_same_rows(stored, RECONCILED_READINGS_SQL, small_dir)


def test_spellings_of_a_county(spark):
    zones = spark.createDataFrame([("St. Mary's",), ("West-Field",), ("Westfield",), ("Élan",), ("",)], "county string")
    air = spark.createDataFrame([("saint marys",), ("ST MARYS",), ("West Field",), ("Elan",)], "county string")
    found = {tuple(r) for r in R.matching_counties(zones, air).collect()}
    assert found == {
        ("St. Mary's", "ST MARYS"), ("West-Field", "West Field"), ("Westfield", "West Field"),
        ("Élan", None), ("", None), (None, "saint marys"), (None, "Elan"),
    }


def test_numbers_are_compared_alike_within_and_across_ranges(spark):
    """The running totals go over ranges of values; -0.0, NaN and infinity too."""
    values = [-25.0, -0.0, 0.0, 4.99, 5.0, 5.01, 15.0, 1e300, float("inf"), float("nan"), None]
    base = spark.createDataFrame([(v, "x") for v in values], "v double, t string")
    batch = spark.createDataFrame([(v, "y") for v in values[4:] for _ in range(3)], "v double, t string")
    there = {r["column_name"]: r for r in value_drift(base, batch, set(), "t").collect()}
    back = {r["column_name"]: r for r in value_drift(batch, base, set(), "t").collect()}
    assert there["v"]["distance"] == pytest.approx(0.4) and there["t"]["distance"] == 1.0
    assert {c: r["distance"] for c, r in there.items()} == {c: r["distance"] for c, r in back.items()}
    assert there["v"]["base_null_share"] == pytest.approx(1 / 11)
    same = value_drift(base, base, set(), "t").agg(F.max("distance")).first()[0]
    none = value_drift(base, batch.limit(0), set(), "t").select("distance", "batch_null_share").distinct().collect()
    assert same == 0 and [tuple(r) for r in none] == [(None, None)]
