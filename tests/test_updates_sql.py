"""Merge, upsert, batch-validation and product jobs equal their SQL
restatements."""

import pytest

from citylake.plans import products, updates
from citylake.plans.updates_sql import PRODUCTS_SQL, UPDATES_SQL
from tests.compare import assert_same_rows

JOBS = {**{n: getattr(updates, n) for n in UPDATES_SQL}, **{n: getattr(products, n) for n in PRODUCTS_SQL}}
SQL = {**UPDATES_SQL, **PRODUCTS_SQL}


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_sql(spark, small_dir, name):
    assert_same_rows(JOBS[name](spark, small_dir), SQL[name], small_dir)


@pytest.mark.parametrize("name", ["apply_trip_updates", "apply_weather_updates", "upsert_air_quality_by_key",
                                  "validate_update_batches", "refresh_after_updates"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), SQL[name], odd_dir)
