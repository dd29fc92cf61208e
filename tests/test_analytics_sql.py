"""Each analytic job equals its SQL restatement run by DuckDB."""

import pytest

from citylake.plans import analytics as jobs
from citylake.plans.analytics_sql import ANALYTICS_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(ANALYTICS_SQL))
def test_matches_sql(spark, mid_dir, name):
    df = getattr(jobs, name)(spark, mid_dir)
    assert_same_rows(df, ANALYTICS_SQL[name], mid_dir)


@pytest.mark.parametrize("name", sorted(ANALYTICS_SQL))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, ANALYTICS_SQL[name], odd_dir)
