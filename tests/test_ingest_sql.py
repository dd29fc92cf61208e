"""Loading jobs store exactly the rows their SQL restatement gives."""

import pytest

from citylake.plans import ingest as jobs
from citylake.plans.ingest_sql import INGEST_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(INGEST_SQL))
def test_matches_sql(spark, mid_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, mid_dir), INGEST_SQL[name], mid_dir)


@pytest.mark.parametrize("name", sorted(INGEST_SQL))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), INGEST_SQL[name], odd_dir)
