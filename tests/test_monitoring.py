"""Load-run questions equal their SQL restatement, and repeated log rows
count once."""

import datetime as dt

import pytest

from citylake.operators import monitoring as M
from citylake.plans import monitoring as jobs
from citylake.sources.readers import LOAD_RUNS_SCHEMA
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(jobs.MONITORING_SQL))
def test_matches_sql(spark, mid_dir, odd_dir, name):
    for d in (mid_dir, odd_dir):
        assert_same_rows(getattr(jobs, name)(spark, d), jobs.MONITORING_SQL[name], d, ordered=True)


def test_repeated_runs_count_once(spark):
    t0 = dt.datetime(2024, 1, 1, 10, 0, 0)
    rows = [
        (t0, t0 + dt.timedelta(seconds=10, microseconds=900000), 5, 5, 0, 2, "weather", 0, 1),
        (t0, t0 + dt.timedelta(seconds=10, microseconds=900000), 5, 5, 0, 2, "weather", 0, 1),
        (t0, None, 5, None, None, None, "weather", 0, 2),
        (t0, t0 + dt.timedelta(seconds=30), 5, 5, 0, 0, "taxi_trips", 0, 1),
    ]
    runs = spark.createDataFrame(rows, LOAD_RUNS_SCHEMA)
    failures = {r.table_name: r.failure_count for r in M.tables_by_failures(runs).collect()}
    assert failures == {"weather": 1}
    avg = {r.table_name: r.average_execution_time for r in M.avg_run_seconds(runs).collect()}
    assert avg == {"taxi_trips": 30.0, "weather": 10.0}
    hist = M.table_load_history(runs, "weather").collect()
    assert [r.delta_version for r in hist] == [2, 1]
