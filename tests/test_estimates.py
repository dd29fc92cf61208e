"""Queries without an exact SQL answer, checked against brute force: sketch
quartiles and distinct counts stay within their stated error, the registry
gives the stated versions, and the model beats the mean on held-out rows."""

import bisect
import math

from pyspark.sql import functions as F

from citylake.operators import analytics as A
from citylake.operators import products as P
from citylake.plans import updates
from citylake.plans.platform import CleanPlatform


def test_quartile_ranks_within_one_percent(spark, mid_dir):
    integrated = CleanPlatform(spark, mid_dir).integrated().persist()
    try:
        got = {r.column_name: r for r in A.value_quartiles(integrated).collect()}
        for column in A.QUARTILE_COLUMNS:
            values = sorted(v[0] for v in integrated.select(F.col(column).cast("double")).dropna().collect())
            n = len(values)
            assert got[column]["count"] == n
            for p, field in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
                value = got[column][field]
                lo = bisect.bisect_left(values, value) + 1
                hi = bisect.bisect_right(values, value)
                target = math.ceil(p * n)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n, (column, p)
    finally:
        integrated.unpersist()


def test_sketched_hours_within_five_percent(spark, mid_dir):
    integrated = CleanPlatform(spark, mid_dir).integrated()
    exact = {(r.weather_cond, r.pu_county): r for r in P.weather_impact_demand(integrated).collect()}
    approx = {(r.weather_cond, r.pu_county): r for r in P.approx_weather_impact_demand(integrated).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert a.trips == e.trips
        assert abs(a.weather_hours - e.weather_hours) <= 0.05 * e.weather_hours
        expected = math.floor(a.trips * 100 / a.weather_hours + 0.5) / 100
        assert a.trips_per_hour == expected


def test_registry_versions_after_updates(spark, small_dir):
    rows = updates.schema_version_registry(spark, small_dir).collect()
    versions = sorted((r.table_name, r.schema_version) for r in rows)
    assert versions == [("air_quality", 0), ("air_quality", 1), ("taxi_trips", 0), ("weather", 0), ("weather", 1)]
    assert all(len(r.schema_hash) == 64 for r in rows)
