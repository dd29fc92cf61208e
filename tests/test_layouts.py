"""Layouts and exports hold exactly the rows of their source; partition
filters reach the file listing."""

import pytest
from pyspark.sql import functions as F

from citylake.plans import layouts
from citylake.plans.ingest_sql import LAYOUT_SQL
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(LAYOUT_SQL))
def test_matches_sql(spark, small_dir, name):
    assert_same_rows(getattr(layouts, name)(spark, small_dir), LAYOUT_SQL[name], small_dir)


def test_date_filter_prunes_partitions(spark, small_dir):
    df = layouts.partition_trips_by_date(spark, small_dir)
    plan = df.filter(F.col("pu_date") == F.lit("2024-03-01").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pu_date" in plan


def test_storage_stats(spark, small_dir):
    rows = {r.table_name: r for r in layouts.table_storage_stats(spark, small_dir).collect()}
    assert set(rows) == set(layouts.STORED_TABLES)
    assert all(r.num_files >= 1 and r.size_in_bytes > 0 for r in rows.values())
    assert rows["taxi_trips"].row_count == rows["integrated_taxi_trips"].row_count == rows["taxi_trips_by_date"].row_count


def test_single_file_export_on_request(spark, small_dir):
    df = layouts.export_weather_csv(spark, small_dir, num_files=1)
    files = {r[0] for r in df.select(F.col("_metadata.file_path")).distinct().collect()}
    assert len(files) == 1
    assert df.count() == layouts.export_weather_csv(spark, small_dir).count()
