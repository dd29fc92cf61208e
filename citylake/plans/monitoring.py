"""Monitoring jobs over the load-run log in a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.operators import monitoring as M
from citylake.sources.readers import RawTables

DEFAULT_TABLE = "taxi_trips"


def table_load_history(spark: SparkSession, data_dir: str, table_name: str = DEFAULT_TABLE) -> DataFrame:
    """Versions of one table recorded by earlier load runs, newest first."""
    return M.table_load_history(RawTables(spark, data_dir).load_runs(), table_name)


def tables_by_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables ranked by their number of runs with validation failures."""
    return M.tables_by_failures(RawTables(spark, data_dir).load_runs())


def avg_run_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole-second length of finished runs per table, longest first."""
    return M.avg_run_seconds(RawTables(spark, data_dir).load_runs())


TABLE_LOAD_HISTORY_SQL = """
SELECT DISTINCT delta_version, schema_version, execution_start_time, execution_end_time,
       processed_records, inserted_records
FROM load_runs WHERE table_name = 'taxi_trips'
ORDER BY delta_version DESC
"""

TABLES_BY_FAILURES_SQL = """
SELECT table_name, count(*) AS failure_count
FROM (SELECT DISTINCT table_name, delta_version FROM load_runs WHERE validation_failures > 0)
GROUP BY 1 ORDER BY failure_count DESC, table_name
"""

AVG_RUN_SECONDS_SQL = """
SELECT table_name, avg(date_sub('second', execution_start_time, execution_end_time)) AS average_execution_time
FROM (SELECT DISTINCT table_name, delta_version, execution_start_time, execution_end_time
      FROM load_runs WHERE execution_end_time IS NOT NULL)
GROUP BY 1 ORDER BY average_execution_time DESC, table_name
"""

MONITORING_SQL = {
    "table_load_history": TABLE_LOAD_HISTORY_SQL,
    "tables_by_failures": TABLES_BY_FAILURES_SQL,
    "avg_run_seconds": AVG_RUN_SECONDS_SQL,
}
