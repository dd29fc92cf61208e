"""Questions over the log of load runs (one row per run; a run restarted
after a failure may be logged twice, identically)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions.columns import whole_seconds_between

RUN_KEY = ("table_name", "delta_version")


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run (table, version); repeated log rows are identical."""
    return runs.dropDuplicates(list(RUN_KEY))


def table_load_history(runs: DataFrame, table_name: str) -> DataFrame:
    """Versions of one table, newest first, with what each run read and
    inserted."""
    return (
        distinct_runs(runs.filter(F.col("table_name") == F.lit(table_name)))
        .select(
            "delta_version", "schema_version", "execution_start_time", "execution_end_time",
            "processed_records", "inserted_records",
        )
        .orderBy(F.col("delta_version").desc())
    )


def tables_by_failures(runs: DataFrame) -> DataFrame:
    """Tables ranked by the number of runs with validation failures."""
    failed = runs.filter(F.col("validation_failures") > 0).select(*RUN_KEY).distinct()
    return (
        failed.groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("failure_count"))
        .orderBy(F.col("failure_count").desc(), F.col("table_name"))
    )


def avg_run_seconds(runs: DataFrame) -> DataFrame:
    """Mean whole-second length of finished runs per table, longest first."""
    finished = distinct_runs(runs.filter(F.col("execution_end_time").isNotNull()))
    return (
        finished.groupBy("table_name")
        .agg(
            F.avg(whole_seconds_between("execution_start_time", "execution_end_time")).alias(
                "average_execution_time"
            )
        )
        .orderBy(F.col("average_execution_time").desc(), F.col("table_name"))
    )
