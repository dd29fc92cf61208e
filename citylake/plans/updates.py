"""Incremental loads: schema registry, validated merges with additive schema
evolution, key upserts, run monitoring, and the rebuild that follows.

A merge counts the batch and appends only new rows as a new table version.  Replaying a batch finds
every row already present, writes nothing and logs nothing, so a run
restarted after a stop never inserts twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.contracts import (
    AIR_QUALITY,
    AIR_QUALITY_UPDATE,
    TAXI_TRIPS,
    TAXI_TRIPS_UPDATE,
    WEATHER,
    WEATHER_UPDATE,
    TableContract,
)
from citylake.functions.columns import hour_floor
from citylake.operators import enrich
from citylake.operators.conform import conform
from citylake.operators.incremental import (
    insert_new_rows,
    latest_origin_survivors,
    schema_hash,
    upsert_by_key,
)
from citylake.operators.quality import apply_rules, check_counts, keep_predicate, survivors
from citylake.plans.ingest import INTEGRATED, build_integrated, load_tables, run_platform, store_integrated
from citylake.sources.readers import RawTables
from citylake.store import TableStore, partition_values, utc_now

SCHEMA_REGISTRY = "schema_versions"
PIPELINE_MONITOR = "pipeline_monitor"

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("schema_version", T.LongType()),
        T.StructField("schema_hash", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("table_version", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

MONITOR_SCHEMA = T.StructType(
    [
        T.StructField("execution_start_time", T.TimestampType()),
        T.StructField("execution_end_time", T.TimestampType()),
        T.StructField("processed_records", T.LongType()),
        T.StructField("inserted_records", T.LongType()),
        T.StructField("rejected_records", T.LongType()),
        T.StructField("validation_failures", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("schema_version", T.LongType()),
        T.StructField("delta_version", T.LongType()),
        T.StructField("updated_records", T.LongType()),
    ]
)

RUN_SUMMARY_COLUMNS = (
    "table_name", "processed_records", "inserted_records", "rejected_records",
    "validation_failures", "schema_version",
)


# Schema registry ---------------------------------------------------------

def registry_rows(store: TableStore, table_name: str | None = None) -> list:
    if not store.exists(SCHEMA_REGISTRY):
        return []
    reg = store.read(SCHEMA_REGISTRY)
    if table_name is not None:
        reg = reg.filter(F.col("table_name") == table_name)
    return sorted(reg.collect(), key=lambda r: r.schema_version)


def register_schema_version(store: TableStore, table_name: str, clock: dt.datetime | None = None) -> int:
    """Register the table's current schema.  A new version (starting at 0)
    is added only when the schema differs from the latest registered one,
    so schemas A, B, A give versions 0, 1, 2."""
    schema = store.read(table_name).schema
    digest = schema_hash(schema)
    rows = registry_rows(store, table_name)
    if rows and rows[-1].schema_hash == digest:
        return rows[-1].schema_version
    version = rows[-1].schema_version + 1 if rows else 0
    entry = store.spark.createDataFrame(
        [(table_name, version, digest, schema.json(), store.version(table_name), clock or utc_now())],
        REGISTRY_SCHEMA,
    )
    store.write(SCHEMA_REGISTRY, entry.coalesce(1), mode="append", known_rows=1)
    return version


def current_schema_version(store: TableStore, table_name: str, clock: dt.datetime | None = None) -> int:
    """Register if needed, then the highest version of the table."""
    register_schema_version(store, table_name, clock)
    return max(r.schema_version for r in registry_rows(store, table_name))


# Merges ------------------------------------------------------------------

@dataclass
class MergeRun:
    table_name: str
    processed: int
    inserted: int
    failures: int
    schema_version: int
    table_version: int
    updated: int | None = None

    @property
    def rejected(self) -> int:
        return self.processed - self.inserted


def _log_run(store: TableStore, run: MergeRun, start: dt.datetime, end: dt.datetime | None = None) -> None:
    row = (
        start, end or utc_now(), run.processed, run.inserted, run.rejected, run.failures,
        run.table_name, run.schema_version, run.table_version, run.updated,
    )
    store.write(
        PIPELINE_MONITOR, store.spark.createDataFrame([row], MONITOR_SCHEMA).coalesce(1), mode="append", known_rows=1
    )


def log_merges(store: TableStore, name: str, clock: dt.datetime | None = None) -> None:
    """Log every merge that stored rows in the table and has no monitor row
    yet.  All values come from the load history, so a run that stopped after
    storing its rows is logged, as it was, by the next one."""
    logged = None
    if store.exists(PIPELINE_MONITOR):
        monitor = store.read(PIPELINE_MONITOR).where(F.col("table_name") == name)
        logged = monitor.agg(F.max("delta_version")).first()[0]
    for r in store.table_history(name):
        merged = r.operation == "append" and r.rows_failed is not None and r.rows_written > 0
        if merged and (logged is None or r.table_version > logged):
            version = current_schema_version(store, name, clock)
            run = MergeRun(name, r.rows_read, r.rows_written, r.rows_failed, version, r.table_version)
            _log_run(store, run, r.started_at, r.loaded_at)


def batch_counts(batch: DataFrame, keep: Column) -> tuple[int, int]:
    """(rows, rows that fail validation) of a batch.  Counted by a query of its
    own: counts observed on the way would grow when lost tasks run again."""
    return tuple(batch.agg(F.count(F.lit(1)), F.count_if(~keep)).first())


def new_batch_rows(store: TableStore, batch: DataFrame, contract: TableContract, as_of: int | None = None) -> DataFrame:
    """Batch rows that equal no row of the contract's stored table, as it is or
    as version ``as_of`` left it.  Of a partitioned table only the files of the
    batch's partitions are read."""
    layout, time = store.partitioning(contract.name), time_key(contract)
    if not layout:
        return insert_new_rows(store.read(contract.name, as_of=as_of), batch, contract.column_names, time)
    target = store.read(contract.name, as_of=as_of, partitions=partition_values(batch, layout))
    return insert_new_rows(target, batch, contract.column_names).repartitionByRange(time)


def merge_batch(
    store: TableStore,
    raw_batch: DataFrame,
    update_contract: TableContract,
    base_contract: TableContract,
    clock: dt.datetime | None = None,
) -> MergeRun:
    """Validate a batch under its contract (keys and rules inherited from the
    base contract), append the valid rows not already in the table and register
    the resulting schema.  Rows equal to a target row in every base column
    (nulls equal) are not inserted; new columns such as ``humidity`` join the
    table and read null on older rows."""
    start = utc_now()
    name = base_contract.name
    contract = update_contract.inherit_from(base_contract)
    batch = conform(raw_batch, contract)
    keep = keep_predicate(contract, batch.columns)
    processed, failures = batch_counts(batch, keep)
    new_rows = new_batch_rows(store, batch.filter(keep), base_contract)
    adds_columns = not set(batch.columns) <= set(store.read(name).columns)
    result = store.write(name, new_rows, mode="append", skip_empty=not adds_columns, loaded_at=clock,
                         started_at=start, rows_read=processed, rows_failed=failures)
    version = current_schema_version(store, name, clock)
    return MergeRun(name, processed, result.rows_written, failures, version, store.version(name))


def apply_update(
    store: TableStore,
    raw_batch: DataFrame,
    update_contract: TableContract,
    base_contract: TableContract,
    clock: dt.datetime | None = None,
) -> MergeRun:
    """Merge a batch (:func:`merge_batch`) and log the run, after any earlier
    run that stopped before it was logged."""
    log_merges(store, base_contract.name, clock)
    run = merge_batch(store, raw_batch, update_contract, base_contract, clock)
    log_merges(store, base_contract.name, clock)
    return run


def upsert_update(
    store: TableStore,
    raw_batch: DataFrame,
    update_contract: TableContract,
    base_contract: TableContract,
    clock: dt.datetime | None = None,
) -> MergeRun:
    """Merge a batch by primary key: the batch's survivor per key (the ingest
    survivor rule, new columns compared last) replaces the target row with
    that key or is inserted; other target rows stay, and so do the values of
    columns that the batch lacks.  The table is rewritten as a new version,
    unless the batch changes nothing: then nothing is written or logged."""
    start = utc_now()
    name = base_contract.name
    log_merges(store, name, clock)
    key = list(base_contract.primary_key)
    contract = update_contract.inherit_from(base_contract)
    batch = conform(raw_batch, contract)
    keep = keep_predicate(contract, batch.columns)
    processed, failures = batch_counts(batch, keep)
    valid = batch.filter(keep)
    target = store.read(name)
    order = [c for c in batch.columns if c not in key]
    best = survivors(valid, key, order)
    counts = best.join(target.select(*key).dropDuplicates().withColumn("_hit", F.lit(1)), key, "left").agg(
        F.count(F.lit(1)).alias("touched"), F.count("_hit").alias("updated")
    ).collect()[0]
    known = [c for c in batch.columns if c in target.columns]
    if known == batch.columns and insert_new_rows(target, best, known).isEmpty():
        version = store.version(name)
        return MergeRun(name, processed, 0, failures, current_schema_version(store, name, clock), version, updated=0)
    kept = [c for c in target.columns if c not in batch.columns]
    merged = upsert_by_key(target, valid, key, order).select(*batch.columns, *kept)
    store.write(name, merged, mode="overwrite", loaded_at=clock)
    schema_version = current_schema_version(store, name, clock)
    inserted = counts["touched"] - counts["updated"]
    run = MergeRun(name, processed, inserted, failures, schema_version,
                   store.version(name), updated=counts["updated"])
    _log_run(store, run, start)
    return run


def time_key(contract: TableContract) -> str | None:
    """The first timestamp column of the contract's key, used to narrow a
    merge to the days a batch touches."""
    for c in contract.primary_key:
        if contract.column(c).type == "timestamp":
            return c
    return None


UPDATE_SOURCES = (
    ("trip_updates", TAXI_TRIPS_UPDATE, TAXI_TRIPS),
    ("weather_updates", WEATHER_UPDATE, WEATHER),
    ("air_quality_updates", AIR_QUALITY_UPDATE, AIR_QUALITY),
)


def _batch(raw: RawTables, source: str) -> DataFrame:
    return {"trip_updates": raw.trip_updates, "weather_updates": raw.weather_updates,
            "air_quality_updates": raw.air_quality_updates}[source]()


def run_all_updates(spark: SparkSession, data_dir: str, store: TableStore, clock: dt.datetime | None = None) -> list[MergeRun]:
    """Register the current schemas, then validate, merge and log the trip,
    weather and air-quality batches in turn."""
    raw = RawTables(spark, data_dir)
    for _, _, base in UPDATE_SOURCES:
        register_schema_version(store, base.name, clock)
    return [apply_update(store, _batch(raw, src), upd, base, clock) for src, upd, base in UPDATE_SOURCES]


def runs_frame(spark: SparkSession, runs: list[MergeRun]) -> DataFrame:
    schema = T.StructType(
        [T.StructField("table_name", T.StringType())]
        + [T.StructField(c, T.LongType()) for c in RUN_SUMMARY_COLUMNS[1:]]
    )
    rows = [
        (r.table_name, r.processed, r.inserted, r.rejected, r.failures, r.schema_version)
        for r in runs
        if r.inserted > 0
    ]
    return spark.createDataFrame(rows, schema)


def merged_integrated(store: TableStore) -> DataFrame:
    """The integrated table over merged tables, with ``aqi`` and
    ``humidity``.  Where merging left several readings for one key, the
    reading from the latest load wins, then the ingest survivor rule."""
    weather = store.read(WEATHER.name, with_load_version=True)
    weather = latest_origin_survivors(weather, ["datetime"], [c for c in weather.columns if c not in ("datetime", "_load_version")])
    air = store.read(AIR_QUALITY.name, with_load_version=True)
    if "aqi" not in air.columns:
        air = air.withColumn("aqi", F.lit(None).cast("float"))
    air = latest_origin_survivors(air, ["county", "datetime"], ["measurement", "aqi"])
    hourly = air.select("county", hour_floor("datetime").alias("hour"), "datetime", "measurement", "aqi")
    air_hourly = survivors(hourly, ["county", "hour"], ["datetime", "measurement", "aqi"]).select(
        "county", "hour", "measurement", "aqi"
    )
    if "humidity" not in weather.columns:
        weather = weather.withColumn("humidity", F.lit(None).cast("int"))
    return build_integrated(
        store, extra_air=("aqi",), extra_weather=("humidity",), air=air_hourly, weather=weather.drop("_load_version")
    )


# Jobs of (spark, data_dir) ------------------------------------------------

def _store(spark: SparkSession, data_dir: str, label: str, *tables: str) -> TableStore:
    """A new store with the clean tables that a job reads."""
    return load_tables(spark, data_dir, TableStore.fresh(spark, label), *tables)


def apply_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean trip table after merging the trip update batch."""
    store = _store(spark, data_dir, "trip-updates", "trips")
    apply_update(store, RawTables(spark, data_dir).trip_updates(), TAXI_TRIPS_UPDATE, TAXI_TRIPS)
    return store.read(TAXI_TRIPS.name)


def apply_weather_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean weather table after merging the batch that adds humidity."""
    store = _store(spark, data_dir, "weather-updates", "weather")
    register_schema_version(store, WEATHER.name)
    apply_update(store, RawTables(spark, data_dir).weather_updates(), WEATHER_UPDATE, WEATHER)
    return store.read(WEATHER.name)


def apply_air_quality_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean air table after merging the batch that adds aqi."""
    store = _store(spark, data_dir, "air-updates", "air_quality")
    register_schema_version(store, AIR_QUALITY.name)
    apply_update(store, RawTables(spark, data_dir).air_quality_updates(), AIR_QUALITY_UPDATE, AIR_QUALITY)
    return store.read(AIR_QUALITY.name)


def apply_all_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's monitor rows, one per table that received rows."""
    store = _store(spark, data_dir, "all-updates", "trips", "weather", "air_quality")
    return runs_frame(spark, run_all_updates(spark, data_dir, store))


def upsert_weather_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table after replacing or inserting batch hours by key."""
    store = _store(spark, data_dir, "weather-upsert", "weather")
    upsert_update(store, RawTables(spark, data_dir).weather_updates(), WEATHER_UPDATE, WEATHER)
    return store.read(WEATHER.name)


def upsert_air_quality_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The air table after replacing or inserting batch readings by key."""
    store = _store(spark, data_dir, "air-upsert", "air_quality")
    upsert_update(store, RawTables(spark, data_dir).air_quality_updates(), AIR_QUALITY_UPDATE, AIR_QUALITY)
    return store.read(AIR_QUALITY.name)


def schema_version_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries after the platform build and after all updates."""
    store = _store(spark, data_dir, "registry", "trips", "weather", "air_quality")
    for base in (TAXI_TRIPS, WEATHER, AIR_QUALITY):
        register_schema_version(store, base.name)
    run_all_updates(spark, data_dir, store)
    return store.read(SCHEMA_REGISTRY).select("table_name", "schema_version", "schema_hash", "created_at")


def validate_update_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per check for each update batch under its inherited
    contract."""
    raw = RawTables(spark, data_dir)
    frames = []
    for src, upd, base in UPDATE_SOURCES:
        contract = upd.inherit_from(base)
        frames.append(check_counts(conform(_batch(raw, src), contract), contract, base.name))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def refresh_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, merge all updates, rebuild the integrated table with aqi and
    humidity, then refresh the stale products; returns the rebuilt table."""
    from citylake.plans.products import refresh_products

    store = TableStore.fresh(spark, "refresh-after-updates")
    run_platform(spark, data_dir, store)
    clock = utc_now()
    from citylake.plans.products import publish_products

    publish_products(store, clock)
    run_all_updates(spark, data_dir, store, clock)
    store_integrated(store, merged_integrated(store))
    refresh_products(store, clock)
    return store.read(INTEGRATED)
