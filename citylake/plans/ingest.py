"""Loading jobs: raw sources to stored clean tables, and the integrated table.

Each load conforms, filters and deduplicates in one Spark job that writes
the table; the rows that passed the rules are counted during that same job.  Stores are written through
:class:`~citylake.store.TableStore`, so a stopped run leaves no partial
table and a rerun gives the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.contracts import AIR_QUALITY, TAXI_TRIPS, TAXI_ZONE_LOOKUP, WEATHER, TableContract
from citylake.operators import enrich
from citylake.operators.conform import conform
from citylake.operators.quality import REPORT_SCHEMA, apply_rules, dedupe, keep_predicate, mistyped_columns, validation_report
from citylake.sources.readers import RawTables, read_trip_files
from citylake.store import TableStore

INTEGRATED = "integrated_taxi_trips"

#: Stored trips lie in partitions by pickup day, so that a merge or a stream
#: reads and writes only the days that its batch touches.
PICKUP_DAY = "to_date(pu_datetime)"
VALIDATION_REPORT = "validation_report"

LOAD_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_removed", T.LongType()),
    ]
)


@dataclass
class LoadResult:
    table_name: str
    raw_rows: int
    passed_rows: int
    rows_written: int
    version: int
    report: DataFrame

    @property
    def removed_by_rules(self) -> int:
        return self.raw_rows - self.passed_rows

    @property
    def removed_as_duplicates(self) -> int:
        return self.passed_rows - self.rows_written


def load_source(store: TableStore, raw: DataFrame, contract: TableContract) -> LoadResult:
    """Conform ``raw`` to ``contract``, drop rule breakers, keep one row per
    key and store the result as the contract's table, replacing it."""
    conformed = conform(raw, contract)
    counted = Observation(f"{contract.name}_passed")
    # Observed after the last shuffle, where a task that runs again counts once.
    clean = dedupe(apply_rules(conformed, contract), contract, copies="_copies")
    by_day = "pu_datetime" in contract.column_names
    if by_day:
        clean = clean.repartitionByRange(int(store.spark.conf.get("spark.sql.shuffle.partitions")), "pu_datetime")
    clean = clean.observe(counted, F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows")).drop("_copies")
    raw_rows = raw.count()
    result = store.write(contract.name, clean, partition_by=PICKUP_DAY if by_day else None, rows_read=raw_rows)
    return LoadResult(
        contract.name, raw_rows, counted.get["rows"], result.rows_written, result.version,
        validation_report(conformed, contract),
    )


SOURCES = (
    ("trips", TAXI_TRIPS),
    ("zones", TAXI_ZONE_LOOKUP),
    ("weather", WEATHER),
    ("air_quality", AIR_QUALITY),
)


def build_integrated(store: TableStore, extra_air=(), extra_weather=(), air: DataFrame | None = None,
                     weather: DataFrame | None = None, trips: DataFrame | None = None, air_bound: int | None = None) -> DataFrame:
    """The integrated trip table over the stored clean tables (lazy).
    Row counts kept in the load history bound what is broadcast; ``air_bound``
    is that of ``air``, if it can have more rows than the stored readings."""
    air = air if air is not None else store.read(AIR_QUALITY.name)
    weather = weather if weather is not None else store.read(WEATHER.name)
    trips = trips if trips is not None else store.read(TAXI_TRIPS.name)
    return enrich.integrate_trips(
        trips,
        store.read(TAXI_ZONE_LOOKUP.name),
        air,
        weather,
        zone_bound=store.row_count(TAXI_ZONE_LOOKUP.name),
        air_bound=air_bound if air_bound is not None else store.row_count(AIR_QUALITY.name),
        weather_bound=store.row_count(WEATHER.name),
        extra_air=tuple(extra_air),
        extra_weather=tuple(extra_weather),
    )


def store_integrated(store: TableStore, integrated: DataFrame | None = None, rows_read: int | None = None):
    integrated = integrated if integrated is not None else build_integrated(store)
    if rows_read is None:
        rows_read = store.row_count(TAXI_TRIPS.name)
    return store.write(INTEGRATED, integrated, mode="overwrite", rows_read=rows_read, tag=joined_versions(store), source_version=store.version(TAXI_TRIPS.name))


def joined_versions(store: TableStore) -> str:
    """The versions of the tables that the integrated table joins, kept with
    it to tell when it is out of date."""
    return ",".join(f"{contract.name}={store.version(contract.name)}" for _, contract in SOURCES)


def complete_platform(spark: SparkSession, data_dir: str, store: TableStore) -> TableStore:
    """Load those of the four clean tables and the integrated table that
    ``store`` doesn't hold yet."""
    load_tables(spark, data_dir, store, *(key for key, _ in SOURCES))
    if not store.exists(INTEGRATED):
        store_integrated(store)
    return store


def load_tables(spark: SparkSession, data_dir: str, store: TableStore, *keys: str) -> TableStore:
    """Store the named clean tables (``trips``, ``zones``, ``weather``,
    ``air_quality``) that ``store`` doesn't hold yet, and no others."""
    raw = RawTables(spark, data_dir)
    for key, contract in SOURCES:
        if key in keys and not store.exists(contract.name):
            load_source(store, getattr(raw, key)(), contract)
    return store


def run_platform(spark: SparkSession, data_dir: str, store: TableStore) -> tuple[list[LoadResult], DataFrame]:
    """Load the four sources, store the clean tables and their validation
    reports, then build and store the integrated table.  Returns the load
    results and a summary with one row per stored table."""
    raw = RawTables(spark, data_dir)
    readers = {"trips": raw.trips, "zones": raw.zones, "weather": raw.weather, "air_quality": raw.air_quality}
    results = [load_source(store, readers[key](), contract) for key, contract in SOURCES]
    store.write(VALIDATION_REPORT, platform_reports(results).coalesce(1), mode="overwrite")
    clean_trips = results[0].rows_written
    integrated = store_integrated(store, rows_read=clean_trips)
    rows = [(r.table_name, r.raw_rows, r.rows_written, r.raw_rows - r.rows_written) for r in results]
    rows.append((INTEGRATED, clean_trips, integrated.rows_written, clean_trips - integrated.rows_written))
    return results, spark.createDataFrame(rows, LOAD_SUMMARY_SCHEMA)


def platform_reports(results: list[LoadResult]) -> DataFrame:
    out = results[0].report
    for r in results[1:]:
        out = out.unionByName(r.report)
    return out


def load_trip_files(store: TableStore, folder: str) -> DataFrame:
    """Load a folder of trip files, whose columns changed over time, into the
    clean trip table with its validation report. Returns one row per pickup month
    with the rows delivered, removed and written."""
    raw = read_trip_files(store.spark, folder)
    result = load_source(store, raw, TAXI_TRIPS)
    store.write(VALIDATION_REPORT, result.report.coalesce(1))
    month, one, none = F.trunc("pu_datetime", "month").alias("month"), F.lit(1).alias("raw"), F.lit(0)
    delivered = conform(raw, TAXI_TRIPS).select(month, one, keep_predicate(TAXI_TRIPS).cast("int").alias("passed"), none.alias("written"))
    written = store.read(TAXI_TRIPS.name).select(month, none.alias("raw"), none.alias("passed"), F.lit(1).alias("written"))
    return delivered.unionByName(written).groupBy("month").agg(
        F.sum("raw").alias("raw_rows"),
        (F.sum("raw") - F.sum("passed")).alias("removed_by_rules"),
        (F.sum("passed") - F.sum("written")).alias("removed_as_duplicates"),
        F.sum("written").alias("rows_written"),
    )


# Jobs of (spark, data_dir) ---------------------------------------------------

def _load_one(spark: SparkSession, data_dir: str, key: str, contract: TableContract) -> DataFrame:
    store = TableStore.fresh(spark, f"ingest-{contract.name}")
    raw = RawTables(spark, data_dir)
    readers = {"trips": raw.trips, "zones": raw.zones, "weather": raw.weather, "air_quality": raw.air_quality}
    load_source(store, readers[key](), contract)
    return store.read(contract.name)


def ingest_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean trip table and return it as stored."""
    return _load_one(spark, data_dir, "trips", TAXI_TRIPS)


def ingest_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean zone lookup (one row per zone id) and return it."""
    return _load_one(spark, data_dir, "zones", TAXI_ZONE_LOOKUP)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean hourly weather (one row per hour) and return it."""
    return _load_one(spark, data_dir, "weather", WEATHER)


def ingest_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean air readings (one per county and local time) and return them."""
    return _load_one(spark, data_dir, "air_quality", AIR_QUALITY)


def build_integrated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sources, store the integrated table and return it as stored."""
    store = TableStore.fresh(spark, "integrated")
    run_platform(spark, data_dir, store)
    return store.read(INTEGRATED)


def build_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four sources and the integrated table; rows per stored table."""
    store = TableStore.fresh(spark, "platform")
    _, summary = run_platform(spark, data_dir, store)
    return summary


def contract_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issues of each source before cleaning: empty tables, columns that the
    files lack or hold in another type, and nulls in required columns."""
    raw = RawTables(spark, data_dir)
    reports = []
    for key, contract in SOURCES:
        filed = raw.as_filed(key)
        declared = {f.name: f.dataType for f in getattr(raw, key)().schema}
        reports.append(validation_report(conform(filed, contract), contract))
        wrong = [(contract.name, c, "type_mismatch", None) for c in mistyped_columns(filed.schema, declared, contract)]
        if wrong:
            reports.append(spark.createDataFrame(wrong, REPORT_SCHEMA))
    return reduce(DataFrame.unionByName, reports)
