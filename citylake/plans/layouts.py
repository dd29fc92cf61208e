"""Trip layouts, exports and storage statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.contracts import TAXI_TRIPS, TAXI_TRIPS_UPDATE, TAXI_ZONE_LOOKUP, WEATHER
from citylake.operators import enrich
from citylake.plans.ingest import INTEGRATED, load_tables, run_platform
from citylake.plans.updates import apply_update
from citylake.sources.readers import RawTables
from citylake.sources.sinks import export_csv, export_parquet, read_csv_export, storage_stats
from citylake.store import TableStore, partition_text

BY_DATE = "taxi_trips_by_date"
BY_COUNTY = "taxi_trips_by_county"


def clustered(df: DataFrame, column: str, spark: SparkSession) -> DataFrame:
    """Rows range-partitioned by (``column``, pickup time) and sorted, so
    each task writes a contiguous run of partition values: about one file
    per value plus one per task, instead of one per value per task.  The
    pickup time in the range key splits a hot value over several tasks."""
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, column, "pu_datetime").sortWithinPartitions(column, "pu_datetime")


def trips_by_date_layout(store: TableStore) -> None:
    """Store the clean trips with ``pu_date``, partitioned by it."""
    trips = store.read(TAXI_TRIPS.name).withColumn("pu_date", F.to_date("pu_datetime"))
    store.write(BY_DATE, clustered(trips, "pu_date", store.spark), partition_by="pu_date", source_version=store.version(TAXI_TRIPS.name))


def extend_date_layout(store: TableStore) -> None:
    """Append the trips that merges added since the layout by date was written
    or last extended; build it anew if the trips themselves were."""
    known = store.last_write(BY_DATE).source_version if store.exists(BY_DATE) else None
    later = [r for r in store.table_history(TAXI_TRIPS.name) if known is None or r.table_version > known]
    if known is None or any(r.operation != "append" for r in later):
        trips_by_date_layout(store)
    elif later:
        added = store.read(TAXI_TRIPS.name, with_load_version=True).where(F.col("_load_version") > known).drop("_load_version")
        added = clustered(added.withColumn("pu_date", F.to_date("pu_datetime")), "pu_date", store.spark)
        store.write(BY_DATE, added, mode="append", source_version=store.version(TAXI_TRIPS.name))


def partition_files(table: DataFrame, column: str) -> DataFrame:
    """Rows, data files and bytes of each partition of a stored table, and the
    number of loads that wrote them, from file metadata."""
    files = table.groupBy(column, "_load_version", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")
    )
    return files.groupBy(column).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.count_distinct("_load_version").alias("loads"),
    )


def compact_partitions(store: TableStore, name: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each partition that has more of them than its size
    asks for, in one replacing write; returns the files before and after.

    A partition of up to ``target_bytes`` ends with one file.  A larger one is
    merged when several loads wrote to it, its rows dealt out over as many tasks
    as files are due.  Partitions that are in order aren't touched, so another
    run writes nothing, and a run that stops leaves the table as it was."""
    column = store.partitioning(name)

    def state() -> DataFrame:
        return partition_files(store.read(name, with_load_version=True), column)

    # One row per partition: the list is as long as the table has partitions.
    before = state().withColumn("value", partition_text(column)).withColumn("due", F.ceil(F.greatest(F.col("bytes"), F.lit(1)) / target_bytes)).collect()
    merge = [r for r in before if r.files > r.due and (r.due == 1 or r.loads > 1)]
    spark = store.spark
    if merge:
        due = spark.createDataFrame([(r.value, r.due) for r in merge], "_value string, _due long")
        values = [r[0] for r in due.select("_value").collect()]
        rows = store.read(name, partitions=values)
        columns = rows.columns
        rows = rows.withColumn("_value", partition_text(column)).join(F.broadcast(due), "_value")
        rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*columns), "_due"))
        merged = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "_value", "_slice").select(columns)
        store.write(name, merged, mode="replace", replaces=values, source_version=store.last_write(name).source_version)
    old = spark.createDataFrame([(r[0], r.files) for r in before], state().select(column, F.col("files").alias("files_before")).schema)
    after = state().select(F.col(column).alias("_column"), F.col("rows").alias("row_count"), F.col("files").alias("files_after"))
    return old.join(after, F.col(column).eqNullSafe(F.col("_column"))).select(column, "row_count", "files_before", "files_after")


def compact_trip_partitions(spark: SparkSession, data_dir: str, store: TableStore | None = None, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the trip update batch, carry its trips over to the layout by date,
    and merge the small files this leaves; files per date before and after."""
    store = load_tables(spark, data_dir, store or TableStore.fresh(spark, "compact"), "trips")
    extend_date_layout(store)
    apply_update(store, RawTables(spark, data_dir).trip_updates(), TAXI_TRIPS_UPDATE, TAXI_TRIPS)
    extend_date_layout(store)
    return compact_partitions(store, BY_DATE, target_bytes)


def trips_by_county_layout(store: TableStore) -> None:
    """Store trips with a known pickup county, partitioned by it, without
    trip distance."""
    trips = enrich.with_pickup_county(
        store.read(TAXI_TRIPS.name), store.read(TAXI_ZONE_LOOKUP.name), store.row_count(TAXI_ZONE_LOOKUP.name)
    ).select("pu_datetime", "do_datetime", "pu_location_id", "do_location_id", "fare_amount", "pu_county")
    store.write(BY_COUNTY, clustered(trips, "pu_county", store.spark), partition_by="pu_county")


def partition_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean trips partitioned by pickup date; return them read back."""
    store = load_tables(spark, data_dir, TableStore.fresh(spark, "by-date"), "trips")
    trips_by_date_layout(store)
    return store.read(BY_DATE)


def partition_trips_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trips with a known pickup county, partitioned by it; return them."""
    store = load_tables(spark, data_dir, TableStore.fresh(spark, "by-county"), "trips", "zones")
    trips_by_county_layout(store)
    return store.read(BY_COUNTY)


def export_weather_csv(spark: SparkSession, data_dir: str, num_files: int | None = None) -> DataFrame:
    """Export the clean weather table as text with a header; read it back."""
    store = load_tables(spark, data_dir, TableStore.fresh(spark, "weather-csv"), "weather")
    path = f"{store.root}/exports/weather_csv"
    weather = store.read(WEATHER.name)
    export_csv(weather, path, num_files)
    return read_csv_export(spark, path, weather.schema)


def export_trip_batch_parquet(spark: SparkSession, data_dir: str, num_files: int | None = None) -> DataFrame:
    """Export the raw trip update batch unchanged as Parquet; read it back."""
    path = f"{TableStore.fresh(spark, 'trip-batch').root}/exports/trip_updates"
    export_parquet(RawTables(spark, data_dir).trip_updates(), path, num_files)
    return spark.read.parquet(path)


STORED_TABLES = ("taxi_trips", "taxi_zone_lookup", "weather", "air_quality", INTEGRATED, BY_DATE, BY_COUNTY)


def table_storage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes of each stored table and trip layout."""
    store = TableStore.fresh(spark, "storage")
    run_platform(spark, data_dir, store)
    trips_by_date_layout(store)
    trips_by_county_layout(store)
    parts = [storage_stats(store.read(n)).select(F.lit(n).alias("table_name"), "*") for n in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
