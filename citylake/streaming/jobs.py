"""Continuous loads with Structured Streaming.

Sources declare their raw schema.  Progress is checkpointed in the store's
shared folder, and every micro-batch commits through the table store with
its batch id as a tag: a batch replayed after a restart finds its tag
already committed and is skipped, so no input row is applied twice and
none is lost.  ``availableNow`` triggers process what has arrived and stop.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.contracts import TAXI_TRIPS, TAXI_TRIPS_UPDATE, TAXI_ZONE_LOOKUP
from citylake.operators.conform import conform
from citylake.operators.enrich import as_role, bounded_broadcast
from citylake.operators.monitoring import RUN_KEY
from citylake.operators.quality import apply_rules, dedupe, keep_predicate
from citylake.plans.ingest import INTEGRATED, PICKUP_DAY, build_integrated, load_tables
from citylake.plans.updates import batch_counts, log_merges, new_batch_rows, register_schema_version
from citylake.session import is_folder
from citylake.sources.readers import LOAD_RUNS_SCHEMA, RAW_TRIP_SCHEMA
from citylake.store import TableStore, partition_text, partition_values, utc_now


#: Files of this size together make one micro-batch. Each has a fixed cost and reads
#: what is stored for its days, so their number must not follow that of the files.
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, data_dir: str, table: str, schema, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of one source (declared schema; micro-batches of
    up to ``bytes_per_batch``, or one larger file): one file, or a folder in which
    further files arrive under any name."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    path = f"{data_dir}/{table}.parquet"
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


STREAM_STARTS = "stream_starts"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _tag(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch by its stream's progress folder and its number, so
    that streams into one table don't take each other's batches for theirs."""
    return f"{checkpoint}#{batch_id}"


def _start_version(store: TableStore, table: str, checkpoint: str) -> int:
    """The version that ``table`` had when the stream first started, which is
    stored then and read at every restart."""
    if store.exists(STREAM_STARTS):
        known = store.read(STREAM_STARTS).where((F.col("stream") == checkpoint) & (F.col("table_name") == table)).collect()
        if known:
            return known[0]["version"]
    version = store.version(table)
    row = store.spark.createDataFrame([(checkpoint, table, version)], "stream string, table_name string, version long")
    store.write(STREAM_STARTS, row.coalesce(1), mode="append", known_rows=1)
    return version


def _committed(store: TableStore, table: str, tag: str) -> bool:
    return any(r.tag == tag for r in store.table_history(table))


def _run(stream: DataFrame, checkpoint: str, handler, mode: str = "append") -> None:
    """Process what has arrived.  Keys that a stream remembers are kept on the
    executors' disks (a stream that started otherwise goes on as it was)."""
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _by_time(rows: DataFrame) -> DataFrame:
    """Tasks write runs of pickup times, so a busy day is split and a quiet one whole."""
    return rows.repartitionByRange("pu_datetime")


def _same_key(a: str, b: str) -> Column:
    return reduce(Column.__and__, (F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in TAXI_TRIPS.primary_key))


def _rank(side: str) -> Column:
    """Orders the rows of one key: the smaller one survives."""
    values = [F.col(f"{side}.{c}") for c in TAXI_TRIPS.column_names if c not in TAXI_TRIPS.primary_key]
    return F.struct(*(x.alias(f"r{i}") for i, x in enumerate(y for v in values for y in (v.isNull(), v))))


def add_trips(store: TableStore, trips: DataFrame, tag: str | None = None) -> None:
    """Bring valid trips into the clean trip table, one survivor per key being kept.

    Trips with new keys are appended. Only a day on which an arriving trip beats
    the stored one of its key is written again. Both steps leave out what is stored
    already, so a load that stopped between them ends alike when it comes again.
    Of the stored trips, only the files of the batch's days and the row groups of
    its time span are read."""
    name = TAXI_TRIPS.name
    fresh = dedupe(trips, TAXI_TRIPS).persist()
    try:
        if not store.exists(name):
            store.write(name, _by_time(fresh), partition_by=PICKUP_DAY, tag=tag)
            return
        days = partition_values(fresh, PICKUP_DAY)
        first, last = fresh.agg(F.min("pu_datetime"), F.max("pu_datetime")).first()

        def stored_trips() -> DataFrame:
            time = F.col("pu_datetime")
            return store.read(name, partitions=days).where(time.between(F.lit(first), F.lit(last)) | time.isNull()).alias("old")

        better = fresh.alias("new").join(stored_trips(), _same_key("new", "old")).where(_rank("new") < _rank("old"))
        beaten = partition_values(better.select("new.*"), PICKUP_DAY)
        if beaten:
            rows = store.read(name, partitions=beaten).unionByName(fresh.where(partition_text(PICKUP_DAY).isin(beaten)))
            store.write(name, _by_time(dedupe(rows, TAXI_TRIPS)), mode="replace", replaces=beaten)
        unknown = fresh.alias("new").join(stored_trips(), _same_key("new", "old"), "left_anti")
        store.write(name, _by_time(unknown), mode="append", skip_empty=True, tag=tag)
    finally:
        fresh.unpersist()


def follow_trips(store: TableStore) -> None:
    """Bring the integrated table up to the stored trips: days that were written
    again are widened again, appended trips are widened and appended. The history
    tells which trips the table reflects, so a stop in between loses nothing."""
    history = store.table_history(TAXI_TRIPS.name)
    if not history:
        return
    known = store.last_write(INTEGRATED).source_version if store.exists(INTEGRATED) else None
    later = [r for r in history if known is None or r.table_version > known]
    latest = history[-1].table_version
    if known is None or store.partitioning(INTEGRATED) != PICKUP_DAY or any(r.operation not in ("append", "replace") for r in later):
        store.write(INTEGRATED, _by_time(build_integrated(store)), partition_by=PICKUP_DAY, source_version=latest)
        return
    replaced = sorted({day for r in later for day in r.replaces or ()})
    appended = any(r.operation == "append" for r in later)
    if replaced:
        widened = build_integrated(store, trips=store.read(TAXI_TRIPS.name, partitions=replaced))
        store.write(INTEGRATED, _by_time(widened), mode="replace", replaces=replaced, source_version=known if appended else latest)
    if appended:
        added = store.read(TAXI_TRIPS.name, with_load_version=True).where(F.col("_load_version") > known).drop("_load_version")
        added = added.where(~partition_text(PICKUP_DAY).isin(replaced))
        store.write(INTEGRATED, _by_time(build_integrated(store, trips=added)), mode="append", source_version=latest)


def ingest_trip_stream(store: TableStore, stream: DataFrame, checkpoint: str, integrate: bool = False) -> None:
    """Keep the clean trip table equal to cleaning all rows seen so far: of the
    rows of a key the smallest survives (by fare, then distance, nulls last), so
    the arrival order does not matter.  With ``integrate`` the integrated table
    follows after every micro-batch."""
    name = TAXI_TRIPS.name
    if store.exists(name) and store.partitioning(name) != PICKUP_DAY:
        store.write(name, _by_time(store.read(name)), partition_by=PICKUP_DAY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(checkpoint, batch_id)
        if not _committed(store, name, tag):
            add_trips(store, apply_rules(conform(batch, TAXI_TRIPS), TAXI_TRIPS), tag)
        if integrate:
            follow_trips(store)

    if integrate:
        follow_trips(store)
    _run(stream, checkpoint, handle)


def merge_trip_stream(store: TableStore, stream: DataFrame, checkpoint: str) -> None:
    """Append each micro-batch's valid rows that no row of the table as it
    stood before the stream began equals (nulls equal); log a monitor row
    per micro-batch that inserted rows."""
    name = TAXI_TRIPS.name
    start_version = _start_version(store, name, checkpoint)
    contract = TAXI_TRIPS_UPDATE.inherit_from(TAXI_TRIPS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(checkpoint, batch_id)
        if _committed(store, name, tag):
            return
        start = utc_now()
        conformed = conform(batch, contract).persist()
        try:
            keep = keep_predicate(contract, conformed.columns)
            processed, failures = batch_counts(conformed, keep)
            new_rows = new_batch_rows(store, conformed.filter(keep), TAXI_TRIPS, start_version)
            store.write(name, new_rows, mode="append", skip_empty=True, tag=tag, started_at=start,
                        rows_read=processed, rows_failed=failures)
        finally:
            conformed.unpersist()
        log_merges(store, name)

    register_schema_version(store, name)
    log_merges(store, name)
    _run(stream, checkpoint, handle)


def _replace_result(store: TableStore, name: str, checkpoint: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(checkpoint, batch_id)
        if not _committed(store, name, tag):
            store.write(name, batch, mode="overwrite", tag=tag)

    return handle


# Jobs of (spark, data_dir) ---------------------------------------------------

def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips into the clean trip table; return it."""
    store = TableStore.fresh(spark, "stream-ingest")
    ingest_trip_stream(store, file_stream(spark, data_dir, "trip_records", RAW_TRIP_SCHEMA), f"{store.root}/_streams/ingest")
    return store.read(TAXI_TRIPS.name)


def stream_integrated_trips(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stream the raw trips into the clean and the integrated trip table; return
    the latter.  On a store that is kept, the stream goes on where it stopped."""
    store = load_tables(spark, data_dir, store or TableStore.fresh(spark, "stream-integrated"), "zones", "weather", "air_quality")
    stream = file_stream(spark, data_dir, "trip_records", RAW_TRIP_SCHEMA)
    ingest_trip_stream(store, stream, f"{store.root}/_streams/integrated", integrate=True)
    return store.read(INTEGRATED)


def stream_merge_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the trip update files into the clean trip table; return it."""
    store = load_tables(spark, data_dir, TableStore.fresh(spark, "stream-merge"), "trips")
    merge_trip_stream(store, file_stream(spark, data_dir, "trip_updates", RAW_TRIP_SCHEMA), f"{store.root}/_streams/merge")
    return store.read(TAXI_TRIPS.name)


def hourly_county_counts(trips: DataFrame, zones: DataFrame, zone_rows: int) -> DataFrame:
    """Running trips per pickup county and pickup hour over a stream of raw
    trips: cleaned, one row per trip key, no watermark, so late rows count
    in their own hour however late they come."""
    valid = apply_rules(conform(trips, TAXI_TRIPS), TAXI_TRIPS)
    unique = valid.dropDuplicates(list(TAXI_TRIPS.primary_key))
    counties = as_role(zones, "pu", ("location_id", "county"))
    counted = unique.join(bounded_broadcast(counties, zone_rows), "pu_location_id", "left")
    windows = counted.groupBy("pu_county", F.window("pu_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    return windows.select(
        "pu_county", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips"
    )


def stream_hourly_county_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw trips into running trips per pickup county and hour."""
    store = load_tables(spark, data_dir, TableStore.fresh(spark, "stream-demand"), "zones")
    counts = hourly_county_counts(
        file_stream(spark, data_dir, "trip_records", RAW_TRIP_SCHEMA),
        store.read(TAXI_ZONE_LOOKUP.name),
        store.row_count(TAXI_ZONE_LOOKUP.name),
    )
    progress = f"{store.root}/_streams/demand"
    _run(counts, progress, _replace_result(store, "hourly_county_demand", progress), mode="complete")
    return store.read("hourly_county_demand")


def run_failure_counts(runs: DataFrame) -> DataFrame:
    """Running count of failed runs per table; a run logged twice, even in
    different micro-batches, counts once."""
    failed = runs.filter(F.col("validation_failures") > 0).dropDuplicates(list(RUN_KEY))
    return failed.groupBy("table_name").agg(F.count(F.lit(1)).alias("failure_count"))


def stream_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load-run log into a running ranking of failed runs."""
    store = TableStore.fresh(spark, "stream-failures")
    counts = run_failure_counts(file_stream(spark, data_dir, "load_runs", LOAD_RUNS_SCHEMA))
    progress = f"{store.root}/_streams/failures"
    _run(counts, progress, _replace_result(store, "run_failures", progress), mode="complete")
    return store.read("run_failures")
