"""Synthetic update batches drawn from profiles of the raw sources.

Profiles are small (one row per column) and are read on the driver to
parameterise the draws; the batches themselves are built by Spark from
``spark.range`` rows, and value pools are joined, never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.contracts import WEATHER
from citylake.functions.columns import lenient_double, lenient_int, timestamp_from_parts
from citylake.operators.enrich import bounded_broadcast
from citylake.operators.synth import (
    clipped_normal,
    dense_index,
    draw_categoricals,
    hourly_sequence,
    inject_duplicates as add_duplicates,
    profile_columns,
    uniform,
    value_pools,
)
from citylake.sources.readers import (
    AIR_SITE_COLUMNS,
    RAW_AIR_UPDATE_SCHEMA,
    RAW_TRIP_SCHEMA,
    RAW_WEATHER_COLUMNS,
    RawTables,
    WEATHER_MEASURES,
)
from citylake.sources.sinks import export_csv, export_parquet, read_csv_export
from citylake.store import TableStore

SEED = 42
TRIP_CATEGORIES = ("VendorID", "passenger_count", "RatecodeID", "store_and_fwd_flag", "PULocationID",
                   "DOLocationID", "payment_type")
TRIP_MEASURES = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee")
WEATHER_CATEGORIES = ("rhum", "wdir", "wpgt", "cldc", "coco") + tuple(f"{m}_source" for m in WEATHER_MEASURES)
WEATHER_NORMALS = ("temp", "prcp", "wspd", "pres")


def _ntz(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def share_of(rows: int, fraction: float) -> int:
    """``fraction`` of ``rows`` rounded half up, in exact integer arithmetic
    for fractions given in tenths of a percent."""
    per_mille = int(round(fraction * 1000))
    return (rows * per_mille + 500) // 1000


def _numeric_stats(df: DataFrame, columns) -> dict:
    """Mean, sample stddev, min and max per column.  Sums are taken over
    fixed-point decimals, which add exactly in any order, so the draws they
    parameterise do not depend on how the input is partitioned."""
    aggs = []
    for i, c in enumerate(columns):
        v = lenient_double(c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.sum(v.cast("decimal(28,8)")).alias(f"s{i}"),
            F.sum((v * v).cast("decimal(38,8)")).alias(f"q{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for i, c in enumerate(columns):
        n, total, squares = row[f"n{i}"], row[f"s{i}"], row[f"q{i}"]
        if not n:
            out[c] = (None, None, None, None)
            continue
        mean = total / n
        var = (squares - total * total / n) / (n - 1) if n > 1 else None
        std = float(var) ** 0.5 if var is not None and var > 0 else (0.0 if var is not None else None)
        out[c] = (float(mean), std, row[f"lo{i}"], row[f"hi{i}"])
    return out


def _normal_column(seed, name, stats):
    mean, std, lo, hi = stats
    if mean is None:
        return F.lit(None).cast("double")
    return clipped_normal(seed, name, F.col("id"), mean, std or 0.0, lo, hi)


def _stored_pools(raw: DataFrame, columns) -> DataFrame:
    """The value pools of ``columns``, stored once: every drawn column reads its
    own from there instead of the whole source."""
    store = TableStore.fresh(raw.sparkSession, "value-pools")
    store.write("pools", value_pools(raw, list(columns)), partition_by="column_name")
    return store.read("pools")


def generate_trip_batch(raw: DataFrame, seed: int = SEED, fraction: float = 0.1, duplicate_fraction: float = 0.02) -> DataFrame:
    """A synthetic raw trip batch of round(fraction x rows) new rows plus a
    seeded ~2% replay of original rows; same columns and types as ``raw``."""
    spark = raw.sparkSession
    summary = raw.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("tpep_pickup_datetime").alias("lo"),
        F.max("tpep_pickup_datetime").alias("hi"),
        F.avg(F.unix_micros(F.col("tpep_dropoff_datetime").cast("timestamp"))
              - F.unix_micros(F.col("tpep_pickup_datetime").cast("timestamp"))).alias("dur"),
    ).collect()[0]
    n = share_of(summary["n"], fraction)
    stats = _numeric_stats(raw, TRIP_MEASURES)
    pools = _stored_pools(raw, TRIP_CATEGORIES)
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    batch = spark.range(n)
    if summary["lo"] is not None:
        span = int((summary["hi"] - summary["lo"]).total_seconds()) + 1
        offset = F.floor(uniform(seed, "tpep_pickup_datetime", F.col("id")) * F.lit(span)).cast("bigint")
        pickup = F.timestamp_add("SECOND", offset, _ntz(summary["lo"]))
        duration = int(round((summary["dur"] or 0) / 1_000_000))
        batch = batch.withColumn("tpep_pickup_datetime", pickup).withColumn(
            "tpep_dropoff_datetime", F.timestamp_add("SECOND", F.lit(duration), F.col("tpep_pickup_datetime"))
        )
    else:
        batch = batch.withColumn("tpep_pickup_datetime", F.lit(None).cast("timestamp_ntz")).withColumn(
            "tpep_dropoff_datetime", F.lit(None).cast("timestamp_ntz"))
    for c in TRIP_MEASURES:
        batch = batch.withColumn(c, _normal_column(seed, c, stats[c]))
    batch = draw_categoricals(batch, pools, seed, types)
    batch = batch.select(*[F.col(f.name).cast(f.dataType) for f in RAW_TRIP_SCHEMA.fields if f.name in raw.columns])
    return add_duplicates(batch, raw, duplicate_fraction, seed)


def generate_weather_batch(raw: DataFrame, seed: int = SEED, start: dt.datetime | None = None) -> DataFrame:
    """As many hourly rows as ``raw``, from midnight of its latest valid
    date; measures drawn per column, ``humidity`` = rhum clamped to 20..100.
    All columns text."""
    spark = raw.sparkSession
    valid_time = timestamp_from_parts("year", "month", "day", "hour")
    summary = raw.agg(F.count(F.lit(1)).alias("n"), F.max(valid_time).alias("latest")).collect()[0]
    n = summary["n"]
    if start is None:
        latest = summary["latest"] or dt.datetime(1970, 1, 1)
        start = dt.datetime(latest.year, latest.month, latest.day)
    stats = _numeric_stats(raw, WEATHER_NORMALS)
    pools = _stored_pools(raw, WEATHER_CATEGORIES)
    batch = hourly_sequence(spark, start, n).withColumnRenamed("hour", "_t").select(
        "id",
        F.year("_t").cast("string").alias("year"),
        F.month("_t").cast("string").alias("month"),
        F.dayofmonth("_t").cast("string").alias("day"),
        F.hour("_t").cast("string").alias("hour"),
    )
    for c in WEATHER_NORMALS:
        batch = batch.withColumn(c, _normal_column(seed, c, stats[c]).cast("string"))
    batch = batch.withColumn("snwd", F.lit("0"))
    batch = draw_categoricals(batch, pools, seed, {})
    humidity = F.least(F.lit(100), F.greatest(F.lit(20), lenient_int("rhum")))
    batch = batch.withColumn("humidity", F.when(lenient_int("rhum").isNotNull(), humidity).cast("string"))
    return batch.select(*RAW_WEATHER_COLUMNS, "humidity")


def generate_air_batch(raw: DataFrame, seed: int = SEED, fraction: float = 0.1, run_date: dt.date | None = None) -> DataFrame:
    """round(fraction x rows) hourly readings from midnight of the latest GMT
    date; one site combination per row, drawn uniformly; local time is GMT
    minus 6 hours; ``aqi`` uniform in 0..499.  All columns text."""
    spark = raw.sparkSession
    summary = raw.agg(F.count(F.lit(1)).alias("n"), F.max(F.try_to_date("date_gmt")).alias("latest")).collect()[0]
    n = share_of(summary["n"], fraction)
    latest = summary["latest"] or dt.date(1970, 1, 1)
    start = dt.datetime(latest.year, latest.month, latest.day)
    stats = _numeric_stats(raw, ("sample_measurement", "mdl"))
    combos = raw.select(*AIR_SITE_COLUMNS).distinct()
    k = combos.count()
    # Combinations are numbered densely within hash buckets; their count is
    # known before they are broadcast.
    numbered = dense_index(combos.withColumn("_all", F.lit(0)), ["_all"], list(AIR_SITE_COLUMNS)).select(
        F.col("idx").alias("_combo"), *AIR_SITE_COLUMNS
    )
    gmt = F.col("hour")
    local = F.timestamp_add("HOUR", F.lit(-6), gmt)
    batch = hourly_sequence(spark, start, n).select(
        "id",
        F.date_format(local, "yyyy-MM-dd").alias("date_local"),
        F.date_format(local, "HH:mm").alias("time_local"),
        F.date_format(gmt, "yyyy-MM-dd").alias("date_gmt"),
        F.date_format(gmt, "HH:mm").alias("time_gmt"),
        _normal_column(seed, "sample_measurement", stats["sample_measurement"]).cast("string").alias("sample_measurement"),
        _normal_column(seed, "mdl", stats["mdl"]).cast("string").alias("mdl"),
        (F.lit(run_date.isoformat()) if run_date else F.date_format(F.current_date(), "yyyy-MM-dd")).alias("date_of_last_change"),
        F.floor(uniform(seed, "aqi", F.col("id")) * F.lit(500)).cast("bigint").cast("string").alias("aqi"),
        F.floor(uniform(seed, "site", F.col("id")) * F.lit(max(k, 1))).cast("bigint").alias("_combo"),
    )
    batch = batch.join(bounded_broadcast(numbered, k), "_combo", "left")
    return batch.select(*[f.name for f in RAW_AIR_UPDATE_SCHEMA.fields])


# Jobs of (spark, data_dir) ---------------------------------------------------

def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw trips: value counts, moments and ranges."""
    return profile_columns(RawTables(spark, data_dir).trips())


def air_site_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct combinations of the seventeen site and method attributes."""
    return RawTables(spark, data_dir).air_quality().select(*AIR_SITE_COLUMNS).distinct()


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip update batch plus a seeded ~2% replay of the original trips."""
    raw = RawTables(spark, data_dir)
    return add_duplicates(raw.trip_updates(), raw.trips(), 0.02, SEED)


def _folder(spark: SparkSession, label: str) -> str:
    return f"{TableStore.fresh(spark, label).root}/updates"


def generate_trip_update_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a trip batch, write it as a Parquet update folder, read it back."""
    path = _folder(spark, "trip-batch")
    export_parquet(generate_trip_batch(RawTables(spark, data_dir).trips()), path)
    return spark.read.parquet(path)


def generate_weather_update_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weather batch, write it as text with a header, read it back."""
    path = _folder(spark, "weather-batch")
    batch = generate_weather_batch(RawTables(spark, data_dir).weather())
    export_csv(batch, path)
    return read_csv_export(spark, path, batch.schema)


def generate_air_quality_update_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an air-quality batch, write it as text with a header, read it back."""
    path = _folder(spark, "air-batch")
    batch = generate_air_batch(RawTables(spark, data_dir).air_quality())
    export_csv(batch, path)
    return read_csv_export(spark, path, batch.schema)


AIR_SITE_COMBINATIONS_SQL = "SELECT DISTINCT " + ", ".join(AIR_SITE_COLUMNS) + " FROM air_quality_hourly"

SYNTH_SQL = {"air_site_combinations": AIR_SITE_COMBINATIONS_SQL}
