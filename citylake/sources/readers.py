"""Readers for the platform's sources.

Raw schemas are declared rather than inferred: trips arrive as typed Parquet,
while zones, weather and air quality are text exports whose columns are all
strings until a contract types them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citylake.session import use_utc

_TS = T.TimestampNTZType()

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", _TS),
        T.StructField("tpep_dropoff_datetime", _TS),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)

#: The columns that trips are loaded from, in the widest type that files have
#: had for them. Parquet readers widen 32-bit numbers as they read.
TRIP_FILE_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", _TS),
        T.StructField("tpep_dropoff_datetime", _TS),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
    ]
)

RAW_ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Raw weather text export: the hour parts, the measures, then one source
# column per measure.
WEATHER_MEASURES = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "wpgt", "pres", "cldc", "coco")
RAW_WEATHER_COLUMNS = ("year", "month", "day", "hour") + WEATHER_MEASURES + tuple(
    f"{m}_source" for m in WEATHER_MEASURES
)

# Raw air-quality export columns, in file order.
RAW_AIR_COLUMNS = (
    "state_code", "county_code", "site_num", "parameter_code", "poc", "latitude", "longitude",
    "datum", "parameter_name", "date_local", "time_local", "date_gmt", "time_gmt",
    "sample_measurement", "units_of_measure", "mdl", "uncertainty", "qualifier", "method_type",
    "method_code", "method_name", "state_name", "county_name", "date_of_last_change",
)

# The seventeen site and method attributes that describe one monitoring site.
AIR_SITE_COLUMNS = (
    "state_code", "county_code", "site_num", "parameter_code", "poc", "latitude", "longitude",
    "datum", "parameter_name", "units_of_measure", "uncertainty", "qualifier", "method_type",
    "method_code", "method_name", "state_name", "county_name",
)


def string_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


RAW_WEATHER_SCHEMA = string_schema(RAW_WEATHER_COLUMNS)
RAW_WEATHER_UPDATE_SCHEMA = string_schema(RAW_WEATHER_COLUMNS + ("humidity",))
RAW_AIR_SCHEMA = string_schema(RAW_AIR_COLUMNS)
RAW_AIR_UPDATE_SCHEMA = string_schema(RAW_AIR_COLUMNS + ("aqi",))

LOAD_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("execution_start_time", _TS),
        T.StructField("execution_end_time", _TS),
        T.StructField("processed_records", T.LongType()),
        T.StructField("inserted_records", T.LongType()),
        T.StructField("rejected_records", T.LongType()),
        T.StructField("validation_failures", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("schema_version", T.LongType()),
        T.StructField("delta_version", T.LongType()),
    ]
)


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_parquet_source(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file, folder or glob."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """All trip files below ``folder`` as one source. Columns are found by name,
    upper or lower case, so their order, further columns and 32- or 64-bit types
    may differ from file to file; no file is opened beforehand to compare them."""
    use_utc(spark)
    return spark.read.schema(TRIP_FILE_SCHEMA).option("recursiveFileLookup", True).parquet(folder)


def read_csv_source(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read comma-separated text with a header line; without a schema every
    column is a string."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read comma-separated text with a header and let Spark infer types.
    Inference scans the data once more; prefer a declared schema."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_source(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a source by its path: a ``.parquet`` suffix means Parquet,
    anything else comma-separated text with a header."""
    if is_parquet_path(path):
        return read_parquet_source(spark, path, schema)
    return read_csv_source(spark, path, schema)


def read_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored table by catalog name or by path."""
    if "/" in name_or_path or os.sep in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


class RawTables:
    """The raw platform sources in one folder, one Parquet file per table
    (``trip_records.parquet``, ``zone_lookup.parquet`` ...).  Each reader
    declares the raw schema, so nothing is inferred and a missing column
    reads as null instead of changing the plan."""

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str, schema: T.StructType | None) -> DataFrame:
        return read_source(self.spark, self.path(name), schema)

    def as_filed(self, key: str) -> DataFrame:
        """A source (``trips``, ``zones``, ``weather`` or ``air_quality``) with the
        columns and types that its files have, for checking them."""
        names = {"trips": "trip_records", "zones": "zone_lookup", "weather": "weather_hourly", "air_quality": "air_quality_hourly"}
        return self._read(names[key], None)

    def trips(self) -> DataFrame:
        return self._read("trip_records", RAW_TRIP_SCHEMA)

    def trip_updates(self) -> DataFrame:
        return self._read("trip_updates", RAW_TRIP_SCHEMA)

    def zones(self) -> DataFrame:
        return self._read("zone_lookup", RAW_ZONE_SCHEMA)

    def weather(self) -> DataFrame:
        return self._read("weather_hourly", RAW_WEATHER_SCHEMA)

    def weather_updates(self) -> DataFrame:
        return self._read("weather_updates", RAW_WEATHER_UPDATE_SCHEMA)

    def air_quality(self) -> DataFrame:
        return self._read("air_quality_hourly", RAW_AIR_SCHEMA)

    def air_quality_updates(self) -> DataFrame:
        return self._read("air_quality_updates", RAW_AIR_UPDATE_SCHEMA)

    def load_runs(self) -> DataFrame:
        return self._read("load_runs", LOAD_RUNS_SCHEMA)
