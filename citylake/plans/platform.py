"""The clean platform as lazy DataFrames over a folder of raw sources.

``CleanPlatform`` conforms, validates and deduplicates each source on
demand, and builds the integrated trip table from them.  Nothing is
materialised: a query that needs two columns of the clean trips reads two
(plus the rule columns) from the raw files, and Catalyst prunes the survivor
choice when a query reads only trip keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.contracts import AIR_QUALITY, TAXI_TRIPS, TAXI_ZONE_LOOKUP, WEATHER
from citylake.operators import enrich
from citylake.operators.quality import IngestFrames, ingest_frames
from citylake.session import file_signature
from citylake.sources.readers import RawTables

# Raw row counts of the dimension sources, by their file signatures.
_DIMENSION_ROWS: dict = {}


class CleanPlatform:
    """Clean tables and the integrated table over raw sources in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)

    # Source stages -------------------------------------------------------
    @cached_property
    def trip_frames(self) -> IngestFrames:
        return ingest_frames(self.raw.trips(), TAXI_TRIPS)

    @cached_property
    def zone_frames(self) -> IngestFrames:
        return ingest_frames(self.raw.zones(), TAXI_ZONE_LOOKUP)

    @cached_property
    def weather_frames(self) -> IngestFrames:
        return ingest_frames(self.raw.weather(), WEATHER)

    @cached_property
    def air_frames(self) -> IngestFrames:
        return ingest_frames(self.raw.air_quality(), AIR_QUALITY)

    @property
    def trips(self) -> DataFrame:
        return self.trip_frames.clean

    @property
    def zones(self) -> DataFrame:
        return self.zone_frames.clean

    @property
    def weather(self) -> DataFrame:
        return self.weather_frames.clean

    @property
    def air(self) -> DataFrame:
        return self.air_frames.clean

    # Size bounds for broadcasting ------------------------------------------
    # A clean dimension never has more rows than its raw source, so the raw
    # row counts bound what would be broadcast.  All three are counted in
    # one small job when a plan first needs one, and kept per file signature
    # (path, bytes, files, modification time) so unchanged sources are not
    # recounted by every query.
    @cached_property
    def _dimension_rows(self) -> dict:
        key = tuple(
            file_signature(self.spark, self.raw.path(t))
            for t in ("zone_lookup", "weather_hourly", "air_quality_hourly")
        )
        if key not in _DIMENSION_ROWS:
            _DIMENSION_ROWS[key] = self._count_dimension_rows()
        return _DIMENSION_ROWS[key]

    def _count_dimension_rows(self) -> dict:
        tagged = [
            self.raw.zones().select(F.lit("zones").alias("t")),
            self.raw.weather().select(F.lit("weather").alias("t")),
            self.raw.air_quality().select(F.lit("air").alias("t")),
        ]
        union = tagged[0].unionByName(tagged[1]).unionByName(tagged[2])
        counts = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {k: counts.get(k, 0) for k in ("zones", "weather", "air")}

    @property
    def zone_bound(self) -> int:
        return self._dimension_rows["zones"]

    @property
    def weather_bound(self) -> int:
        return self._dimension_rows["weather"]

    @property
    def air_bound(self) -> int:
        return self._dimension_rows["air"]

    # Derived tables --------------------------------------------------------
    def trips_with_zones(self) -> DataFrame:
        return enrich.join_zone_roles(self.trips, self.zones, self.zone_bound)

    def trips_with_county(self, how: str = "inner") -> DataFrame:
        return enrich.with_pickup_county(self.trips, self.zones, self.zone_bound, how)

    def air_hourly(self, latest: bool = False) -> DataFrame:
        return enrich.one_reading_per_hour(self.air, latest=latest)

    def integrated(self) -> DataFrame:
        return enrich.integrate_trips(
            self.trips,
            self.zones,
            self.air,
            self.weather,
            zone_bound=self.zone_bound,
            air_bound=self.air_bound,
            weather_bound=self.weather_bound,
        )


class StoredPlatform(CleanPlatform):
    """The same derived tables over clean tables already stored in a
    :class:`~citylake.store.TableStore`, so repeated questions skip parsing
    and deduplicating the raw files.  ``trips_table`` names the stored trips to
    use, such as the layout partitioned by date.  Stored row counts bound what is
    broadcast."""

    def __init__(self, store, trips_table: str = TAXI_TRIPS.name):
        self.spark = store.spark
        self.store = store
        self.trips_table = trips_table

    @property
    def trips(self) -> DataFrame:
        return self.store.read(self.trips_table)

    @property
    def zones(self) -> DataFrame:
        return self.store.read(TAXI_ZONE_LOOKUP.name)

    @property
    def weather(self) -> DataFrame:
        return self.store.read(WEATHER.name)

    @property
    def air(self) -> DataFrame:
        return self.store.read(AIR_QUALITY.name)

    @property
    def _dimension_rows(self) -> dict:
        return {
            "zones": self.store.row_count(TAXI_ZONE_LOOKUP.name),
            "weather": self.store.row_count(WEATHER.name),
            "air": self.store.row_count(AIR_QUALITY.name),
        }
