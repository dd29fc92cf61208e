"""Enrichment: widen trips with zones, air quality and weather.

Every right side is a dimension keyed uniquely (one zone per id, one reading
per county and hour, one weather row per hour), so each left join keeps the
trip count.  Dimensions are broadcast only when their row count is known to
be below a limit; above it the join falls back to a shuffle join, which AQE
may still convert at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions.columns import hour_floor
from citylake.operators.quality import survivors

# Largest dimension, in rows, that is broadcast to every task.  Zones hold a
# few hundred rows, weather one row per hour and air quality one per county
# and hour, far below this.
BROADCAST_ROW_LIMIT = 2_000_000
SPREAD = 16

WEATHER_VALUES = ("temp", "rhum", "prcp", "snwd", "wdir", "wspd", "cldc", "coco")

INTEGRATED_COLUMNS = (
    "pu_datetime", "do_datetime", "fare_amount", "trip_distance", "pu_zone", "pu_county",
    "do_zone", "do_county", "measurement",
) + WEATHER_VALUES


def bounded_broadcast(dim: DataFrame, row_bound: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``dim`` marked for broadcast when ``row_bound`` (a proven upper bound
    of its rows) is within ``limit``; otherwise unchanged, so Spark plans a
    shuffle join."""
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(dim)
    return dim


def spread_join(rows: DataFrame, dim: DataFrame, keys: list[str], tasks: int = SPREAD) -> DataFrame:
    """Left join to a large dimension by shuffle, the rows of every key dealt out
    over up to ``tasks`` tasks, so that a hot key doesn't fill one. The dimension
    is repeated as often and must be small beside ``rows``."""
    repeated = dim.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    dealt = rows.withColumn("_slice", F.pmod(F.xxhash64(*rows.columns), F.lit(tasks)).cast("int"))
    return dealt.join(repeated, [*keys, "_slice"], "left").drop("_slice")


def as_role(dimension: DataFrame, role: str, columns=("location_id", "zone", "county")) -> DataFrame:
    """A dimension as seen in one role: ``columns``, each named for the role."""
    return dimension.select(*(F.col(c).alias(f"{role}_{c}") for c in columns))


def join_zone_roles(trips: DataFrame, zones: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Add ``pu_zone, pu_county, do_zone, do_county`` by two left lookups of
    one zone dimension; ids without a zone read null."""
    for role in ("pu", "do"):
        trips = trips.join(bounded_broadcast(as_role(zones, role), row_bound), f"{role}_location_id", "left")
    return trips


def with_pickup_county(trips: DataFrame, zones: DataFrame, row_bound: int | None = None, how: str = "inner") -> DataFrame:
    """Trips with ``pu_county`` (and ``pu_zone``); ``inner`` drops trips whose
    pickup id has no zone."""
    return trips.join(bounded_broadcast(as_role(zones, "pu"), row_bound), "pu_location_id", how)


def one_reading_per_hour(air: DataFrame, latest: bool = False) -> DataFrame:
    """One air reading per (county, hour): the earliest reading in the hour,
    then the smallest measurement; with ``latest`` the latest reading, then
    the largest measurement.  Output ``county, hour, measurement``."""
    hourly = air.select("county", hour_floor("datetime").alias("hour"), "datetime", "measurement")
    if latest:
        hourly = hourly.select(
            "county", "hour",
            (F.lit(0) - F.unix_micros("datetime")).alias("_rank_time"),
            (F.lit(0.0) - F.col("measurement")).alias("_rank_value"),
            "measurement",
        )
        best = survivors(hourly, ["county", "hour"], ["_rank_time", "_rank_value", "measurement"])
    else:
        best = survivors(hourly, ["county", "hour"], ["datetime", "measurement"])
    return best.select("county", "hour", "measurement")


def join_air_quality(trips: DataFrame, air_hourly: DataFrame, row_bound: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``measurement`` (and any further reading columns) from the reading
    of the pickup county and pickup hour; county text must match exactly.
    ``air_hourly`` has one row per county and hour, as made by
    :func:`one_reading_per_hour`.

    ``row_bound`` bounds its rows, such as the number of raw readings. If that is
    too many to broadcast, the hourly readings themselves are counted, which are
    far fewer with many sites a county. Only if they are still too many are the
    trips shuffled, those of a busy county and hour over several tasks."""
    values = [c for c in air_hourly.columns if c not in ("county", "hour")]
    right = air_hourly.select(
        F.col("county").alias("pu_county"), F.col("hour").alias("_pu_hour"), *values
    )
    if "_pu_hour" not in trips.columns:
        trips = trips.withColumn("_pu_hour", hour_floor("pu_datetime"))
    keys = ["pu_county", "_pu_hour"]
    if row_bound is not None and row_bound > limit:
        row_bound = air_hourly.count()
        if row_bound > limit:
            return spread_join(trips, right, keys)
    return trips.join(bounded_broadcast(right, row_bound, limit), keys, "left")


def join_weather(trips: DataFrame, weather: DataFrame, row_bound: int | None = None, columns=WEATHER_VALUES) -> DataFrame:
    """Add the weather columns of the pickup hour (exact hour match on the
    weather's ``datetime``)."""
    right = weather.select(F.col("datetime").alias("_pu_hour"), *columns)
    if "_pu_hour" not in trips.columns:
        trips = trips.withColumn("_pu_hour", hour_floor("pu_datetime"))
    return trips.join(bounded_broadcast(right, row_bound), "_pu_hour", "left")


def integrate_trips(
    trips: DataFrame,
    zones: DataFrame,
    air: DataFrame,
    weather: DataFrame,
    zone_bound: int | None = None,
    air_bound: int | None = None,
    weather_bound: int | None = None,
    extra_air: tuple[str, ...] = (),
    extra_weather: tuple[str, ...] = (),
) -> DataFrame:
    """The integrated trip table: one row per trip with both zones, the
    pickup county's air reading and the pickup hour's weather.  Location ids
    and join keys are not output.  ``extra_air``/``extra_weather`` carry
    further reading columns (such as ``aqi`` and ``humidity``) along."""
    t = join_zone_roles(trips, zones, zone_bound)
    t = t.withColumn("_pu_hour", hour_floor("pu_datetime"))
    if extra_air:
        air_h = air.select("county", F.col("hour"), "measurement", *extra_air)
    else:
        air_h = one_reading_per_hour(air)
    t = join_air_quality(t, air_h, air_bound)
    t = join_weather(t, weather, weather_bound, WEATHER_VALUES + tuple(extra_weather))
    return t.select(*INTEGRATED_COLUMNS, *extra_air, *extra_weather)


def reconcile_row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its ``row_count``, to expose join fan-out or
    loss.  Each count is a global aggregate; the union has one row each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
