"""Profile a table, then draw a synthetic batch shaped like it.

Every random draw is a hash of (seed, column, row id), so a seed gives the
same batch whatever the partitioning, and each column has its own stream.
Batches are built from ``spark.range`` rows in parallel; value pools stay
DataFrames joined on a drawn index rather than lists on the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.operators.enrich import bounded_broadcast

_UNIT = float(2**53)


def uniform(seed: int, stream: str, row_id: Column) -> Column:
    """Uniform draw in [0, 1) from the hash of (seed, stream, row id)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), row_id)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def standard_normal(seed: int, stream: str, row_id: Column) -> Column:
    """Standard normal draw by the Box-Muller transform of two uniforms."""
    u1 = F.lit(1.0) - uniform(seed, stream + "#1", row_id)  # in (0, 1]
    u2 = uniform(seed, stream + "#2", row_id)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def clipped_normal(seed: int, stream: str, row_id: Column, mean: float, stddev: float, lo: float, hi: float) -> Column:
    """mean + stddev * z, clamped to [lo, hi]."""
    z = standard_normal(seed, stream, row_id)
    return F.least(F.lit(hi), F.greatest(F.lit(lo), F.lit(mean) + F.lit(stddev or 0.0) * z))


def _kind(dtype: T.DataType) -> str | None:
    if isinstance(dtype, (T.StringType, T.IntegralType)):
        return "categorical"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "numeric"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "time"
    return None


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("distinct_count", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("stddev", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_time", T.TimestampNTZType()),
        T.StructField("max_time", T.TimestampNTZType()),
    ]
)


INDEX_BUCKETS = 64


def dense_index(df: DataFrame, group: list[str], order: list[str], buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Add ``idx``, a dense 0..k-1 numbering of the rows of each ``group``.

    Rows are hashed into buckets and numbered inside each (group, bucket);
    each bucket's offset is the running total of the bucket sizes before it,
    computed on a table of groups x buckets rows.  No task ever holds more
    than one bucket of one group, and the numbering depends only on the
    rows, not on the partitioning."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets))
    tagged = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*group, "_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = tagged.withColumn("_local", F.row_number().over(local) - 1)
    sizes = tagged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    # groups x buckets rows: small by construction, so it is broadcast.
    joined = numbered.join(F.broadcast(offsets), [*group, "_bucket"], "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias("idx"))


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of each column as text, one row per (column_name,
    value); null is a value of its own.  Rows are turned long and
    deduplicated with map-side combining, so each task ships only its
    distinct values."""
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    )
    return long.distinct()


def value_pools(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of each column as text (null is a value of its own),
    with a dense index 0..k-1 per column: ``column_name, value, idx``.

    The rows are turned long and deduplicated with map-side combining, so
    each task ships only its distinct values; the index is assigned within
    hash buckets, so even a column with very many values is spread out."""
    return dense_index(distinct_values(df, columns), ["column_name"], ["value"])


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: distinct count (null counting as one) for string
    and integer columns; mean, sample stddev, min and max for fractions;
    min and max for timestamps.  Repeated rows count as often as they
    occur.  The source is read twice at most: for the distinct values, and for
    all other figures at once."""
    kinds = {f.name: _kind(f.dataType) for f in df.schema.fields}
    bad = [n for n, k in kinds.items() if k is None]
    if bad:
        raise ValueError(f"cannot profile columns of other types: {bad}")
    fields = {f.name: f.dataType.simpleString() for f in PROFILE_SCHEMA}
    parts, aggs, rows = [], [], []
    for i, (c, kind) in enumerate(kinds.items()):
        found = {}
        if kind == "numeric":
            v = F.col(c).cast("double")
            found = {"mean": F.avg(v), "stddev": F.stddev_samp(v), "min_value": F.min(v), "max_value": F.max(v)}
        elif kind == "time":
            found = {"min_time": F.min(c).cast("timestamp_ntz"), "max_time": F.max(c).cast("timestamp_ntz")}
        if found:
            aggs += [value.alias(f"{name}_{i}") for name, value in found.items()]
            given = {"column_name": F.lit(c), "kind": F.lit(kind), **{name: F.col(f"{name}_{i}") for name in found}}
            rows.append(F.struct(*(given.get(name, F.lit(None)).cast(t).alias(name) for name, t in fields.items())))
    if rows:
        parts.append(df.agg(*aggs).select(F.inline(F.array(*rows))))
    cats = [c for c, k in kinds.items() if k == "categorical"]
    if cats:
        counts = distinct_values(df, cats).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
        given = {"column_name": F.col("column_name"), "kind": F.lit("categorical"), "distinct_count": F.col("distinct_count")}
        parts.append(counts.select(*(given.get(name, F.lit(None)).cast(t).alias(name) for name, t in fields.items())))
    if not parts:
        return df.sparkSession.createDataFrame([], PROFILE_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def draw_categoricals(batch: DataFrame, pools: DataFrame, seed: int, types: dict) -> DataFrame:
    """Add one column per pool, each drawn uniformly over that column's
    distinct values (not by frequency) by joining its pool on a drawn
    index.  Pools are broadcast when their counted size allows."""
    sizes = {r["column_name"]: r["n"] for r in pools.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c, k in sorted(sizes.items()):
        idx = F.floor(uniform(seed, c, F.col("id")) * F.lit(k)).cast("bigint")
        pool = pools.filter(F.col("column_name") == c).select(
            F.col("idx").alias(f"_idx_{c}"), F.col("value").cast(types.get(c, "string")).alias(c)
        )
        batch = batch.withColumn(f"_idx_{c}", idx).join(bounded_broadcast(pool, k), f"_idx_{c}", "left").drop(f"_idx_{c}")
    return batch


COPIES = 1 << 16


def sample_copies(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """About ``fraction`` of the rows.  Equal rows are counted, and each of the
    copies is drawn on its own by the hash of (seed, content, number of the
    copy): a row is taken at most as often as it occurs, its copies are neither
    all taken nor all left out, and a seed takes the same rows whatever the
    partitioning.

    A row with very many copies is counted before it is shuffled.  Its copies are
    then dealt out ``COPIES`` at a time, so no task draws for all of them."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    # Named by position, so that no column of the table can clash with the count.
    rows = df.select(*(c.alias(f"c{i}") for i, c in enumerate(columns)))
    names = rows.columns
    counted = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    steps = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES)))
    few = counted.where(F.col("n") <= COPIES).withColumn("at", F.lit(0).cast("long"))
    many = counted.where(F.col("n") > COPIES).withColumn("at", steps).repartition(*names, "at")
    limit = F.lit(int(round(fraction * 1_000_000)))

    def taken(copy: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(int(seed)), *names, copy), F.lit(1_000_000)) < limit

    copies = F.sequence(F.col("at") + 1, F.least(F.col("n"), F.col("at") + COPIES))
    drawn = few.unionByName(many).withColumn("copy", F.explode(F.filter(copies, taken)))
    return drawn.select(*(F.col(n).alias(c) for n, c in zip(names, df.columns)))


def inject_duplicates(batch: DataFrame, original: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """The batch plus a seeded sample of about ``fraction`` of the original
    rows, unchanged."""
    return batch.unionByName(sample_copies(original, fraction, seed).select(*batch.columns))


def hourly_sequence(spark: SparkSession, start, n: int) -> DataFrame:
    """``n`` consecutive hours from ``start`` (a naive datetime, read as a
    timestamp without zone), as ``id, hour``; built in parallel by
    ``spark.range``."""
    origin = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    return spark.range(n).select("id", F.timestamp_add("HOUR", F.col("id"), origin).alias("hour"))
