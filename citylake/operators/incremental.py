"""Merge operators for incremental loads."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.operators.quality import survivors


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]):
    """Join condition: equal in every column, nulls equal to nulls."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


# Most distinct batch days whose list is broadcast to narrow a merge target.
NARROW_DAY_LIMIT = 100_000


def split_by_batch_days(target: DataFrame, batch: DataFrame, time_column: str, limit: int = NARROW_DAY_LIMIT):
    """(rows on the batch's days, rows on other days) of ``target`` by the
    calendar day of ``time_column``, nulls matching nulls; or None when the
    batch spans more than ``limit`` days.  The day list is counted before
    it is broadcast, and both sides are map-side filters of one scan."""
    days = batch.select(F.to_date(time_column).alias("_day")).distinct()
    if days.count() > limit:
        return None
    on_day = F.to_date(target[time_column]).eqNullSafe(days["_day"])
    return (
        target.join(F.broadcast(days), on_day, "left_semi"),
        target.join(F.broadcast(days), on_day, "left_anti"),
    )


def narrow_to_batch_days(target: DataFrame, batch: DataFrame, time_column: str, limit: int = NARROW_DAY_LIMIT) -> DataFrame:
    """Target rows on the calendar days (of ``time_column``) that the batch
    touches.  Only those rows can equal a batch row, so the merge shuffles
    them instead of the whole table; beyond ``limit`` days the target is
    used whole."""
    parts = split_by_batch_days(target, batch, time_column, limit)
    return target if parts is None else parts[0]


def insert_new_rows(target: DataFrame, batch: DataFrame, match_columns: list[str], time_column: str | None = None) -> DataFrame:
    """Batch rows with no target row equal in every ``match_columns``
    column (nulls equal).  Repeats inside the batch are all kept, and no
    target row is touched.

    Only the match columns of the target are read, narrowed to the batch's days
    when ``time_column`` is given.  A batch of just these columns is counted together
    with the target's rows: one shuffle, to which a row that is repeated adds
    little.  A batch with further columns is joined to the target's distinct rows
    on null-safe equality, which Spark still plans as a hash-partitioned equi-join.
    """
    existing = target.select(*match_columns)
    if time_column is not None:
        existing = narrow_to_batch_days(existing, batch, time_column)
    if dict(existing.dtypes) == dict(batch.dtypes):
        rows = existing.withColumn("_new", F.lit(0)).unionByName(batch.withColumn("_new", F.lit(1)))
        counted = rows.groupBy(*batch.columns).agg(F.min("_new").alias("_all_new"), F.sum("_new").alias("_copies"))
        copies = F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))
        return counted.where("_all_new = 1").withColumn("_copy", copies).select(*batch.columns)
    existing = existing.dropDuplicates()
    return batch.join(existing, null_safe_match(batch, existing, match_columns), "left_anti")


def upsert_by_key(target: DataFrame, batch: DataFrame, key: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the batch's survivor where the batch has the key
    (by ``order``, smallest first, nulls last), else the target row.  The
    result takes the union of both schemas: a column that only the target
    has keeps its value, one that only the batch has reads null elsewhere."""
    batch_best = survivors(batch, key, order)
    only_target = [c for c in target.columns if c not in batch.columns]
    if only_target:
        batch_best = batch_best.join(survivors(target.select(*key, *only_target), key, only_target), key, "left")
    kept = target.join(batch_best.select(*key), key, "left_anti")
    return batch_best.unionByName(kept, allowMissingColumns=True)


def latest_origin_survivors(df: DataFrame, key: list[str], value_order: list[str], version_col: str = "_load_version") -> DataFrame:
    """One row per key: rows from the latest load win; among rows of one
    load, the smallest ``value_order`` columns, nulls last."""
    ranked = df.withColumn("_origin_rank", F.lit(0) - F.col(version_col))
    best = survivors(ranked, key, ["_origin_rank"] + [c for c in value_order if c in df.columns])
    return best.drop("_origin_rank")


def schema_hash(schema: T.StructType) -> str:
    """SHA-256 hex digest of a schema's JSON form; equal schemas hash alike."""
    return hashlib.sha256(schema.json().encode("utf-8")).hexdigest()
