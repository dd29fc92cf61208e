"""How far the values of a delivery lie from those loaded before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.columns import quote

#: Cumulative counts are summed up first over ranges of this width, then within each.
RANGE = 10


def value_drift(base: DataFrame, batch: DataFrame, categories: set[str], table_name: str) -> DataFrame:
    """Null shares and the distance of the non-null values, for each column that
    both have, times and dates left out.

    Columns in ``categories``, and texts, are compared value by value: half the
    sum of the differences between their shares. Numbers are compared by the
    largest difference between the shares of values up to some number. Null if
    either side has no values.

    Both sides are read once and reduced to counts per distinct value before
    anything is sorted. Running totals go over ranges of values first, so no task
    holds all distinct values of a column.
    """
    types = dict(base.dtypes)
    shared = [c for c in base.columns if c in batch.columns and not types[c].startswith(("timestamp", "date"))]
    texts = [c for c in shared if c in categories or types[c] == "string"]
    cells = ", ".join(
        f"'{c}', {f'CAST({quote(c)} AS STRING)' if c in texts else 'CAST(NULL AS STRING)'}, "
        f"{'CAST(NULL AS DOUBLE)' if c in texts else f'CAST({quote(c)} AS DOUBLE)'}"
        for c in shared
    )
    sides = base.select(*shared, F.lit(1).alias("_base")).unionByName(batch.select(*shared, F.lit(0).alias("_base")))
    long = sides.selectExpr("_base", f"stack({len(shared)}, {cells}) AS (column_name, text, number)")
    values = long.groupBy("column_name", "text", "number").agg(
        F.sum("_base").alias("in_base"), F.sum(1 - F.col("_base")).alias("in_batch")
    )
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = values.groupBy("column_name").agg(
        *(F.sum(side).alias(f"{side}_rows") for side in ("in_base", "in_batch")),
        *(F.coalesce(F.sum(F.when(filled, F.col(side))), F.lit(0)).alias(f"{side}_filled") for side in ("in_base", "in_batch")),
    )

    numbers = values.where("number IS NOT NULL").withColumn("range", F.rint(F.col("number") / RANGE))
    ranges = numbers.groupBy("column_name", "range").agg(F.sum("in_base").alias("base_before"), F.sum("in_batch").alias("batch_before"))
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("column_name", "range", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("base_before", "batch_before")))
    within = Window.partitionBy("column_name", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    up_to = numbers.join(ranges, ["column_name", "range"]).select(
        "column_name",
        (F.col("base_before") + F.sum("in_base").over(within)).alias("base"),
        (F.col("batch_before") + F.sum("in_batch").over(within)).alias("batch"),
    )
    each = values.where("text IS NOT NULL").select("column_name", F.col("in_base").alias("base"), F.col("in_batch").alias("batch"))

    totals = F.broadcast(totals)  # one row a column
    apart = F.abs(F.try_divide("base", "in_base_filled") - F.try_divide("batch", "in_batch_filled"))
    distances = (
        up_to.join(totals, "column_name").groupBy("column_name").agg(F.max(apart).alias("distance"))
        .unionByName(each.join(totals, "column_name").groupBy("column_name").agg((F.sum(apart) / 2).alias("distance")))
    )
    return totals.join(distances, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.try_divide(F.col("in_base_rows") - F.col("in_base_filled"), F.col("in_base_rows")).alias("base_null_share"),
        F.try_divide(F.col("in_batch_rows") - F.col("in_batch_filled"), F.col("in_batch_rows")).alias("batch_null_share"),
        F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"),  # rounding of the sum
    )
