"""Reading and keeping the tables that the text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.session import new_run_root


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    It cuts the lineage like a checkpoint, computes the rows once only, and
    outlives lost executors.
    """
    spark = df.sparkSession
    path = new_run_root(spark, label)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def sampled_per_class(rows: DataFrame, key: str, label: str, per_class: int, seed: int = 11) -> DataFrame:
    """(key, label) of about ``per_class`` rows of each label, chosen by a hash
    of the key; a rare label keeps all its rows. At most twice the expected
    number is returned, so the result is bounded."""
    pairs = rows.select(F.col(key).alias("key"), F.col(label).alias("label")).where("label is not null and key is not null")
    sizes = {r["label"]: r["n"] for r in pairs.groupBy("label").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col("label") == F.lit(value), F.lit(per_class / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return pairs.where(draw < share).limit(2 * per_class * max(1, len(sizes)))
