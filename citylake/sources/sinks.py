"""Writers: exports to plain folders, and storage statistics of stored
tables.  Writes replace the target folder; the file count is the caller's
choice (``num_files``), and a single file is only made on request, since
squeezing a large table into one file puts it through one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Options under which text survives a round trip through comma-separated files.
EXACT_TEXT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _sized(df: DataFrame, num_files: int | None) -> DataFrame:
    return df.coalesce(num_files) if num_files else df


def export_csv(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write comma-separated text with a header line, replacing ``path``;
    nulls become empty fields and empty text a pair of quotes.  Blanks, quotes
    and line breaks inside values are kept."""
    _sized(df, num_files).write.mode("overwrite").options(header=True, emptyValue='""', **EXACT_TEXT).csv(path)


def read_csv_export(spark, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read such an export back; without a schema every column is a string.  The
    null marker is a character that no field consists of, so that only fields
    without quotes read null."""
    reader = spark.read.options(header=True, multiLine=True, nullValue="\x01", **EXACT_TEXT)
    return (reader.schema(schema) if schema else reader).csv(path)


def export_parquet(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write Parquet, replacing ``path``; names and types are kept."""
    _sized(df, num_files).write.mode("overwrite").parquet(path)


def storage_stats(*parts: DataFrame) -> DataFrame:
    """Rows, data files and bytes of a table stored as one or more file-based
    DataFrames, from the hidden file metadata column: one pass, grouped by
    file, then summed."""
    files = [p.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")) for p in parts]
    per_file = reduce(DataFrame.unionByName, files).groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.first("s").alias("bytes"))
    return per_file.agg(
        F.sum("rows").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("num_files"),
        F.sum("bytes").cast("bigint").alias("size_in_bytes"),
    )
