"""Stored tables as Parquet folders with an append-only load history.

Without a transactional table format, each write goes to a new folder
``<root>/<table>/_load_version=<version>`` and becomes part of the table only when its
row is appended to the ``_load_history`` table.  A run stopped before that
append leaves an orphan folder that no reader sees and that the retry
replaces, so readers never see partial or doubled rows.  The history also
gives every table a load version that counts every write and never resets,
even when the table is dropped and made again.

An overwrite starts a new base; appends add folders on top of it. A reader
scans the base and later appends at once, by column name, so an append may add
columns (old rows read null).  A replacing write takes the place of some
partitions: its history row names them, and readers leave out what earlier
writes hold of them, so a load rewrites only the partitions it touches.

One writer per store is assumed: a write and its history row are two steps,
not one atomic commit.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.session import list_folders_by_core, new_run_root, path_exists, use_utc

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("table_version", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("source_version", T.LongType()),
        T.StructField("source_schema_version", T.LongType()),
        T.StructField("partition_column", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("rows_failed", T.LongType()),
        T.StructField("replaces", T.ArrayType(T.StringType())),
    ]
)

#: Holds the values of a partition expression; readers don't see it.
PARTITION = "_partition"


#: Spark files empty text under the partition of null. It is filed as this sign
#: instead, which is put before text that starts with it already.
EMPTY = "%"


def _filed(value: Column) -> Column:
    """Text as it is filed as a partition value; nearly always itself."""
    return F.when((value == "") | value.startswith(EMPTY), F.concat(F.lit(EMPTY), value)).otherwise(value)


def _unfiled(value: Column) -> Column:
    return F.when(value.startswith(EMPTY), F.substring(value, 2, 1 << 30)).otherwise(value)


def partition_text(expression: str) -> Column:
    """A partition value as text, as it is filed and as the history names it:
    empty for null."""
    return F.coalesce(_filed(F.expr(expression).cast("string")), F.lit(""))


def partition_values(rows: DataFrame, expression: str) -> list[str]:
    """The partitions that ``rows`` fall into, such as their calendar days."""
    return [r[0] for r in rows.select(partition_text(expression)).distinct().collect()]


@dataclass
class WriteResult:
    table_name: str
    version: int
    rows_written: int


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class TableStore:
    """Versioned Parquet tables under ``root`` with a load-history log."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        list_folders_by_core(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        """A new, empty store under the session's shared folder."""
        return cls(spark, new_run_root(spark, label))

    # History ---------------------------------------------------------------
    @property
    def history_path(self) -> str:
        return f"{self.root}/_load_history"

    def history(self) -> DataFrame:
        """The whole load history (empty if nothing was written yet)."""
        if not path_exists(self.spark, self.history_path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)

    def _entries(self) -> list:
        """The log, read once per store object and then kept in step with
        this object's own writes (one writer per store)."""
        if self._log is None:
            self._log = self.history().collect()
        return self._log

    def refresh(self) -> None:
        """Forget the cached log, e.g. after another process wrote."""
        self._log = None

    def table_history(self, name: str) -> list:
        """History rows of one table, oldest first.  The log holds one row per
        write, so it stays small and is read on the driver."""
        rows = [r for r in self._entries() if r.table_name == name]
        return sorted(rows, key=lambda r: r.table_version)

    def _append_history(self, row: dict) -> None:
        full = {f.name: row.get(f.name) for f in HISTORY_SCHEMA.fields}
        entries = self._entries()
        self.spark.createDataFrame([full], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.history_path
        )
        entries.append(Row(**full))

    def version(self, name: str) -> int | None:
        """Current load version of a table, or None if never written."""
        h = self.table_history(name)
        return h[-1].table_version if h else None

    def exists(self, name: str) -> bool:
        h = self.table_history(name)
        return bool(h) and h[-1].operation != "drop"

    def last_write(self, name: str):
        h = [r for r in self.table_history(name) if r.operation in ("overwrite", "append", "replace")]
        return h[-1] if h else None

    def _segments(self, name: str, as_of: int | None = None) -> list:
        h = [r for r in self.table_history(name) if as_of is None or r.table_version <= as_of]
        segs: list = []
        for r in h:
            if r.operation == "overwrite":
                segs = [r]
            elif r.operation in ("append", "replace"):
                segs.append(r)
            elif r.operation == "drop":
                segs = []
        latest = self._replaced(segs)
        return [r for r in segs if not r.replaces or any(latest[v] == r.table_version for v in r.replaces)]

    @staticmethod
    def _replaced(segs: list) -> dict[str, int]:
        """The version that last replaced each partition."""
        return {value: r.table_version for r in segs for value in r.replaces or ()}

    def partitioning(self, name: str) -> str | None:
        """The column or SQL expression that a table is partitioned by."""
        last = self.last_write(name)
        return last.partition_column if last else None

    # Writes ----------------------------------------------------------------
    def write(
        self,
        name: str,
        df: DataFrame,
        mode: str = "overwrite",
        partition_by: str | None = None,
        rows_read: int | None = None,
        source_version: int | None = None,
        source_schema_version: int | None = None,
        tag: str | None = None,
        loaded_at: dt.datetime | None = None,
        skip_empty: bool = False,
        known_rows: int | None = None,
        started_at: dt.datetime | None = None,
        rows_failed: int | None = None,
        replaces: list[str] | None = None,
    ) -> WriteResult:
        """Write ``df`` as the table's next version (mode ``overwrite``,
        ``append`` or ``replace``) and commit it with one history row.
        ``partition_by`` is a column or a SQL expression over the columns; later
        writes keep it.  ``replace`` puts ``df`` in the place of the partitions
        ``replaces`` (see :func:`partition_values`), which hold all its rows.  With ``skip_empty`` a write of
        no rows is not committed: the table and its version stay as they
        were.  ``known_rows`` skips counting the written files when the
        caller already knows how many rows it wrote.  A merge states when it
        started and how many batch rows failed validation, so that its run can
        be logged from the history."""
        if mode not in ("overwrite", "append", "replace") or (mode == "replace") != (replaces is not None):
            raise ValueError(mode)
        if mode != "overwrite" and self.exists(name):
            partition_by = partition_by or self.partitioning(name)
            if partition_by != self.partitioning(name):
                raise ValueError(f"table {name!r} is partitioned by {self.partitioning(name)}")
        current = self.version(name)
        version = 0 if current is None else current + 1
        path = f"{self.root}/{name}/_load_version={version}"
        counter = None
        if known_rows is None:
            # Rows are counted while they are written, not by a second pass.
            counter = Observation()
            df = df.observe(counter, F.count(F.lit(1)).alias("rows"))
        column = partition_by
        if partition_by and partition_by not in df.columns:
            df, column = df.withColumn(PARTITION, F.expr(partition_by)), PARTITION
        if column and isinstance(df.schema[column].dataType, T.StringType):
            df = df.withColumn(column, _filed(F.col(column)))
        writer = df.write.mode("overwrite").option("compression", "zstd")
        if column:
            writer = writer.partitionBy(column)
        writer.parquet(path)
        rows = known_rows if counter is None else int(counter.get["rows"])
        if skip_empty and rows == 0:
            return WriteResult(name, current if current is not None else -1, 0)
        self._append_history(
            {
                "table_name": name,
                "table_version": version,
                "operation": mode,
                "path": path,
                "loaded_at": loaded_at or utc_now(),
                "rows_written": rows,
                "rows_read": rows_read,
                "source_version": source_version,
                "source_schema_version": source_schema_version,
                "partition_column": partition_by,
                "tag": tag,
                "schema_json": df.schema.json(),
                "started_at": started_at,
                "rows_failed": rows_failed,
                "replaces": replaces,
            }
        )
        return WriteResult(name, version, rows)

    def drop(self, name: str) -> None:
        """Drop a table.  Its load version keeps counting from where it was."""
        current = self.version(name)
        if current is None:
            return
        self._append_history(
            {"table_name": name, "table_version": current + 1, "operation": "drop", "loaded_at": utc_now()}
        )

    # Reads -----------------------------------------------------------------
    def read(self, name: str, with_load_version: bool = False, as_of: int | None = None,
             partitions: list[str] | None = None) -> DataFrame:
        """The table's rows: its last overwrite plus later appends, in one scan
        by column name, so appended columns read null on older rows.  With
        ``with_load_version`` each row carries ``_load_version``, the write
        it came from; ``as_of`` reads the table as that version left it, and
        ``partitions`` only the files of those partitions."""
        segs = self._segments(name, as_of)
        if not segs:
            raise ValueError(f"table {name!r} does not exist in {self.root}")
        fields: dict = {}
        for r in segs:
            for f in T.StructType.fromJson(json.loads(r.schema_json)):
                if fields.setdefault(f.name, f).dataType != f.dataType:
                    raise ValueError(f"version {r.table_version} of {name!r} changed the type of {f.name!r}")
        # The written schema, so partition values keep their types instead of
        # being inferred from folder names; the load version is one of them.
        schema = T.StructType([*fields.values(), T.StructField("_load_version", T.LongType())])
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*[r.path for r in segs])
        column = PARTITION if PARTITION in fields else segs[-1].partition_column
        if column:
            value = F.coalesce(F.col(column).cast("string"), F.lit(""))
            by_version: dict[int, list[str]] = {}
            for v, version in self._replaced(segs).items():
                by_version.setdefault(version, []).append(v)
            for version, values in by_version.items():
                rows = rows.where((F.col("_load_version") >= version) | ~value.isin(values))
            if partitions is not None:
                rows = rows.where(value.isin(partitions))
            if isinstance(fields[column].dataType, T.StringType):
                rows = rows.withColumn(column, _unfiled(F.col(column)))
        fields.pop(PARTITION, None)
        return rows.select(*fields, *(["_load_version"] if with_load_version else []))

    def versions(self, name: str) -> DataFrame:
        """A table's versions, newest first: operation, load time, rows read
        and written, and the source versions a derived table reflects."""
        return (
            self.history()
            .filter(F.col("table_name") == name)
            .select(
                "table_version", "operation", "loaded_at", "rows_read", "rows_written",
                "source_version", "source_schema_version", "partition_column",
            )
            .orderBy(F.col("table_version").desc())
        )

    def row_count(self, name: str) -> int:
        """Rows of a table, from the history unless partitions were replaced."""
        segs = self._segments(name)
        if any(r.replaces for r in segs):
            return self.read(name).count()
        return sum(r.rows_written or 0 for r in segs)

    def paths(self, name: str) -> list[str]:
        return [r.path for r in self._segments(name)]
