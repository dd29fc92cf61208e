"""Session helpers: where shared job state lives."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "citylake.store.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = _conf(spark, "spark.checkpoint.dir")
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir() or None
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """Folder for stored tables and stream progress: ``citylake.store.dir``
    if set, else the shared checkpoint folder, else the SQL warehouse."""
    for value in (_conf(spark, STORE_CONF), checkpoint_dir(spark)):
        if value:
            return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def use_utc(spark: SparkSession) -> None:
    """Run the session in UTC.  Raw times are wall-clock times without a zone;
    any zone with clock changes would move those in the missing hour."""
    if _conf(spark, "spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def list_folders_by_core(spark: SparkSession) -> None:
    """List the folders of partitioned tables in one task a core.  The default is
    a task a folder, which takes longer to start than to run."""
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", spark.sparkContext.defaultParallelism)


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job run."""
    return f"{shared_root(spark)}/citylake-{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def file_signature(spark: SparkSession, path: str) -> tuple:
    """(path, total bytes, latest modification time) of a file or folder,
    from the file system's listing; changes whenever its contents change."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    status = fs.getFileStatus(hpath)
    return (path, int(summary.getLength()), int(summary.getFileCount()), int(status.getModificationTime()))
