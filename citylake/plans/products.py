"""Publishing the demand data products and refreshing only the stale ones.

Each product records, in its load-history row, the load version and schema
version of the integrated table it was built from.  A product is rebuilt
when either has moved on; load versions count every write and never reset,
so dropping and recreating the source cannot make a stale product look
fresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from citylake.operators.products import PRODUCT_SOURCE, PRODUCTS, add_lineage_columns
from citylake.plans.ingest import INTEGRATED, complete_platform, run_platform
from citylake.store import TableStore, utc_now

PUBLISH_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("schema_version", T.StringType()),
        T.StructField("partition_column", T.StringType()),
    ]
)
REFRESH_SCHEMA = T.StructType(
    [T.StructField("product_name", T.StringType()), T.StructField("action", T.StringType())]
)


def _source_versions(store: TableStore, clock: dt.datetime) -> tuple[int, int]:
    from citylake.plans.updates import current_schema_version

    return store.version(INTEGRATED), current_schema_version(store, INTEGRATED, clock)


def publish_product(store: TableStore, name: str, clock: dt.datetime, versions: tuple[int, int]) -> tuple:
    build, schema_version, partition = PRODUCTS[name]
    df = add_lineage_columns(build(store.read(INTEGRATED)), PRODUCT_SOURCE, schema_version, clock)
    result = store.write(
        name, df, mode="overwrite", partition_by=partition,
        source_version=versions[0], source_schema_version=versions[1], tag=schema_version,
        loaded_at=clock,
    )
    return (name, result.rows_written, schema_version, partition)


def publish_products(store: TableStore, clock: dt.datetime | None = None) -> list[tuple]:
    """Write all four products from the stored integrated table."""
    clock = clock or utc_now()
    versions = _source_versions(store, clock)
    return [publish_product(store, name, clock, versions) for name in PRODUCTS]


def product_action(store: TableStore, name: str, versions: tuple[int, int]) -> str:
    """'built' if missing or its recorded versions are unreadable, 'rebuilt'
    if its source has moved on, else 'skipped'."""
    if not store.exists(name):
        return "built"
    last = store.last_write(name)
    if last is None or last.source_version is None or last.source_schema_version is None:
        return "built"
    if last.source_version < versions[0] or last.source_schema_version != versions[1]:
        return "rebuilt"
    return "skipped"


def refresh_products(store: TableStore, clock: dt.datetime | None = None) -> list[tuple]:
    """Rebuild only stale products; returns (product_name, action) pairs
    judged against the store as found."""
    clock = clock or utc_now()
    versions = _source_versions(store, clock)
    out = []
    for name in PRODUCTS:
        action = product_action(store, name, versions)
        if action != "skipped":
            publish_product(store, name, clock, versions)
        out.append((name, action))
    return out


def publish_data_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the platform, publish the four products; one row per product."""
    store = TableStore.fresh(spark, "products")
    run_platform(spark, data_dir, store)
    return spark.createDataFrame(publish_products(store), PUBLISH_SCHEMA)


def refresh_stale_products(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the products of ``store`` (a new one unless given), building
    platform tables that it lacks; one row per product with what was done."""
    store = complete_platform(spark, data_dir, store or TableStore.fresh(spark, "refresh"))
    return spark.createDataFrame(refresh_products(store), REFRESH_SCHEMA)
