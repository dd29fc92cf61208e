"""Loads described by JSON documents: a new source needs a document, no code.

A document names its files (``source``, a path or pattern; ``.parquet`` files are
read as such, others as comma-separated text with header lines) and states the
table's contract as :func:`citylake.contracts.contract_from_dict` reads it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from citylake.contracts import contract_from_dict
from citylake.plans.ingest import VALIDATION_REPORT, load_source, platform_reports
from citylake.sources.readers import is_parquet_path, read_parquet_source
from citylake.sources.sinks import read_csv_export
from citylake.store import TableStore


def load_documents(store: TableStore, pattern: str) -> DataFrame:
    """Load the table of every document that matches ``pattern``, replacing it,
    and store the validation report of all sources.  Returns, per table, the
    records read, those that broke rules, those that repeated a key, and the
    rows written."""
    spark = store.spark
    results = []
    for document in spark.read.text(pattern, wholetext=True).collect():
        conf = json.loads(document.value)
        read = read_parquet_source if is_parquet_path(conf["source"]) else read_csv_export
        results.append(load_source(store, read(spark, conf["source"]), contract_from_dict(conf)))
    if results:
        store.write(VALIDATION_REPORT, platform_reports(results).coalesce(1))
    return spark.createDataFrame(
        [(r.table_name, r.raw_rows, r.removed_by_rules, r.removed_as_duplicates, r.rows_written) for r in results],
        "table_name string, raw_rows bigint, removed_by_rules bigint, removed_as_duplicates bigint, rows_written bigint",
    )
