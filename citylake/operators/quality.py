"""Validation, rule filtering and deduplication under a contract.

Every check is a boolean column, so validating a table is one aggregate and
cleaning it is one filter.  A row goes only when a violation is *true*: an
unknown rule result keeps the row, and a null in a nullable column passes its
column rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.contracts import TYPE_NAMES, TableContract
from citylake.functions.columns import quote

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _rule_violation_sql(contract: TableContract, name: str) -> str:
    spec = contract.column(name)
    broken = f"coalesce(NOT ({spec.rule}), false)"
    if spec.nullable:
        return broken
    return f"({quote(name)} IS NULL OR {broken})"


def removal_checks_sql(contract: TableContract, columns: list[str] | None = None) -> list[tuple[str, str]]:
    """Ordered (check name, SQL violation) pairs whose truth removes a row:
    nulls in not-null keys, column rules, then the row rule.  Checks on
    columns absent from ``columns`` are skipped."""
    present = set(columns) if columns is not None else set(contract.column_names)
    checks: list[tuple[str, str]] = []
    for k in contract.not_null_keys:
        if k in present:
            checks.append((f"not_null:{k}", f"{quote(k)} IS NULL"))
    for spec in contract.sourced_columns:
        if spec.rule and spec.name in present:
            checks.append((f"rule:{spec.name}", _rule_violation_sql(contract, spec.name)))
    if contract.row_rule:
        checks.append(("row_rule", f"coalesce(NOT ({contract.row_rule}), false)"))
    return checks


def removal_checks(contract: TableContract, columns: list[str] | None = None) -> list[tuple[str, Column]]:
    """:func:`removal_checks_sql` as Columns."""
    return [(n, F.expr(v)) for n, v in removal_checks_sql(contract, columns)]


def reported_checks(contract: TableContract, columns: list[str]) -> list[tuple[str, str]]:
    """Checks counted by batch validation, as SQL text: nulls in required,
    key and not-null-key columns, then the column rules and the row rule."""
    present = set(columns)
    must_fill: list[str] = []
    for c in list(contract.required_columns) + list(contract.primary_key) + list(contract.not_null_keys):
        if c in present and c not in must_fill:
            must_fill.append(c)
    checks = [(f"not_null:{c}", f"{quote(c)} IS NULL") for c in must_fill]
    checks += [(n, v) for n, v in removal_checks_sql(contract, columns) if not n.startswith("not_null:")]
    return checks


def keep_predicate_sql(contract: TableContract, columns: list[str] | None = None) -> str:
    checks = removal_checks_sql(contract, columns)
    if not checks:
        return "true"
    return "NOT (" + " OR ".join(f"({v})" for _, v in checks) + ")"


def keep_predicate(contract: TableContract, columns: list[str] | None = None) -> Column:
    """True for rows that break no removal check."""
    return F.expr(keep_predicate_sql(contract, columns))


def apply_rules(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows of ``df`` that break no rule of ``contract``."""
    return df.filter(keep_predicate(contract, df.columns))


def first_violation(df: DataFrame, contract: TableContract, labels: bool = True) -> Column:
    """Name of the first removal check a row breaks, or null."""
    checks = removal_checks_sql(contract, df.columns)
    if not checks:
        return F.lit(None).cast("string")
    arms = " ".join(
        f"WHEN {v} THEN '{contract.check_labels.get(n, n) if labels else n}'" for n, v in checks
    )
    return F.expr(f"CASE {arms} END")


def rule_violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """Quarantine listing: each row that the rules remove, with ``reason``,
    the first rule it breaks.  Repeated rows stay repeated."""
    reason = first_violation(df, contract)
    return df.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def survivors(df: DataFrame, key: list[str] | tuple[str, ...], order: list[str] | None = None, copies: str | None = None) -> DataFrame:
    """One row per ``key``: the row whose ``order`` columns are smallest,
    compared left to right with nulls last.  ``copies`` names a further column
    with the number of rows that the key had.

    Written as an aggregate rather than a window so Spark combines rows
    map-side before the shuffle (a hot key costs one row per task, not one
    task), and so Catalyst drops the ordering work when a consumer reads only
    the key.
    """
    key = list(key)
    order = [c for c in (order if order is not None else df.columns) if c not in key]
    count = [F.count(F.lit(1)).alias(copies)] if copies else []
    if not order and copies:
        return df.groupBy(*key).agg(*count)
    if not order:
        return df.select(*key).distinct() if len(df.columns) == len(key) else df.dropDuplicates(key)
    fields = ", ".join(
        f"{quote(c)} IS NULL AS n{i}, {quote(c)} AS v{i}" for i, c in enumerate(order)
    )
    best = df.groupBy(*key).agg(F.expr(f"min(struct({fields}))").alias("_best"), *count)
    position = {c: i for i, c in enumerate(order)}
    out = [quote(c) if c in key else f"_best.v{position[c]} AS {quote(c)}" for c in df.columns if c in key or c in position]
    return best.selectExpr(*out, *([quote(copies)] if copies else []))


def dedupe(df: DataFrame, contract: TableContract, copies: str | None = None) -> DataFrame:
    """One row per primary key by the contract's survivor rule: smallest
    non-key columns in contract order, nulls last.  ``copies`` as in
    :func:`survivors`."""
    if not contract.primary_key:
        return df.withColumn(copies, F.lit(1)) if copies else df
    order = [c for c in df.columns if c not in contract.primary_key]
    return survivors(df, contract.primary_key, order, copies)


def duplicate_keys(df: DataFrame, key: list[str] | tuple[str, ...]) -> DataFrame:
    """Keys held by more than one row, with ``count``."""
    return df.groupBy(*key).count().filter(F.col("count") > 1)


def mistyped_columns(filed: T.StructType, declared: dict[str, T.DataType], contract: TableContract) -> list[str]:
    """Contract columns whose source is filed in another type than declared."""
    types = {f.name: f.dataType for f in filed}
    wrong = []
    for spec in contract.sourced_columns:
        parts = spec.source if isinstance(spec.source, (list, tuple)) else [spec.source]
        if any(p in types and types[p] != declared.get(p) for p in parts):
            wrong.append(spec.name)
    return wrong


def validation_report(df: DataFrame, contract: TableContract, table_name: str | None = None) -> DataFrame:
    """Issues of a conformed table: ``empty``, ``missing_column``,
    ``type_mismatch`` and ``null_in_required``, one row per issue.

    Schema issues come from the DataFrame's schema; row counts from one
    aggregate over the data.  A missing column gets no other check.
    """
    spark = df.sparkSession
    table_name = table_name or contract.name
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema_issues = []
    for spec in contract.sourced_columns:
        if spec.name not in fields:
            schema_issues.append((table_name, spec.name, "missing_column", None))
        elif fields[spec.name] != TYPE_NAMES.get(spec.type, spec.type):
            schema_issues.append((table_name, spec.name, "type_mismatch", None))
    required = [c for c in contract.required_columns if c in fields]
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(required)
    ]
    found = [F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("empty").alias("issue"), F.lit(0).cast("bigint").alias("rows"), (F.col("n") == 0).alias("found"))]
    for i, c in enumerate(required):
        n = F.col(f"null_{i}")
        found.append(F.struct(F.lit(c).alias("column_name"), F.lit("null_in_required").alias("issue"), n.alias("rows"), (n > 0).alias("found")))
    # One aggregate row, made long in one step, so that the data is read once.
    issues = df.agg(*aggs).select(F.inline(F.array(*found))).filter("found").select(F.lit(table_name).alias("table_name"), "column_name", "issue", "rows")
    return issues.unionByName(spark.createDataFrame(schema_issues, REPORT_SCHEMA))


def check_counts(df: DataFrame, contract: TableContract, table_name: str | None = None) -> DataFrame:
    """Failing rows per check for a batch: ``not_null:<col>``, ``rule:<col>``,
    ``row_rule`` and ``empty``, one aggregate pass; only checks that fail."""
    table_name = table_name or contract.name
    checks = reported_checks(contract, df.columns)
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.expr(f"count_if({v})").alias(f"c{i}") for i, (_, v) in enumerate(checks)
    ]
    counts = df.agg(*aggs)
    pairs = ", ".join([f"'{n}', c{i}" for i, (n, _) in enumerate(checks)] + ["'empty', if(n = 0, 1L, 0L)"])
    out = counts.selectExpr(f"stack({len(checks) + 1}, {pairs}) as (check_name, rows)")
    return out.filter(F.col("rows") > 0).select(
        F.lit(table_name).alias("table_name"), "check_name", F.col("rows").cast("bigint")
    )


@dataclass
class IngestFrames:
    """The stages of loading one source, all lazy: conformed rows, rows
    passing the rules, and the deduplicated clean table."""

    conformed: DataFrame
    passed: DataFrame
    clean: DataFrame


def ingest_frames(raw: DataFrame, contract: TableContract) -> IngestFrames:
    from citylake.operators.conform import conform

    conformed = conform(raw, contract)
    passed = apply_rules(conformed, contract)
    return IngestFrames(conformed, passed, dedupe(passed, contract))
