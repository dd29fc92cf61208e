"""Conform a raw DataFrame to a contract: select, rename and type in one
projection.  Raw columns the contract does not list are dropped, so the scan
reads only the columns the contract needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylake.contracts import TYPE_NAMES, ColumnSpec, TableContract
from citylake.functions.columns import (
    lenient_cast_sql,
    quote,
    timestamp_from_date_time_sql,
    timestamp_from_parts_sql,
)


def _typed_cast_sql(name: str, source_type: T.DataType | None, type_name: str) -> str:
    """SQL text casting a raw column by contract type.  Text is parsed
    leniently (what does not parse becomes null); typed sources take a plain
    cast, which stays a cheap primitive conversion and lets filters reach
    the scan."""
    target = TYPE_NAMES.get(type_name, type_name)
    q = quote(name)
    if source_type is None or isinstance(source_type, T.StringType):
        return lenient_cast_sql(name, type_name)
    if source_type.simpleString() == target:
        return q
    if isinstance(source_type, T.NumericType) and type_name in ("float", "double"):
        return f"CAST({q} AS {target.upper()})"
    if isinstance(source_type, T.IntegralType) and type_name in ("int", "long"):
        return f"try_cast({q} AS {target.upper()})"
    if isinstance(source_type, (T.TimestampType, T.TimestampNTZType, T.DateType)) and type_name in (
        "timestamp", "date"
    ):
        return f"CAST({q} AS {target.upper()})"
    return lenient_cast_sql(name, type_name)


def column_sql(spec: ColumnSpec, source_types: dict | None = None) -> str:
    """SQL text of the typed expression for one contract column, aliased."""
    source = spec.source
    if isinstance(source, (list, tuple)):
        if spec.type != "timestamp":
            raise ValueError(
                f"column {spec.name}: several source columns need type timestamp, got {spec.type}"
            )
        if len(source) == 2:
            expr = timestamp_from_date_time_sql(*source)
        elif len(source) == 4:
            expr = timestamp_from_parts_sql(*source)
        else:
            raise ValueError(f"column {spec.name}: timestamp needs 2 or 4 parts, got {len(source)}")
    else:
        expr = _typed_cast_sql(source, (source_types or {}).get(source), spec.type)
    return f"{expr} AS {quote(spec.name)}"


def column_expression(spec: ColumnSpec, source_types: dict | None = None) -> Column:
    """The typed expression for one contract column."""
    return F.expr(column_sql(spec, source_types))


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the contract's sourced columns, typed, in contract order.

    A column whose raw source is absent is left out rather than failing, so
    the validation report can name it as missing.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for spec in contract.sourced_columns:
        parts = spec.source if isinstance(spec.source, (list, tuple)) else [spec.source]
        if all(p in types for p in parts):
            exprs.append(column_sql(spec, types))
    return df.selectExpr(*exprs)
