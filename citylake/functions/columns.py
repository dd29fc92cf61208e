"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# SQL text of the lenient casts.  Jobs compile whole projections to text so
# a projection costs one call into the JVM rather than one per expression
# node; the optimiser sees the same expressions either way.

def lenient_int_sql(name: str, target: str = "INT") -> str:
    d = f"try_cast({quote(name)} AS DECIMAL(38,9))"
    return f"CASE WHEN {d} = floor({d}) THEN try_cast({d} AS {target}) END"


def lenient_cast_sql(name: str, type_name: str) -> str:
    """SQL text of :func:`lenient_cast` for a column name."""
    q = quote(name)
    if type_name == "string":
        return f"CAST({q} AS STRING)"
    if type_name in ("float", "double", "timestamp", "date"):
        return f"try_cast({q} AS {type_name.upper()})"
    if type_name == "int":
        return lenient_int_sql(name, "INT")
    if type_name == "long":
        return lenient_int_sql(name, "BIGINT")
    raise ValueError(f"unknown contract type {type_name!r}")


def timestamp_from_parts_sql(year: str, month: str, day: str, hour: str) -> str:
    parts = ", ".join(lenient_int_sql(p) for p in (year, month, day, hour))
    return f"try_make_timestamp({parts}, 0, 0)"


def timestamp_from_date_time_sql(date: str, time: str, fmt: str = "yyyy-MM-dd HH:mm") -> str:
    return f"try_to_timestamp(concat_ws(' ', {quote(date)}, {quote(time)}), '{fmt}')"


def lenient_float(c: str | Column) -> Column:
    """Text or number to a 32-bit float; text that does not parse gives null."""
    return col(c).try_cast("float")


def lenient_double(c: str | Column) -> Column:
    return col(c).try_cast("double")


def lenient_int(c: str | Column) -> Column:
    """Text or number to int.  Integer text with a zero fraction ('78.0') reads
    as 78; a fraction other than zero or text that does not parse gives null."""
    if isinstance(c, str):
        return F.expr(lenient_int_sql(c))
    d = col(c).try_cast("decimal(38,9)")
    return F.when(d == F.floor(d), d.try_cast("int"))


def lenient_long(c: str | Column) -> Column:
    d = col(c).try_cast("decimal(38,9)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def lenient_cast(c: str | Column, type_name: str) -> Column:
    """Cast by contract type name; unparseable values become null."""
    if isinstance(c, str):
        return F.expr(lenient_cast_sql(c, type_name))
    if type_name == "string":
        return col(c).cast("string")
    if type_name == "float":
        return lenient_float(c)
    if type_name == "double":
        return lenient_double(c)
    if type_name == "int":
        return lenient_int(c)
    if type_name == "long":
        return lenient_long(c)
    if type_name == "timestamp":
        return col(c).try_cast("timestamp")
    if type_name == "date":
        return col(c).try_cast("date")
    raise ValueError(f"unknown contract type {type_name!r}")


def timestamp_from_parts(year, month, day, hour) -> Column:
    """On-the-hour timestamp from unpadded year, month, day and hour text.
    Parts that are not a real calendar hour (30 February, hour 24) give null."""
    if all(isinstance(p, str) for p in (year, month, day, hour)):
        return F.expr(timestamp_from_parts_sql(year, month, day, hour))
    return F.try_make_timestamp(
        lenient_int(year),
        lenient_int(month),
        lenient_int(day),
        lenient_int(hour),
        F.lit(0),
        F.lit(0),
    )


def timestamp_from_date_time(date, time, fmt: str = "yyyy-MM-dd HH:mm") -> Column:
    """Timestamp from a date column and an ``HH:mm`` time column."""
    if isinstance(date, str) and isinstance(time, str):
        return F.expr(timestamp_from_date_time_sql(date, time, fmt))
    return F.try_to_timestamp(F.concat_ws(" ", col(date), col(time)), F.lit(fmt))


def hour_floor(c: str | Column) -> Column:
    """The timestamp truncated to its hour, as a timestamp."""
    return F.date_trunc("hour", col(c))


def weekday_name(c: str | Column) -> Column:
    """English three-letter weekday ('Mon' .. 'Sun')."""
    return F.date_format(col(c), "EEE")


def month_name(c: str | Column) -> Column:
    """English three-letter month ('Jan' .. 'Dec')."""
    return F.date_format(col(c), "MMM")


def whole_seconds_between(start, end) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def ratio_half_up(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals on the
    exact ratio of two non-negative integers (201/200 gives 1.01).  The
    rounding is done in integer arithmetic, so no binary fraction of the ratio
    can tip it.  Null when the denominator is 0."""
    unit = 10**scale
    n = col(numerator).cast("bigint")
    d = col(denominator).cast("bigint")
    a = n * F.lit(2 * unit) + d
    b = d * F.lit(2)
    whole = (a - F.pmod(a, b)) / b
    return F.when(d != 0, whole / F.lit(float(unit)))
