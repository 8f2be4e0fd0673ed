"""Casts that either tolerate bad values or fail the job on them.

Each function takes a column name (fast path: one JVM call) or a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.sql import money_sql, quote, safe_cast_sql, strict_cast_sql

_INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long", "byte", "short"}


def safe_cast(col: Column | str, data_type: str) -> Column:
    """Cast that gives NULL instead of failing.

    For integer targets, text that reads as a number converts to that number rounded half to
    even ('1.0' gives 1, '2.5' gives 2); text that is no number, or a number outside the
    target's range, gives NULL.
    """
    if isinstance(col, str):
        return F.expr(safe_cast_sql(quote(col), data_type))
    if data_type.lower() in _INTEGRAL:
        exact = col.try_cast("decimal(38,18)")
        return F.bround(exact, 0).try_cast(data_type)
    return col.try_cast(data_type)


def strict_cast(col: Column | str, data_type: str, name: str | None = None) -> Column:
    """Cast that fails the job on a value that does not convert; NULL stays NULL.

    The check does not depend on the session's ANSI setting: a non-NULL value whose
    tolerant cast is NULL raises an error naming the column.
    """
    if isinstance(col, str):
        return F.expr(strict_cast_sql(quote(col), data_type, name or col))
    converted = col.try_cast(data_type)
    label = name or "value"
    return F.when(col.isNull() | converted.isNotNull(), converted).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot cast {label} to {data_type}: "), col.cast("string")))
    ).cast(data_type)


def money(col: Column | str, strict: bool = True) -> Column:
    """An amount as decimal(18,3), rounded half up to three places (the cast rounds)."""
    if isinstance(col, str):
        return F.expr(money_sql(quote(col), strict))
    return strict_cast(col, "decimal(18,3)") if strict else safe_cast(col, "decimal(18,3)")
