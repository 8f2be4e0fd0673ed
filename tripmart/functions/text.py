"""Fixed text forms of values, used wherever values are hashed into keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from tripmart.functions.sql import key_text_sql, quote


def key_kind(data_type) -> str:
    """How a value of ``data_type`` is written inside keys."""
    if isinstance(data_type, (DoubleType, FloatType, DecimalType)):
        return "amount"
    if isinstance(data_type, TimestampType):
        return "instant"
    if isinstance(data_type, TimestampNTZType):
        return "time"
    return "plain"


def as_key_text(col: Column | str, data_type=None) -> Column:
    """Render a value as the text used inside keys; NULL becomes empty text.

    Integers print as digits, wall-clock times as ``YYYY-MM-DD HH:MM:SS`` and amounts with
    exactly two decimals.  Timestamps are cast, not formatted, so no session time zone
    applies to them.
    """
    kind = key_kind(data_type)
    if isinstance(col, str):
        return F.expr(key_text_sql(quote(col), kind))
    if kind == "amount":
        text = F.round(col, 2).cast("decimal(20,2)").cast("string")
    elif kind == "instant":
        text = col.cast("timestamp_ntz").cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def key_texts_sql(df, cols: list[str]) -> list[str]:
    """SQL key text of each named column of ``df``, typed by the frame's schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [key_text_sql(quote(c), key_kind(types[c])) for c in cols]
