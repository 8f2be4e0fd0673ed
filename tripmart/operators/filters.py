"""Row filters.  Each compares raw columns with literals so Catalyst can push the predicate
into the Parquet scan, and, for tables partitioned by date, prune partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import parse_timestamp


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_time_window(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= col < end``; either bound may be omitted."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(_as_datetime(start)).cast("timestamp_ntz"))
    if end is not None:
        cond = cond & (F.col(col) < F.lit(_as_datetime(end)).cast("timestamp_ntz"))
    return df.where(cond)


def filter_date_range(df: DataFrame, col: str, first, last, date_col: str | None = None) -> DataFrame:
    """Rows whose time ``col`` falls on a date in ``[first, last]``, both ends included.

    The range is applied as a half-open time range on ``col`` (pushed into the scan) and,
    when the table has a stored date column ``date_col``, on that column too, which prunes
    date partitions.
    """
    first_d, last_d = _as_date(first), _as_date(last)
    out = filter_time_window(
        df, col,
        dt.datetime(first_d.year, first_d.month, first_d.day),
        dt.datetime(last_d.year, last_d.month, last_d.day) + dt.timedelta(days=1),
    )
    if date_col is not None:
        out = out.where(F.col(date_col).between(F.lit(first_d), F.lit(last_d)))
    return out


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows where ``col`` equals ``value``; NULL rows drop out."""
    return df.where(F.col(col) == F.lit(value))


def drop_bad_timestamps(df: DataFrame, col: str) -> DataFrame:
    """Parse text column ``col`` to timestamp_ntz and drop rows where it is NULL or does not
    parse; other columns are unchanged."""
    return df.withColumn(col, parse_timestamp(F.col(col))).where(F.col(col).isNotNull())


def add_load_metadata(df: DataFrame, service: str, extracted_at=None, filename: str | None = None) -> DataFrame:
    """Stamp source file name, taxi type and one UTC extraction time on every row.

    The file name is taken from the ``filename`` column when the frame has one, from
    ``filename`` when given, and otherwise from the file each row was read from.
    """
    out = df
    if "filename" not in df.columns:
        name = F.lit(filename) if filename is not None else F.regexp_extract(
            F.col("_metadata.file_name"), r"([^/]+)$", 1)
        out = out.withColumn("filename", name)
    stamp = F.current_timestamp() if extracted_at is None else F.lit(extracted_at).cast("timestamp")
    return out.withColumn("taxi_type", F.lit(service)).withColumn("extracted_at", stamp)
