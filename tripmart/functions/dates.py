"""Wall-clock time functions: parsing, truncation and durations, free of time zones.

Each function takes a column name (fast path: one JVM call) or a Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.sql import (
    TIMESTAMP_PATTERN,
    month_start_sql,
    parse_timestamp_sql,
    quote,
    trip_duration_minutes_sql,
)

TIMESTAMP_TEXT = TIMESTAMP_PATTERN


def parse_timestamp(col: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text into timestamp_ntz; other text, or a date or time
    that does not exist on the calendar, gives NULL.

    The parts are assembled with ``try_make_timestamp_ntz``, so no time zone or daylight
    saving rule can move the value.
    """
    if isinstance(col, str):
        return F.expr(parse_timestamp_sql(quote(col)))
    ok = col.rlike(TIMESTAMP_TEXT)
    parts = [F.regexp_extract(col, TIMESTAMP_TEXT, i).cast("int") for i in range(1, 7)]
    return F.when(ok, F.try_make_timestamp_ntz(*parts)).cast("timestamp_ntz")


def trip_date(col: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a wall-clock time, as a date."""
    if isinstance(col, str):
        return F.expr(month_start_sql(quote(col)))
    return F.trunc(F.to_date(col), "month")


def minute_of_epoch(col: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to the time truncated to its minute."""
    day = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("bigint")
    return day * 1440 + F.hour(col) * 60 + F.minute(col)


def trip_duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative when ``end`` is earlier).

    10:00:59 to 10:01:01 is 1 and 10:00:00 to 10:00:59 is 0: both times are truncated to
    their minute before subtracting.
    """
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(trip_duration_minutes_sql(quote(start), quote(end)))
    start_c = F.col(start) if isinstance(start, str) else start
    end_c = F.col(end) if isinstance(end, str) else end
    return (minute_of_epoch(end_c) - minute_of_epoch(start_c)).cast("bigint")
