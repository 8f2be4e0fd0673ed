"""SQL text of the column functions.

Each builder returns Spark SQL text for one expression over column names or other SQL
text.  ``F.expr`` turns the text into a Column in one call to the JVM, where a Column built
operator by operator needs one call per operator; for projections of many columns this
keeps plan construction fast.
"""

from __future__ import annotations

_INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long", "byte", "short"}

# Text accepted as a time: exactly 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def quote(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def safe_cast_sql(e: str, data_type: str) -> str:
    """Cast giving NULL on failure; integer targets accept numeric text, rounded half even."""
    if data_type.lower() in _INTEGRAL:
        return f"try_cast(bround(try_cast({e} AS decimal(38,18)), 0) AS {data_type})"
    return f"try_cast({e} AS {data_type})"


def strict_cast_sql(e: str, data_type: str, label: str = "value") -> str:
    """Cast failing the job on a non-NULL value that does not convert, whatever the
    session's ANSI setting."""
    message = literal(f"cannot cast {label} to {data_type}: ")
    return (
        f"CAST(CASE WHEN {e} IS NULL OR try_cast({e} AS {data_type}) IS NOT NULL "
        f"THEN try_cast({e} AS {data_type}) "
        f"ELSE raise_error(concat({message}, CAST({e} AS string))) END AS {data_type})"
    )


def money_sql(e: str, strict: bool = True) -> str:
    """An amount as decimal(18,3), rounded half up to three places."""
    return strict_cast_sql(e, "decimal(18,3)") if strict else safe_cast_sql(e, "decimal(18,3)")


def key_text_sql(e: str, kind: str) -> str:
    """Text of a value inside hashed keys: integers as digits, wall-clock times as
    'YYYY-MM-DD HH:MM:SS', amounts with two decimals; NULL as empty text."""
    if kind == "amount":
        text = f"CAST(CAST(round({e}, 2) AS decimal(20,2)) AS string)"
    elif kind == "instant":
        text = f"CAST(CAST({e} AS timestamp_ntz) AS string)"
    else:
        text = f"CAST({e} AS string)"
    return f"coalesce({text}, '')"


def parse_timestamp_sql(e: str) -> str:
    """'YYYY-MM-DD HH:MM:SS' text as timestamp_ntz; other text, or a time that is not on
    the calendar, gives NULL.  No time zone applies."""
    pattern = literal(TIMESTAMP_PATTERN)
    parts = ", ".join(f"CAST(regexp_extract({e}, {pattern}, {i}) AS int)" for i in range(1, 7))
    return f"CAST(CASE WHEN {e} RLIKE {pattern} THEN try_make_timestamp_ntz({parts}) END AS timestamp_ntz)"


def minute_of_epoch_sql(e: str) -> str:
    """Whole minutes from 1970-01-01 00:00 to the wall-clock time truncated to its minute."""
    return (f"(CAST(datediff(to_date({e}), DATE'1970-01-01') AS bigint) * 1440 "
            f"+ hour({e}) * 60 + minute({e}))")


def trip_duration_minutes_sql(start: str, end: str) -> str:
    """Minute boundaries crossed from ``start`` to ``end``; negative when ``end`` is earlier."""
    return f"CAST({minute_of_epoch_sql(end)} - {minute_of_epoch_sql(start)} AS bigint)"


def month_start_sql(e: str) -> str:
    """First day of the wall-clock time's month, as a date."""
    return f"trunc(to_date({e}), 'month')"


def vendor_name_sql(e: str, names: dict[int, str]) -> str:
    """Name of a vendor id from ``names``; NULL otherwise."""
    cases = " ".join(f"WHEN {code} THEN {literal(name)}" for code, name in names.items())
    return f"CASE {e} {cases} END"
