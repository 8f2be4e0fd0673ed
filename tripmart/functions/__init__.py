"""Column functions: keys, casts, wall-clock time and code lookups."""

from tripmart.functions.casts import money, safe_cast, strict_cast
from tripmart.functions.dates import (
    month_start,
    parse_timestamp,
    trip_date,
    trip_duration_minutes,
)
from tripmart.functions.keys import row_id_binary, row_id_text, surrogate_key, trip_id
from tripmart.functions.text import as_key_text

__all__ = [
    "money", "safe_cast", "strict_cast",
    "month_start", "parse_timestamp", "trip_date", "trip_duration_minutes", "row_id_binary",
    "row_id_text", "surrogate_key", "trip_id", "as_key_text",
]
