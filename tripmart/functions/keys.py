"""Surrogate keys and row ids derived by hashing trip fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.sql import literal
from tripmart.functions.text import as_key_text, key_texts_sql

# Fields of the trip surrogate key, in hashing order.
TRIP_KEY_FIELDS = ["vendor_id", "pickup_datetime", "pickup_location_id", "service_type"]


def surrogate_key(*cols: Column, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; a NULL part counts as empty text.

    The separator is always written, so parts that differ in where a NULL sits still give
    different texts.
    """
    parts = [F.coalesce(c.cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def _hash_sql(df: DataFrame, cols: list[str], sep: str) -> str:
    return f"md5(concat_ws({literal(sep)}, {', '.join(key_texts_sql(df, cols))}))"


def trip_id(df: DataFrame) -> Column:
    """The trip surrogate key of staged trips: vendor, pickup time, pickup zone and service."""
    return F.expr(_hash_sql(df, TRIP_KEY_FIELDS, "|"))


def row_id_text(df: DataFrame, cols: list[str], sep: str = "") -> Column:
    """Hex MD5 of the key texts of ``cols`` concatenated with ``sep`` (none by default).

    Without a separator, neighbouring fields can run together, so ``1, 23`` and ``12, 3``
    hash alike; pass a separator to avoid that for new tables.
    """
    return F.expr(_hash_sql(df, cols, sep))


def row_id_binary(df: DataFrame, cols: list[str], sep: str = "") -> Column:
    """The 16 raw bytes of the MD5 that ``row_id_text`` prints as hex."""
    return F.expr(f"unhex({_hash_sql(df, cols, sep)})")


# Fields of the hex row id of yellow and green loads, in hashing order.
YELLOW_ROW_ID_FIELDS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID",
    "DOLocationID", "fare_amount", "trip_distance",
]
# Fields of the binary row id of green loads, in hashing order.
GREEN_BINARY_ID_FIELDS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
]
# The same two forms for the other service.
GREEN_ROW_ID_FIELDS = [*GREEN_BINARY_ID_FIELDS, "fare_amount", "trip_distance"]
YELLOW_BINARY_ID_FIELDS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
]

__all__ = [
    "as_key_text", "surrogate_key", "trip_id", "row_id_text", "row_id_binary",
    "TRIP_KEY_FIELDS", "YELLOW_ROW_ID_FIELDS", "GREEN_ROW_ID_FIELDS",
    "YELLOW_BINARY_ID_FIELDS", "GREEN_BINARY_ID_FIELDS",
]
