"""Jobs that derive single columns of the raw feeds: defaults, dates, parsed times, casts,
durations and row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.casts import money, safe_cast, strict_cast
from tripmart.functions.codes import fill_default
from tripmart.functions.dates import month_start, parse_timestamp, trip_date, trip_duration_minutes
from tripmart.functions.keys import (
    GREEN_BINARY_ID_FIELDS,
    YELLOW_ROW_ID_FIELDS,
    row_id_binary,
    row_id_text,
)
from tripmart.plans.inputs import raw_table

# Expected-result SQL (DuckDB, raw tables as views under their own names).

PAYMENT_DEFAULTS_SQL = "SELECT filename, coalesce(payment_type, 0) AS payment_type FROM yellow_tripdata"

PICKUP_MONTHS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime,
       CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS revenue_month
FROM yellow_tripdata
"""

PICKUP_DATES_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS trip_date
FROM yellow_tripdata
"""

# Expected-result SQL fragments shared by the plan modules: parsing of time text, and the
# text of a value inside hashed row ids.
PARSE_TIME_TEXT_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
)

PARSED_FHV_TIMES_SQL = f"""
SELECT filename, pickup_datetime AS pickup_text, dropOff_datetime AS dropoff_text,
       {PARSE_TIME_TEXT_SQL.format(c='pickup_datetime')} AS pickup_datetime,
       {PARSE_TIME_TEXT_SQL.format(c='dropOff_datetime')} AS dropoff_datetime
FROM fhv_tripdata
"""

TRIP_DURATIONS_SQL = """
SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       CAST(date_diff('minute', date_trunc('minute', tpep_pickup_datetime),
                      date_trunc('minute', tpep_dropoff_datetime)) AS BIGINT) AS trip_duration_minutes
FROM yellow_tripdata
"""

STRICT_CAST_TRIPS_SQL = """
SELECT filename, CAST(VendorID AS INTEGER) AS vendor_id,
       CAST(PULocationID AS INTEGER) AS pickup_location_id,
       CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(ROUND(trip_distance, 3) AS DECIMAL(18,3)) AS trip_distance,
       CAST(ROUND(fare_amount, 3) AS DECIMAL(18,3)) AS fare_amount,
       CAST(ROUND(total_amount, 3) AS DECIMAL(18,3)) AS total_amount
FROM yellow_tripdata
"""


def key_text_expected_sql(c: str, kind: str) -> str:
    if kind == "ts":
        return f"coalesce(strftime({c}, '%Y-%m-%d %H:%M:%S'), '')"
    if kind == "amount":
        return f"coalesce(CAST(CAST(ROUND({c}, 2) AS DECIMAL(20,2)) AS VARCHAR), '')"
    return f"coalesce(CAST({c} AS VARCHAR), '')"


YELLOW_ROW_IDS_SQL = (
    "SELECT filename, md5(concat("
    + ", ".join([
        key_text_expected_sql("VendorID", "int"), key_text_expected_sql("tpep_pickup_datetime", "ts"), key_text_expected_sql("tpep_dropoff_datetime", "ts"),
        key_text_expected_sql("PULocationID", "int"), key_text_expected_sql("DOLocationID", "int"), key_text_expected_sql("fare_amount", "amount"),
        key_text_expected_sql("trip_distance", "amount"),
    ])
    + ")) AS unique_row_id FROM yellow_tripdata"
)

GREEN_BINARY_IDS_SQL = (
    "SELECT filename, unhex(md5(concat("
    + ", ".join([
        key_text_expected_sql("VendorID", "int"), key_text_expected_sql("lpep_pickup_datetime", "ts"), key_text_expected_sql("lpep_dropoff_datetime", "ts"),
        key_text_expected_sql("PULocationID", "int"), key_text_expected_sql("DOLocationID", "int"),
    ])
    + "))) AS unique_row_id FROM green_tripdata"
)

_raw = raw_table


def payment_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Yellow payment codes with NULL replaced by the default code 0."""
    raw = _raw(spark, root, "yellow_tripdata")
    return raw.select("filename", fill_default(F.col("payment_type"), 0).cast("bigint").alias("payment_type"))


def pickup_months(spark: SparkSession, root: str) -> DataFrame:
    """Yellow pickup times with the first day of their month."""
    raw = _raw(spark, root, "yellow_tripdata")
    return raw.select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        month_start(F.col("tpep_pickup_datetime")).alias("revenue_month"),
    )


def pickup_dates(spark: SparkSession, root: str) -> DataFrame:
    """Yellow pickup times with their calendar date."""
    raw = _raw(spark, root, "yellow_tripdata")
    return raw.select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        trip_date(F.col("tpep_pickup_datetime")).alias("trip_date"),
    )


def parsed_fhv_times(spark: SparkSession, root: str) -> DataFrame:
    """For-hire pickup and dropoff text next to the parsed times (NULL when unparseable)."""
    raw = _raw(spark, root, "fhv_tripdata")
    return raw.select(
        "filename",
        F.col("pickup_datetime").alias("pickup_text"),
        F.col("dropOff_datetime").alias("dropoff_text"),
        parse_timestamp(F.col("pickup_datetime")).alias("pickup_datetime"),
        parse_timestamp(F.col("dropOff_datetime")).alias("dropoff_datetime"),
    )


def codes_as_int(codes: DataFrame) -> DataFrame:
    """Rate code, trip type and payment code converted to int tolerantly: values that are no
    number, or do not fit, become NULL."""
    return codes.select(
        "filename",
        safe_cast(F.col("RatecodeID"), "int").alias("rate_code_id"),
        safe_cast(F.col("trip_type"), "int").alias("trip_type"),
        safe_cast(F.col("payment_type"), "int").alias("payment_type"),
    )


def strictly_typed_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Yellow ids and amounts cast to staged types; a value that does not convert fails."""
    raw = _raw(spark, root, "yellow_tripdata")
    return raw.select(
        "filename",
        strict_cast(F.col("VendorID"), "int", "VendorID").alias("vendor_id"),
        strict_cast(F.col("PULocationID"), "int", "PULocationID").alias("pickup_location_id"),
        strict_cast(F.col("DOLocationID"), "int", "DOLocationID").alias("dropoff_location_id"),
        strict_cast(F.col("passenger_count"), "int", "passenger_count").alias("passenger_count"),
        money(F.col("trip_distance")).alias("trip_distance"),
        money(F.col("fare_amount")).alias("fare_amount"),
        money(F.col("total_amount")).alias("total_amount"),
    )


def trip_durations(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trip durations in minute boundaries crossed."""
    raw = _raw(spark, root, "yellow_tripdata")
    return raw.select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        trip_duration_minutes(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")).alias(
            "trip_duration_minutes"),
    )


def yellow_row_ids(spark: SparkSession, root: str) -> DataFrame:
    """The hex row id of every yellow row."""
    raw = _raw(spark, root, "yellow_tripdata")
    return raw.select("filename", row_id_text(raw, YELLOW_ROW_ID_FIELDS).alias("unique_row_id"))


def green_binary_ids(spark: SparkSession, root: str) -> DataFrame:
    """The 16-byte row id of every green row."""
    raw = _raw(spark, root, "green_tripdata")
    return raw.select("filename", row_id_binary(raw, GREEN_BINARY_ID_FIELDS).alias("unique_row_id"))
