"""Data-quality jobs over the raw feeds and the trip fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas
from tripmart.operators import quality
from tripmart.plans.star_schema import (
    KEYED_TRIPS_SQL,
    TRIP_FACTS_SQL,
    fact_checks,
    keyed_trips,
    staged_yellow_trips,
    trip_facts,
)
from tripmart.plans.inputs import raw_table

# Payment codes a yellow row may carry.
ACCEPTED_PAYMENT_CODES = [0, 1, 2, 3, 4, 5, 6]
# Fields whose repetition marks a repeated yellow trip.
YELLOW_TRIP_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]

MISSING_VENDOR_SQL = "SELECT * FROM yellow_tripdata WHERE VendorID IS NULL"

REPEATED_TRIP_IDS_SQL = f"""
SELECT trip_id, CAST(COUNT(*) AS BIGINT) AS n FROM ({KEYED_TRIPS_SQL}) AS k
WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING COUNT(*) > 1
"""

UNLISTED_PAYMENT_CODES_SQL = """
SELECT payment_type, CAST(COUNT(*) AS BIGINT) AS n FROM yellow_tripdata
WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)
GROUP BY payment_type
"""

ORPHAN_PICKUP_ZONES_SQL = f"""
SELECT trip_id, pickup_location_id FROM ({TRIP_FACTS_SQL}) AS f
WHERE pickup_location_id IS NOT NULL
  AND pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones)
"""

REPEATED_YELLOW_TRIPS_SQL = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       CAST(COUNT(*) AS BIGINT) AS n
FROM yellow_tripdata GROUP BY ALL HAVING COUNT(*) > 1
"""

NEGATIVE_FARES_SQL = "SELECT * FROM yellow_tripdata WHERE fare_amount < 0"

GREEN_OUT_OF_RANGE_SQL = """
SELECT * FROM green_tripdata
WHERE lpep_pickup_datetime < TIMESTAMP '2019-01-01 00:00:00'
   OR lpep_pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00'
"""

DROPOFF_BEFORE_PICKUP_SQL = "SELECT * FROM yellow_tripdata WHERE tpep_dropoff_datetime < tpep_pickup_datetime"

STAGED_YELLOW_CONTRACT_SQL = """
SELECT * FROM (VALUES
  ('trip_id', 'missing', 'string', NULL),
  ('pickup_borough', 'missing', 'string', NULL),
  ('pickup_zone', 'missing', 'string', NULL),
  ('dropoff_borough', 'missing', 'string', NULL),
  ('dropoff_zone', 'missing', 'string', NULL),
  ('trip_duration_minutes', 'missing', 'bigint', NULL),
  ('payment_type_description', 'missing', 'string', NULL)
) AS t(column_name, problem, expected_type, actual_type)
"""

FACT_TEST_SUMMARY_SQL = f"""
WITH f AS ({TRIP_FACTS_SQL}),
counts AS (
  SELECT 'trip_id_not_null' AS "check", COUNT(*) FILTER (WHERE trip_id IS NULL) AS failures FROM f
  UNION ALL SELECT 'trip_id_unique', (SELECT COUNT(*) FROM (SELECT trip_id FROM f WHERE trip_id IS NOT NULL
                                       GROUP BY trip_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'service_type_accepted',
     COUNT(*) FILTER (WHERE service_type IS NOT NULL AND service_type NOT IN ('green', 'yellow')) FROM f
  UNION ALL SELECT 'pickup_location_relationship', COUNT(*) FILTER (WHERE pickup_location_id IS NOT NULL
     AND pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones)) FROM f
  UNION ALL SELECT 'dropoff_location_relationship', COUNT(*) FILTER (WHERE dropoff_location_id IS NOT NULL
     AND dropoff_location_id NOT IN (SELECT LocationID FROM taxi_zones)) FROM f
  UNION ALL SELECT 'time_order', COUNT(*) FILTER (WHERE dropoff_datetime < pickup_datetime) FROM f
  UNION ALL SELECT 'date_range', COUNT(*) FILTER (WHERE pickup_datetime < TIMESTAMP '2019-01-01 00:00:00'
     OR pickup_datetime >= TIMESTAMP '2021-01-01 00:00:00') FROM f
  UNION ALL SELECT 'total_amount_non_negative', COUNT(*) FILTER (WHERE total_amount < 0) FROM f
)
SELECT "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""


_raw = raw_table


def missing_vendor_rows(spark: SparkSession, root: str) -> DataFrame:
    """Yellow rows without a vendor id."""
    return quality.check_not_null(_raw(spark, root, "yellow_tripdata"), "VendorID")


def repeated_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Trip ids of keyed trips held by more than one row."""
    return quality.check_unique(keyed_trips(spark, root), "trip_id")


def unlisted_payment_codes(spark: SparkSession, root: str) -> DataFrame:
    """Yellow payment codes outside the listed ones, with their counts."""
    return quality.check_accepted_values(_raw(spark, root, "yellow_tripdata"), "payment_type", ACCEPTED_PAYMENT_CODES)


def orphan_pickup_zones(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose pickup zone id is not in the zone lookup."""
    fact = trip_facts(spark, root)
    orphans = quality.check_relationships(fact, "pickup_location_id", _raw(spark, root, "taxi_zones"), "LocationID")
    return orphans.select("trip_id", "pickup_location_id")


def repeated_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow vendor, time and zone combinations held by more than one row."""
    return quality.check_unique_combination(_raw(spark, root, "yellow_tripdata"), YELLOW_TRIP_FIELDS)


def negative_fares(spark: SparkSession, root: str) -> DataFrame:
    """Yellow rows with a negative fare."""
    return quality.check_non_negative(_raw(spark, root, "yellow_tripdata"), "fare_amount")


def green_pickups_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Green rows picked up before 2019 or from 2021 on."""
    return quality.check_date_range(
        _raw(spark, root, "green_tripdata"), "lpep_pickup_datetime", dt.datetime(2019, 1, 1), dt.datetime(2021, 1, 1))


def dropoff_before_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Yellow rows whose dropoff precedes the pickup."""
    return quality.check_time_order(_raw(spark, root, "yellow_tripdata"), "tpep_pickup_datetime", "tpep_dropoff_datetime")


def staged_yellow_contract(spark: SparkSession, root: str) -> DataFrame:
    """Staged yellow trips compared with the trip fact's declared columns."""
    return quality.check_contract(spark, staged_yellow_trips(spark, root), schemas.FACT_TRIPS)


def fact_test_summary(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact's declared tests as one row per test with its failure count."""
    fact = trip_facts(spark, root)
    return quality.run_checks(fact, fact_checks(fact, _raw(spark, root, "taxi_zones")))
