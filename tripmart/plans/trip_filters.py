"""Jobs that select yellow trips: windows, date ranges, vendors, previews and full scans,
and the two vendor queries used to compare table layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.aggregates import count_vendor_trips, distinct_vendors
from tripmart.operators.filters import filter_date_range, filter_equals, filter_time_window
from tripmart.operators.ordering import preview
from tripmart.session import configure
from tripmart.plans.inputs import raw_table
from tripmart.sources.tables import scan_table

# Parameters of the yellow queries.
MARCH_2019 = (dt.datetime(2019, 3, 1), dt.datetime(2019, 4, 1))
JUNE_2019 = (dt.date(2019, 6, 1), dt.date(2019, 6, 30))
VENDOR_ONE_RANGE = (dt.date(2019, 6, 1), dt.date(2020, 12, 31))

MARCH_2019_TRIPS_SQL = """
SELECT * FROM yellow_tripdata
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-03-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2019-04-01 00:00:00'
"""

JUNE_2019_TRIPS_SQL = """
SELECT * FROM yellow_tripdata
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
"""

VENDOR_ONE_TRIPS_SQL = "SELECT * FROM yellow_tripdata WHERE VendorID = 1"

JUNE_2019_VENDORS_SQL = f"SELECT DISTINCT VendorID FROM ({JUNE_2019_TRIPS_SQL}) AS t"

VENDOR_ONE_TRIP_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS trips FROM yellow_tripdata
WHERE VendorID = 1
  AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
"""

ALL_YELLOW_SQL = "SELECT * FROM yellow_tripdata"


def _yellow(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "yellow_tripdata")


def march_2019_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips picked up in March 2019 (half-open window)."""
    return filter_time_window(_yellow(spark, root), "tpep_pickup_datetime", *MARCH_2019)


def june_2019_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a pickup date from 2019-06-01 to 2019-06-30 inclusive."""
    return filter_date_range(_yellow(spark, root), "tpep_pickup_datetime", *JUNE_2019)


def vendor_one_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips of vendor 1."""
    return filter_equals(_yellow(spark, root), "VendorID", 1)


def june_2019_vendors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors with a June 2019 pickup, NULL included."""
    return distinct_vendors(_yellow(spark, root), "tpep_pickup_datetime", *JUNE_2019)


def vendor_one_trip_count(spark: SparkSession, root: str) -> DataFrame:
    """Trips of vendor 1 with a pickup date from 2019-06-01 to 2020-12-31."""
    return count_vendor_trips(_yellow(spark, root), "tpep_pickup_datetime", 1, *VENDOR_ONE_RANGE)


def yellow_preview(spark: SparkSession, root: str) -> DataFrame:
    """Any 100 yellow rows for inspection."""
    return preview(_yellow(spark, root), 100)


def all_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every yellow row, read as a named source."""
    configure(spark)
    return scan_table(spark, "yellow_tripdata", root)
