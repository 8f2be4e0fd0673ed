"""Lookups joined onto trips.

Every lookup here (zones, payment codes) is a small fixed list.  The joins carry no
broadcast hint: Spark's planner broadcasts a side only when its size, estimated from the
stored files, is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution
re-checks the actual size at run time.  A lookup that unexpectedly grows therefore falls
back to a shuffle join instead of flooding every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import trip_duration_minutes
from tripmart.functions.keys import trip_id
from tripmart.schemas import names, FACT_TRIPS, INT_TRIPS


def enrich_payment(trips: DataFrame, lookup: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the trip key and payment description to staged trips.

    The join uses ``coalesce(payment_type, 0)``, so a NULL code takes code 0's row; the code
    is then taken from the lookup (0 when unmatched) and an unmatched description is
    'Unknown'.  The result has the 22 keyed-trip columns.
    """
    pay = lookup.select(
        F.col("payment_type").cast("int").alias("_pay_code"),
        F.col("description").alias("_pay_description"),
    )
    keyed = trips.withColumn("trip_id", trip_id(trips))
    joined = keyed.join(pay, F.coalesce(keyed["payment_type"], F.lit(0)) == pay["_pay_code"], "left")
    out = joined.withColumn("payment_type", F.coalesce(F.col("_pay_code"), F.lit(0)).cast("int"))
    out = out.withColumn("payment_type_description", F.coalesce(F.col("_pay_description"), F.lit("Unknown")))
    return out.select(*names(INT_TRIPS), *keep)


def locate_trips(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add borough and zone of pickup and dropoff (NULL when the id has no zone) and the trip
    duration in minutes."""
    loc = locations.select("location_id", "borough", "zone")
    pu = loc.select(
        F.col("location_id").alias("_pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = loc.select(
        F.col("location_id").alias("_do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    return (
        trips.join(pu, trips["pickup_location_id"] == pu["_pu_id"], "left")
        .join(do, trips["dropoff_location_id"] == do["_do_id"], "left")
        .withColumn("trip_duration_minutes", trip_duration_minutes("pickup_datetime", "dropoff_datetime"))
        .drop("_pu_id", "_do_id")
    )


def fact_trips(int_trips: DataFrame, locations: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 27-column trip fact: keyed trips with their places and duration."""
    return locate_trips(int_trips, locations).select(*names(FACT_TRIPS), *keep)


def lookup_payment_name(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``payment_type_name`` by a plain left lookup on the payment code; NULL and
    unlisted codes get NULL."""
    pay = lookup.select(F.col("payment_type_id").alias("_pay_id"), "payment_type_name")
    joined = trips.join(pay, trips["payment_type"] == pay["_pay_id"], "left")
    return joined.drop("_pay_id")
