"""For-hire trips: one row per trip, and what each dispatching base did in a month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import month_start, parse_timestamp
from tripmart.operators.filters import filter_time_window
from tripmart.operators.joins import locate_trips
from tripmart.operators.staging import STAGE_END, STAGE_START, stage_fhv

FOR_HIRE_TRIP = ["dispatching_base", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id"]


def for_hire_trips(raw: DataFrame, locations: DataFrame, start: dt.datetime = STAGE_START, end: dt.datetime = STAGE_END) -> DataFrame:
    """The for-hire fact: each trip with a readable pickup in ``[start, end)`` once, with its places, duration and month.

    The feed names no trips, so rows that agree in base, times and places are one trip, NULL equal to NULL;
    it makes no difference how many files hold it.  Bases are compared in upper case without outer spaces.
    """
    trips = stage_fhv(raw).select(
        F.upper(F.trim("dispatching_base_num")).alias("dispatching_base"),
        parse_timestamp("pickup_datetime").alias("pickup_datetime"),
        parse_timestamp("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").cast("bigint").alias("pickup_location_id"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_location_id"),
    )
    once = filter_time_window(trips, "pickup_datetime", start, end).dropDuplicates(FOR_HIRE_TRIP)
    return locate_trips(once, locations).withColumn("trip_month", month_start("pickup_datetime"))


def base_activity(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips, market share and pickup places of each dispatching base and month.

    Trips are counted by base, month and place first, so a base with most of the trips is one row per
    place and task before the shuffle, and distinct places need no second pass over the trips.
    """
    known = locations.select(F.col("location_id").alias("_known")).distinct()
    places = fact.groupBy("dispatching_base", "trip_month", "pickup_location_id").agg(F.count("*").alias("n"))
    places = places.join(known, F.col("pickup_location_id") == F.col("_known"), "left")
    bases = places.groupBy("dispatching_base", "trip_month").agg(
        F.sum("n").alias("trips"),
        F.count("_known").alias("pickup_zones"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("unlocated_trips"),
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("trip_month"))
    return bases.select("dispatching_base", "trip_month", "trips", share.alias("market_share"), "pickup_zones", "unlocated_trips")
