"""The mart of the for-hire service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.for_hire import base_activity, for_hire_trips
from tripmart.operators.staging import dim_locations
from tripmart.plans.feed_quality import READABLE_TIME
from tripmart.plans.inputs import raw_table
from tripmart.session import run_dir
from tripmart.sinks.tables import materialize_table

BASE_ACTIVITY_SQL = f"""
WITH trips AS (
    SELECT DISTINCT upper(trim(dispatching_base_num)) AS dispatching_base, {READABLE_TIME.format(c='pickup_datetime')} AS pickup,
           {READABLE_TIME.format(c='dropOff_datetime')} AS dropoff, PUlocationID AS place, DOlocationID
    FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
)
SELECT dispatching_base, CAST(date_trunc('month', pickup) AS DATE) AS trip_month, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('month', pickup)) AS market_share,
       count(DISTINCT place) FILTER (WHERE place IN (SELECT LocationID FROM taxi_zones)) AS pickup_zones,
       count(*) FILTER (WHERE place IS NULL OR place NOT IN (SELECT LocationID FROM taxi_zones)) AS unlocated_trips
FROM trips WHERE pickup >= TIMESTAMP '2019-01-01' AND pickup < TIMESTAMP '2021-01-01'
GROUP BY dispatching_base, date_trunc('month', pickup)"""


def for_hire_activity(spark: SparkSession, root: str) -> DataFrame:
    """Store the for-hire fact by month, and return the monthly activity of each dispatching base."""
    locations = dim_locations(raw_table(spark, root, "taxi_zones"))
    trips = for_hire_trips(raw_table(spark, root, "fhv_tripdata"), locations)
    fact = materialize_table(trips.hint("rebalance", "trip_month"), f"{run_dir(spark, 'for_hire')}/fact", ["trip_month"])
    return base_activity(fact, locations)
