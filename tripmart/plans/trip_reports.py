"""Reports on revenue over time and on travel times, and the keyed trips without repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.dates import month_start, trip_duration_minutes
from tripmart.operators.incremental import collapse_keys, gathered
from tripmart.plans.daily_report import conformed_services
from tripmart.plans.inputs import raw_table
from tripmart.plans.star_schema import TRIP_FACTS_SQL, keyed_trips, trip_facts

REVENUE_YEAR_ON_YEAR_SQL = f"""
WITH m AS (
  SELECT coalesce(pickup_borough, 'Unknown') AS pickup_borough, service_type,
         CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
         sum(total_amount) AS revenue, CAST(count(*) AS BIGINT) AS trips
  FROM ({TRIP_FACTS_SQL}) GROUP BY 1, 2, 3)
SELECT a.*, b.revenue AS revenue_year_before, b.trips AS trips_year_before,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS revenue_change
FROM m a LEFT JOIN m b ON a.pickup_borough = b.pickup_borough AND a.service_type = b.service_type
                      AND b.revenue_month = a.revenue_month - INTERVAL 1 YEAR
"""

_REAL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

ROUTE_TRAVEL_TIMES_SQL = f"""
WITH trips AS (
  SELECT PULocationID AS pu, DOLocationID AS d, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS q FROM yellow_tripdata
  UNION ALL
  SELECT PULocationID, DOLocationID, lpep_pickup_datetime, lpep_dropoff_datetime FROM green_tripdata
  UNION ALL
  SELECT PUlocationID, DOlocationID,
         CASE WHEN regexp_matches(pickup_datetime, '{_REAL_TIME}') THEN TRY_CAST(pickup_datetime AS TIMESTAMP) END,
         CASE WHEN regexp_matches(dropOff_datetime, '{_REAL_TIME}') THEN TRY_CAST(dropOff_datetime AS TIMESTAMP) END
  FROM fhv_tripdata)
SELECT pu AS pickup_location_id, d AS dropoff_location_id, CAST(hour(p) AS INTEGER) AS pickup_hour,
       any_value(a.Zone) AS pickup_zone, any_value(b.Zone) AS dropoff_zone, CAST(count(*) AS BIGINT) AS trips,
       quantile_disc(datediff('minute', p, q), 0.5) AS median_minutes, quantile_disc(datediff('minute', p, q), 0.9) AS p90_minutes
FROM trips JOIN taxi_zones a ON pu = a.LocationID JOIN taxi_zones b ON d = b.LocationID
WHERE p >= TIMESTAMP '2019-01-01' AND p < TIMESTAMP '2021-01-01' AND q >= p
GROUP BY 1, 2, 3
"""


def revenue_changes(facts: DataFrame) -> DataFrame:
    """Revenue and trips per pickup borough, service and month, beside those of a year earlier.

    A missing borough counts as 'Unknown'.  The figures of the year before are NULL when that month had no
    trips, and the relative change is NULL when either revenue is or the earlier one is 0.
    """
    by = ["pickup_borough", "service_type", "revenue_month"]
    months = (
        facts.withColumn("pickup_borough", F.coalesce("pickup_borough", F.lit("Unknown")))
        .withColumn("revenue_month", month_start("pickup_datetime"))
        .groupBy(*by)
        .agg(F.sum("total_amount").cast("decimal(28,3)").alias("revenue"), F.count("*").alias("trips"))
    )
    before = months.select(
        "pickup_borough", "service_type", F.add_months("revenue_month", 12).alias("revenue_month"),
        F.col("revenue").alias("revenue_year_before"), F.col("trips").alias("trips_year_before"),
    )
    earlier = F.col("revenue_year_before").cast("double")
    change = (F.col("revenue") - F.col("revenue_year_before")).cast("double") / F.nullif(earlier, F.lit(0.0))
    return months.join(before, by, "left").withColumn("revenue_change", change)


def travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, median and 90th-percentile minutes per pickup zone, dropoff zone and hour of pickup.

    Trips that end before they begin, or with a location that is no zone, are left out.  The percentiles are
    durations that occur: the smallest that so many of the trips don't exceed.
    """
    sides = {
        side: zones.select(F.col("LocationID").cast("bigint").alias(f"{side}_location_id"), F.col("Zone").alias(f"{side}_zone"))
        for side in ("pickup", "dropoff")
    }
    timed = trips.where("dropoff_datetime >= pickup_datetime").select(
        F.col("pickup_location_id").cast("bigint").alias("pickup_location_id"),
        F.col("dropoff_location_id").cast("bigint").alias("dropoff_location_id"),
        F.hour("pickup_datetime").alias("pickup_hour"),
        trip_duration_minutes("pickup_datetime", "dropoff_datetime").alias("minutes"),
    )
    routes = timed.groupBy("pickup_location_id", "dropoff_location_id", "pickup_hour").agg(
        F.count("*").alias("trips"),
        *(
            F.expr(f"cast(percentile_disc({share}) within group (order by minutes) as bigint)").alias(name)
            for name, share in (("median_minutes", 0.5), ("p90_minutes", 0.9))
        ),
    )
    return routes.join(sides["pickup"], "pickup_location_id").join(sides["dropoff"], "dropoff_location_id").select(
        "pickup_location_id", "dropoff_location_id", "pickup_hour", "pickup_zone", "dropoff_zone", "trips", "median_minutes", "p90_minutes"
    )


def revenue_year_on_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per borough and service against the same month a year earlier."""
    return revenue_changes(trip_facts(spark, root))


def route_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Travel times per route and hour over all services' trips of 2019 and 2020."""
    services = conformed_services({s: raw_table(spark, root, f"{s}_tripdata") for s in ("yellow", "green", "fhv")})
    window = "pickup_datetime >= timestamp_ntz'2019-01-01 00:00:00' and pickup_datetime < timestamp_ntz'2021-01-01 00:00:00'"
    return travel_times(services.where(window), raw_table(spark, root, "taxi_zones"))


def distinct_keyed_trips(spark: SparkSession, root: str) -> DataFrame:
    """The keyed trips with one whole row per trip id, the smallest by value."""
    return collapse_keys(gathered(keyed_trips(spark, root), ["trip_id"]), ["trip_id"])
