"""The trip star schema: staged trips, keyed trips, the trip fact, the location and vendor
dimensions and the monthly revenue report, with the tests that guard them.

Job functions here take ``(spark, root)``, where ``root`` is a folder holding the raw trip
tables and lookups as Parquet, and return the result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.codes import vendor_name
from tripmart.functions.keys import trip_id
from tripmart.operators import quality
from tripmart.operators.aggregates import dim_vendors, monthly_revenue
from tripmart.operators.joins import enrich_payment, fact_trips
from tripmart.operators.sets import union_trips
from tripmart.operators.staging import dim_locations, green_staging_query, stage_fhv, stage_green, stage_yellow
from tripmart.session import configure, run_dir
from tripmart.sinks.tables import materialize_table, materialize_view
from tripmart.plans.inputs import raw_table
from tripmart.sources.tables import table_path

# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, over the raw tables as views under their own names).

_STAGE_COLUMNS = """
    CAST(VendorID AS INTEGER) AS vendor_id,
    TRY_CAST(RatecodeID AS INTEGER) AS rate_code_id,
    CAST(PULocationID AS INTEGER) AS pickup_location_id,
    CAST(DOLocationID AS INTEGER) AS dropoff_location_id,
    '{service}' AS service_type,
    {p}_pickup_datetime AS pickup_datetime,
    {p}_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    CAST(passenger_count AS INTEGER) AS passenger_count,
    CAST(ROUND(trip_distance, 3) AS DECIMAL(18,3)) AS trip_distance,
    {trip_type} AS trip_type,
    CAST(ROUND(fare_amount, 3) AS DECIMAL(18,3)) AS fare_amount,
    CAST(ROUND(extra, 3) AS DECIMAL(18,3)) AS extra,
    CAST(ROUND(mta_tax, 3) AS DECIMAL(18,3)) AS mta_tax,
    CAST(ROUND(tip_amount, 3) AS DECIMAL(18,3)) AS tip_amount,
    {ehail_fee} AS ehail_fee,
    CAST(ROUND(tolls_amount, 3) AS DECIMAL(18,3)) AS tolls_amount,
    CAST(ROUND(improvement_surcharge, 3) AS DECIMAL(18,3)) AS improvement_surcharge,
    CAST(ROUND(total_amount, 3) AS DECIMAL(18,3)) AS total_amount,
    TRY_CAST(payment_type AS INTEGER) AS payment_type
"""

STAGED_GREEN_SQL = (
    "SELECT"
    + _STAGE_COLUMNS.format(
        service="green", p="lpep", trip_type="TRY_CAST(trip_type AS INTEGER)",
        ehail_fee="CAST(ROUND(ehail_fee, 3) AS DECIMAL(18,3))",
    )
    + """FROM green_tripdata
WHERE VendorID IS NOT NULL
  AND lpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'"""
)

STAGED_YELLOW_SQL = (
    "SELECT"
    + _STAGE_COLUMNS.format(
        service="yellow", p="tpep", trip_type="CAST(1 AS INTEGER)",
        ehail_fee="CAST(0 AS DECIMAL(18,3))",
    )
    + """FROM yellow_tripdata
WHERE VendorID IS NOT NULL
  AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'"""
)

STAGED_FHV_SQL = "SELECT * FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"

UNIONED_TRIPS_SQL = f"{STAGED_GREEN_SQL}\nUNION ALL\n{STAGED_YELLOW_SQL}"

_TRIP_ID = (
    "md5(concat_ws('|', coalesce(CAST(vendor_id AS VARCHAR), ''), "
    "coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''), "
    "coalesce(CAST(pickup_location_id AS VARCHAR), ''), coalesce(service_type, '')))"
)

TRIP_KEYS_SQL = f"""
SELECT {_TRIP_ID} AS trip_id, vendor_id, service_type, pickup_datetime, pickup_location_id
FROM ({UNIONED_TRIPS_SQL}) AS t
"""

KEYED_TRIPS_SQL = f"""
SELECT {_TRIP_ID} AS trip_id, vendor_id, service_type, rate_code_id, pickup_location_id,
       dropoff_location_id, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
       passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount,
       ehail_fee, tolls_amount, improvement_surcharge, total_amount,
       CAST(coalesce(p.payment_type, 0) AS INTEGER) AS payment_type,
       coalesce(p.description, 'Unknown') AS payment_type_description
FROM ({UNIONED_TRIPS_SQL}) AS t
LEFT JOIN payment_type_lookup AS p ON coalesce(t.payment_type, 0) = p.payment_type
"""

TRIP_FACTS_SQL = f"""
SELECT k.trip_id, k.vendor_id, k.service_type, k.rate_code_id, k.pickup_location_id,
       pu.Borough AS pickup_borough, pu.Zone AS pickup_zone, k.dropoff_location_id,
       dz.Borough AS dropoff_borough, dz.Zone AS dropoff_zone, k.pickup_datetime,
       k.dropoff_datetime, k.store_and_fwd_flag, k.passenger_count, k.trip_distance,
       k.trip_type,
       CAST(date_diff('minute', date_trunc('minute', k.pickup_datetime),
                      date_trunc('minute', k.dropoff_datetime)) AS BIGINT) AS trip_duration_minutes,
       k.fare_amount, k.extra, k.mta_tax, k.tip_amount, k.ehail_fee, k.tolls_amount,
       k.improvement_surcharge, k.total_amount, k.payment_type, k.payment_type_description
FROM ({KEYED_TRIPS_SQL}) AS k
LEFT JOIN taxi_zones AS pu ON k.pickup_location_id = pu.LocationID
LEFT JOIN taxi_zones AS dz ON k.dropoff_location_id = dz.LocationID
"""

_REVENUE_AGGS = """
       CAST(SUM(fare_amount) AS DECIMAL(28,3)) AS revenue_monthly_fare,
       CAST(SUM(extra) AS DECIMAL(28,3)) AS revenue_monthly_extra,
       CAST(SUM(mta_tax) AS DECIMAL(28,3)) AS revenue_monthly_mta_tax,
       CAST(SUM(tip_amount) AS DECIMAL(28,3)) AS revenue_monthly_tip_amount,
       CAST(SUM(tolls_amount) AS DECIMAL(28,3)) AS revenue_monthly_tolls_amount,
       CAST(SUM(ehail_fee) AS DECIMAL(28,3)) AS revenue_monthly_ehail_fee,
       CAST(SUM(improvement_surcharge) AS DECIMAL(28,3)) AS revenue_monthly_improvement_surcharge,
       CAST(SUM(total_amount) AS DECIMAL(28,3)) AS revenue_monthly_total_amount,
       CAST(COUNT(trip_id) AS BIGINT) AS total_monthly_trips,
       CAST(SUM(passenger_count) AS DOUBLE) / COUNT(passenger_count) AS avg_monthly_passenger_count,
       CAST(SUM(trip_distance) AS DOUBLE) / COUNT(trip_distance) AS avg_monthly_trip_distance
"""

MONTHLY_REVENUE_SQL = f"""
SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
       CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,{_REVENUE_AGGS}
FROM ({TRIP_FACTS_SQL}) AS f
GROUP BY 1, 2, 3
"""

LOCATION_DIMENSION_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

_VENDOR_NAME_CASE = (
    "CASE {c} WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'VeriFone Inc.' "
    "WHEN 4 THEN 'Unknown' END"
)

VENDOR_DIMENSION_SQL = f"""
SELECT vendor_id, {_VENDOR_NAME_CASE.format(c='vendor_id')} AS vendor_name
FROM (SELECT DISTINCT vendor_id FROM ({UNIONED_TRIPS_SQL}) AS t) AS v
"""

VENDOR_NAMES_SQL = f"""
SELECT VendorID, {_VENDOR_NAME_CASE.format(c='VendorID')} AS vendor_name
FROM (SELECT VendorID FROM yellow_tripdata UNION SELECT VendorID FROM green_tripdata) AS v
"""

# ---------------------------------------------------------------------------------------
# Building blocks over raw frames.


def staged_trips(green: DataFrame, yellow: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged green and yellow trips in one 20-column frame (plus raw columns in ``keep``)."""
    return union_trips(stage_green(green, keep=keep), stage_yellow(yellow, keep=keep))


def keyed_trips_of(green: DataFrame, yellow: DataFrame, payments: DataFrame,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """The 22-column keyed trips: staged trips with trip id and payment description."""
    return enrich_payment(staged_trips(green, yellow, keep), payments, keep)


def trip_facts_of(green: DataFrame, yellow: DataFrame, zones: DataFrame, payments: DataFrame,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """The 27-column trip fact over raw frames (plus raw columns in ``keep``)."""
    return fact_trips(keyed_trips_of(green, yellow, payments, keep), dim_locations(zones), keep)


# Not-null, unique, accepted-value, relationship, time-order, date-range and amount tests
# declared for the trip fact.
FACT_SERVICE_TYPES = ["green", "yellow"]


def fact_checks(fact: DataFrame, zones: DataFrame) -> list:
    """The declared tests of the trip fact, as checks for ``quality.run_checks``."""
    start = F.lit(dt.datetime(2019, 1, 1)).cast("timestamp_ntz")
    end = F.lit(dt.datetime(2021, 1, 1)).cast("timestamp_ntz")
    return [
        quality.RowCheck("trip_id_not_null", F.col("trip_id").isNull()),
        quality.UniqueCheck("trip_id_unique", "trip_id"),
        quality.RowCheck(
            "service_type_accepted",
            F.col("service_type").isNotNull() & ~F.col("service_type").isin(FACT_SERVICE_TYPES),
        ),
        quality.RelationshipCheck("pickup_location_relationship", "pickup_location_id", zones, "LocationID"),
        quality.RelationshipCheck("dropoff_location_relationship", "dropoff_location_id", zones, "LocationID"),
        quality.RowCheck("time_order", F.col("dropoff_datetime") < F.col("pickup_datetime")),
        quality.RowCheck(
            "date_range",
            (F.col("pickup_datetime") < start) | (F.col("pickup_datetime") >= end),
        ),
        quality.RowCheck("total_amount_non_negative", F.col("total_amount") < 0),
    ]


@dataclass
class StarSchema:
    """Paths of the stored star schema and the test summary of the build."""

    fact_trips: str
    dim_locations: str
    dim_vendors: str
    monthly_revenue: str
    test_results: str


def build_star_schema(spark: SparkSession, green: DataFrame, yellow: DataFrame,
                      zones: DataFrame, payments: DataFrame, warehouse: str) -> StarSchema:
    """Build and store the star schema under ``warehouse``.

    The fact is checked against its declared column contract before it is written, stored
    partitioned by pickup month, and then read back for the dimensions, the revenue report
    and the tests, so the joins run once.
    """
    configure(spark)
    paths = StarSchema(*(f"{warehouse}/{n}" for n in (
        "fact_trips", "dim_locations", "dim_vendors", "monthly_revenue_per_location", "test_results")))
    fact = quality.enforce_contract(spark, trip_facts_of(green, yellow, zones, payments), schemas.FACT_TRIPS)
    month = F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")
    fact.select("*", month).hint("rebalance", "pickup_month").write.mode("overwrite").partitionBy(
        "pickup_month").parquet(paths.fact_trips)
    stored = spark.read.parquet(paths.fact_trips).select(*schemas.names(schemas.FACT_TRIPS))
    materialize_table(dim_locations(zones), paths.dim_locations)
    materialize_table(dim_vendors(stored), paths.dim_vendors)
    materialize_table(monthly_revenue(stored), paths.monthly_revenue)
    materialize_table(quality.run_checks(stored, fact_checks(stored, zones)), paths.test_results)
    return paths


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.


_raw = raw_table


def staged_green_trips(spark: SparkSession, root: str) -> DataFrame:
    """Green trips in the staged layout."""
    return stage_green(_raw(spark, root, "green_tripdata"))


def staged_yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips in the staged layout."""
    return stage_yellow(_raw(spark, root, "yellow_tripdata"))


def dispatched_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips that name a dispatching base."""
    return stage_fhv(_raw(spark, root, "fhv_tripdata"))


def unioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged green and yellow trips together, repeats kept."""
    return staged_trips(_raw(spark, root, "green_tripdata"), _raw(spark, root, "yellow_tripdata"))


def trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """The trip surrogate key of every staged trip with the four fields it hashes."""
    staged = unioned_trips(spark, root)
    return staged.select(
        trip_id(staged).alias("trip_id"), "vendor_id", "service_type", "pickup_datetime", "pickup_location_id")


def keyed_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips with trip id and payment description (nothing deduplicated)."""
    return keyed_trips_of(
        _raw(spark, root, "green_tripdata"), _raw(spark, root, "yellow_tripdata"),
        _raw(spark, root, "payment_type_lookup"),
    )


def trip_facts(spark: SparkSession, root: str) -> DataFrame:
    """The trip fact table."""
    return trip_facts_of(
        _raw(spark, root, "green_tripdata"), _raw(spark, root, "yellow_tripdata"),
        _raw(spark, root, "taxi_zones"), _raw(spark, root, "payment_type_lookup"),
    )


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension."""
    return dim_locations(_raw(spark, root, "taxi_zones"))


def vendor_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vendors of the staged trips with their names."""
    return dim_vendors(unioned_trips(spark, root))


def revenue_by_zone_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue per pickup zone name and service, over the trip fact."""
    return monthly_revenue(trip_facts(spark, root))


def star_schema_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the whole star schema in a fresh folder under the shared folder and
    return the stored monthly revenue report."""
    paths = build_star_schema(
        spark,
        _raw(spark, root, "green_tripdata"), _raw(spark, root, "yellow_tripdata"),
        _raw(spark, root, "taxi_zones"), _raw(spark, root, "payment_type_lookup"),
        run_dir(spark, "star_schema"),
    )
    return spark.read.parquet(paths.monthly_revenue)


def vendor_names(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw vendor id of yellow and green trips, NULL included, with its name."""
    ids = _raw(spark, root, "yellow_tripdata").select("VendorID").unionByName(
        _raw(spark, root, "green_tripdata").select("VendorID")).distinct()
    return ids.withColumn("vendor_name", vendor_name(F.col("VendorID")))


def green_staging_view(spark: SparkSession, root: str) -> DataFrame:
    """Name the green staging query as a view and read it; the view stores no data."""
    source = f"parquet.`{table_path(root, 'green_tripdata')}`"
    return materialize_view(configure(spark), green_staging_query(source), "stg_green_tripdata")
