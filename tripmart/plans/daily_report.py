"""The daily trip report pipeline.

Monthly files of every service are conformed to one canonical layout and landed in an
ingestion table (delete+insert on pickup time), staged with payment names and deduplicated
across services, and summarised per day, taxi type and payment name.  Each stage writes only
the partitions of its run window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.dates import month_start
from tripmart.operators import quality
from tripmart.operators.aggregates import daily_trip_report, load_row_counts
from tripmart.operators.dedupe import dedupe_trips
from tripmart.operators.filters import add_load_metadata, drop_bad_timestamps, filter_time_window
from tripmart.operators.incremental import delete_insert_rows, replace_range_rows
from tripmart.operators.joins import lookup_payment_name
from tripmart.operators.ordering import sort_desc
from tripmart.operators.sets import union_services
from tripmart.operators.staging import conform_trips
from tripmart.session import configure, run_dir
from tripmart.sources.files import months_between, select_monthly_files
from tripmart.plans.inputs import raw_table
from tripmart.plans.trip_columns import PARSE_TIME_TEXT_SQL

SERVICES = ["yellow", "green", "fhv"]
REPORT_WINDOW = (dt.datetime(2019, 1, 1), dt.datetime(2021, 1, 1))
JUNE_2019 = (dt.datetime(2019, 6, 1), dt.datetime(2019, 7, 1))
MARCH_2020 = (dt.date(2020, 3, 1), dt.date(2020, 4, 1))
INGEST_MONTHS = ["2019-01", "2019-02", "2019-03"]

STAGED_COLUMNS = schemas.names(schemas.DEDUPED_TRIPS)

# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, raw tables as views under their own names).

PAYMENT_NAMED_TRIPS_SQL = f"""
WITH t AS (
  SELECT tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
         PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, fare_amount,
         'yellow' AS taxi_type, payment_type FROM yellow_tripdata
  UNION ALL
  SELECT lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount,
         'green', payment_type FROM green_tripdata
  UNION ALL
  SELECT {PARSE_TIME_TEXT_SQL.format(c='pickup_datetime')}, {PARSE_TIME_TEXT_SQL.format(c='dropOff_datetime')},
         PUlocationID, DOlocationID, CAST(NULL AS DOUBLE), 'fhv', CAST(NULL AS BIGINT) FROM fhv_tripdata
)
SELECT t.pickup_datetime, t.dropoff_datetime, t.pickup_location_id, t.dropoff_location_id,
       t.fare_amount, t.taxi_type, p.payment_type_name
FROM t LEFT JOIN payment_lookup AS p ON t.payment_type = p.payment_type_id
"""

DEDUPLICATED_TRIPS_SQL = f"""
SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
       taxi_type, payment_type_name
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount
      ORDER BY taxi_type, payment_type_name NULLS FIRST) AS rn
  FROM ({PAYMENT_NAMED_TRIPS_SQL}) AS n
  WHERE pickup_datetime IS NOT NULL
) AS r
WHERE rn = 1
"""

_REPORT = """
SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type_name AS payment_type,
       CAST(COUNT(*) AS BIGINT) AS trip_count, CAST(SUM(fare_amount) AS DOUBLE) AS total_fare,
       CAST(AVG(fare_amount) AS DOUBLE) AS avg_fare
FROM ({rows}) AS s
WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
GROUP BY 1, 2, 3
"""

JUNE_2019_REPORT_SQL = _REPORT.format(
    rows=f"SELECT * FROM ({PAYMENT_NAMED_TRIPS_SQL}) AS n WHERE pickup_datetime IS NOT NULL",
    start="2019-06-01 00:00:00", end="2019-07-01 00:00:00",
)

DAILY_REPORT_SQL = _REPORT.format(
    rows=DEDUPLICATED_TRIPS_SQL, start="2019-01-01 00:00:00", end="2021-01-01 00:00:00",
)

REPLACED_MARCH_2020_SQL = f"""
SELECT * FROM ({DAILY_REPORT_SQL}) AS r
WHERE trip_date IS NULL OR NOT (trip_date >= DATE '2020-03-01' AND trip_date < DATE '2020-04-01')
UNION ALL
SELECT * FROM ({_REPORT.format(
    rows=DEDUPLICATED_TRIPS_SQL.replace(PAYMENT_NAMED_TRIPS_SQL, PAYMENT_NAMED_TRIPS_SQL + " WHERE t.taxi_type <> 'fhv'"),
    start="2020-03-01 00:00:00", end="2020-04-01 00:00:00")}) AS b
"""

REPORT_KEY_VIOLATIONS_SQL = f"""
SELECT trip_date, taxi_type, payment_type, 'null' AS problem FROM ({DAILY_REPORT_SQL}) AS r
WHERE trip_date IS NULL OR taxi_type IS NULL OR payment_type IS NULL
UNION ALL
SELECT trip_date, taxi_type, payment_type, 'duplicate' FROM ({DAILY_REPORT_SQL}) AS r
WHERE trip_date IS NOT NULL AND taxi_type IS NOT NULL AND payment_type IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) > 1
"""

LOADED_ROW_COUNTS_SQL = f"""
SELECT taxi_type, CAST(COUNT(*) AS BIGINT) AS rows_loaded
FROM ({PAYMENT_NAMED_TRIPS_SQL}) AS n WHERE pickup_datetime IS NOT NULL
GROUP BY ROLLUP (taxi_type)
"""

RECONCILED_REPORT_SQL = f"""
SELECT trip_date, taxi_type, payment_type, trip_count AS stored_trip_count,
       trip_count AS recomputed_trip_count, total_fare AS stored_total_fare,
       total_fare AS recomputed_total_fare, 'match' AS status
FROM ({DAILY_REPORT_SQL}) AS r
"""

PARSED_FHV_PICKUPS_SQL = f"""
SELECT dispatching_base_num, {PARSE_TIME_TEXT_SQL.format(c='pickup_datetime')} AS pickup_datetime, dropOff_datetime,
       PUlocationID, DOlocationID, SR_Flag, Affiliated_base_number, filename
FROM fhv_tripdata WHERE {PARSE_TIME_TEXT_SQL.format(c='pickup_datetime')} IS NOT NULL
"""

# ---------------------------------------------------------------------------------------
# Building blocks.


def conformed_services(feeds: dict[str, DataFrame], extracted_at=None) -> DataFrame:
    """Conform and concatenate the feeds of several services (at least one)."""
    return union_services([conform_trips(df, service, extracted_at) for service, df in feeds.items()])


def payment_named(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """The seven staging columns of canonical trips, with the payment name looked up."""
    named = lookup_payment_name(trips, payments)
    return named.select(*STAGED_COLUMNS)


@dataclass
class DailyReportStore:
    """Folders of the pipeline's three stored tables."""

    ingestion: str
    staging: str
    report: str


def _check_or_fail(df: DataFrame, what: str) -> None:
    if not df.isEmpty():
        raise ValueError(f"check failed: {what}")


def build_daily_report(spark: SparkSession, feeds: dict[str, DataFrame], payments: DataFrame,
                       start, end, store: DailyReportStore, extracted_at=None) -> DataFrame:
    """Run the daily-report pipeline for the window ``[start, end)`` and return the report.

    ``feeds`` maps each service to its raw rows, whatever monthly file they came in: a trip counts by
    its pickup time, so one that arrived in a later month's file is found too.  A run without any
    trip in the window fails.  The stages:

    1. conform every service and land the window's rows in the ingestion table,
       replacing stored rows at the same pickup time (partitions: pickup month);
    2. stage the window's rows from the ingestion table with payment names, keep one row
       per logical trip across services, and replace the window in the staging table;
    3. aggregate per day, taxi type and payment name and replace the window's dates in the
       report table, keeping other dates.

    The staged pickup times must be non-NULL and trip counts non-negative.
    """
    configure(spark)
    months = months_between(start, end)
    batch = filter_time_window(conformed_services(feeds, extracted_at), "pickup_datetime", start, end)
    if batch.isEmpty():
        raise ValueError(f"no trip of {sorted(feeds)} from {start} to {end}")
    landed = batch.withColumn("pickup_month", month_start(F.col("pickup_datetime")))
    delete_insert_rows(spark, store.ingestion, landed, "pickup_datetime", "pickup_month")

    first_month, last_month = F.lit(months[0] + "-01").cast("date"), F.lit(months[-1] + "-01").cast("date")
    ingested = spark.read.parquet(store.ingestion).where(F.col("pickup_month").between(first_month, last_month))
    ingested = filter_time_window(ingested, "pickup_datetime", start, end)
    staged = dedupe_trips(payment_named(ingested, payments))
    staged = staged.withColumn("pickup_month", month_start(F.col("pickup_datetime")))
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    replace_range_rows(spark, store.staging, staged, "pickup_datetime", lo, hi, "pickup_month")
    stored_staging = spark.read.parquet(store.staging)
    window_rows = filter_time_window(
        stored_staging.where(F.col("pickup_month").between(first_month, last_month)), "pickup_datetime", start, end)
    _check_or_fail(quality.check_not_null(window_rows, "pickup_datetime"), "staged pickup_datetime is NULL")

    report = daily_trip_report(window_rows.select(*STAGED_COLUMNS), start, end)
    report = report.withColumn("report_month", month_start(F.col("trip_date")))
    replace_range_rows(spark, store.report, report, "trip_date", lo.cast("date"), hi.cast("date"), "report_month")
    stored_report = spark.read.parquet(store.report)
    _check_or_fail(quality.check_non_negative(stored_report, "trip_count"), "negative trip_count")
    return stored_report.select(*schemas.names(schemas.DAILY_REPORT))


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.


_raw = raw_table


def _feeds(spark: SparkSession, root: str, services=SERVICES) -> dict[str, DataFrame]:
    return {s: _raw(spark, root, f"{s}_tripdata") for s in services}


def conformed_green(spark: SparkSession, root: str) -> DataFrame:
    """Green trips in the 24 canonical columns."""
    return conform_trips(_raw(spark, root, "green_tripdata"), "green")


def all_services_conformed(spark: SparkSession, root: str) -> DataFrame:
    """Yellow, green and for-hire trips conformed and concatenated."""
    return conformed_services(_feeds(spark, root))


def fhv_with_parsed_pickups(spark: SparkSession, root: str) -> DataFrame:
    """For-hire rows whose pickup text parses, with the pickup as a timestamp."""
    return drop_bad_timestamps(_raw(spark, root, "fhv_tripdata"), "pickup_datetime")


def green_with_load_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Green rows stamped with source file, taxi type and extraction time."""
    return add_load_metadata(_raw(spark, root, "green_tripdata"), "green")


def payment_named_trips(spark: SparkSession, root: str) -> DataFrame:
    """Conformed trips of all services with their payment names."""
    return payment_named(all_services_conformed(spark, root), _raw(spark, root, "payment_lookup"))


def deduplicated_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per logical trip across services."""
    named = payment_named_trips(spark, root).where(F.col("pickup_datetime").isNotNull())
    return dedupe_trips(named)


def june_2019_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily report of June 2019 over all payment-named trips, without deduplication."""
    return daily_trip_report(payment_named_trips(spark, root), *JUNE_2019)


def _store(spark: SparkSession, job: str) -> DailyReportStore:
    base = run_dir(spark, job)
    return DailyReportStore(f"{base}/ingestion_trips", f"{base}/staging_trips", f"{base}/trips_report")


def daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole pipeline for 2019-2020 into fresh tables and return the report."""
    return build_daily_report(
        spark, _feeds(spark, root), _raw(spark, root, "payment_lookup"), *REPORT_WINDOW, _store(spark, "daily_report"))


def daily_report_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """The daily report ordered by trip date, newest first."""
    return sort_desc(daily_report(spark, root), "trip_date")


def report_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key test of the daily report on date, taxi type and payment name."""
    return quality.check_primary_key(daily_report(spark, root), ["trip_date", "taxi_type", "payment_type"])


def loaded_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a pickup time per service and in total, after conforming."""
    conformed = all_services_conformed(spark, root).where(F.col("pickup_datetime").isNotNull())
    return load_row_counts(conformed, "taxi_type")


def report_with_replaced_march_2020(spark: SparkSession, root: str) -> DataFrame:
    """Replace March 2020 of a stored daily report with a recomputation from yellow and
    green trips only, leaving other dates as stored."""
    store = _store(spark, "replace_interval")
    payments = _raw(spark, root, "payment_lookup")
    build_daily_report(spark, _feeds(spark, root), payments, *REPORT_WINDOW, store)
    start, end = MARCH_2020
    named = payment_named(conformed_services(_feeds(spark, root, ["yellow", "green"])), payments)
    batch = daily_trip_report(
        dedupe_trips(named.where(F.col("pickup_datetime").isNotNull())),
        dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time()))
    batch = batch.withColumn("report_month", month_start(F.col("trip_date")))
    replace_range_rows(spark, store.report, batch, "trip_date", F.lit(start), F.lit(end), "report_month")
    return spark.read.parquet(store.report).select(*schemas.names(schemas.DAILY_REPORT))


def ingested_trip_windows(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the months 2019-01..2019-03 one run each into one ingestion table, each run
    replacing stored rows that share a pickup time with its batch."""
    base = run_dir(spark, "ingest_windows")
    path = f"{base}/ingestion_trips"
    feeds = _feeds(spark, root)
    for month in INGEST_MONTHS:
        selected = {s: select_monthly_files(raw, s, [month]) for s, raw in feeds.items()}
        batch = conformed_services(selected).where(F.col("pickup_datetime").isNotNull())
        if batch.isEmpty():
            raise FileNotFoundError(f"no monthly file for {month}")
        delete_insert_rows(spark, path, batch.withColumn("pickup_month", month_start(F.col("pickup_datetime"))),
                           "pickup_datetime", "pickup_month")
    return spark.read.parquet(path).select(*schemas.names(schemas.CANONICAL))



def daily_report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Run the pipeline for 2019-2020, then compare the stored report with the report
    recomputed from the stored staging table, per date, taxi type and payment name.

    Partition rewrites are not atomic across partitions, so a stopped run can leave the
    report out of step with its staging table; every key not marked 'match' points at one.
    """
    store = _store(spark, "reconcile")
    stored = build_daily_report(spark, _feeds(spark, root), _raw(spark, root, "payment_lookup"), *REPORT_WINDOW, store)
    staging = spark.read.parquet(store.staging).select(*STAGED_COLUMNS)
    recomputed = daily_trip_report(staging, *REPORT_WINDOW)
    return quality.reconcile(stored, recomputed, ["trip_date", "taxi_type", "payment_type"],
                             ["trip_count", "total_fare"])
