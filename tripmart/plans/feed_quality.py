"""Jobs that judge the raw feeds before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators import feed_quality
from tripmart.plans.inputs import raw_table
from tripmart.session import run_dir

SERVICES = ("yellow", "green", "fhv")

# An exact time as text, and the time it names, if any.
READABLE_TIME = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST({c} AS TIMESTAMP) END"


def _times(service: str) -> tuple[str, str]:
    names = schemas.PICKUP_COLUMN[service], schemas.DROPOFF_COLUMN[service]
    return tuple(READABLE_TIME.format(c=name) if service == "fhv" else name for name in names)


def _audit_sql(service: str) -> str:
    columns = ", ".join(schemas.names(schemas.RAW_BY_SERVICE[service]))
    return f"""
SELECT filename, '{service}' AS taxi_type, any_value(file_month) AS file_month, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, count(*) FILTER (WHERE filename > first_file) AS resent_trips,
       count(*) FILTER (WHERE filename = first_file) AS new_trips,
       CAST(coalesce(sum(n) FILTER (WHERE pickup < file_month), 0) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(n) FILTER (WHERE pickup >= file_month + INTERVAL 1 MONTH), 0) AS BIGINT) AS early_rows,
       CAST(coalesce(sum(n) FILTER (WHERE pickup IS NULL), 0) AS BIGINT) AS unreadable_rows
FROM (SELECT *, min(filename) OVER (PARTITION BY {columns}) AS first_file, {_times(service)[0]} AS pickup,
             CAST(substr(filename, {len(service) + 11}, 7) || '-01' AS DATE) AS file_month
      FROM (SELECT {columns}, filename, count(*) AS n FROM {service}_tripdata GROUP BY ALL))
GROUP BY filename"""


AUDITED_FILES_SQL = " UNION ALL ".join(f"({_audit_sql(service)})" for service in SERVICES)


def _rejected_sql(service: str) -> str:
    pickup, dropoff = _times(service)
    places = feed_quality.LOCATION_COLUMNS[service]
    text = "{}" if service == "fhv" else "strftime({}, '%Y-%m-%d %H:%M:%S')"
    unknown = " OR ".join(f"{place} NOT IN (SELECT LocationID FROM taxi_zones)" for place in places)
    return f"""
SELECT '{service}' AS taxi_type, filename, {text.format(schemas.PICKUP_COLUMN[service])} AS pickup_datetime,
       {text.format(schemas.DROPOFF_COLUMN[service])} AS dropoff_datetime, {places[0]} AS pickup_location_id, {places[1]} AS dropoff_location_id,
       concat_ws(',', CASE WHEN {feed_quality.PROVIDER_COLUMN[service]} IS NULL THEN 'no_provider' END,
                 CASE WHEN ({pickup}) IS NULL THEN 'no_pickup' END,
                 CASE WHEN ({pickup}) < TIMESTAMP '2019-01-01' OR ({pickup}) >= TIMESTAMP '2021-01-01' THEN 'out_of_range' END,
                 CASE WHEN ({dropoff}) < ({pickup}) THEN 'time_order' END, CASE WHEN {unknown} THEN 'unknown_location' END) AS reasons
FROM {service}_tripdata"""


REJECTED_TRIPS_SQL = "SELECT * FROM (" + " UNION ALL ".join(map(_rejected_sql, SERVICES)) + ") WHERE reasons <> ''"


def _profiled_sql(service: str, columns: dict[str, bool]) -> str:
    """Profile of the given columns; a column's value says whether it holds numbers."""
    parts = []
    for name, numeric in columns.items():
        value = f"(CAST({name} AS DOUBLE) + 0)" if numeric else "CAST(NULL AS DOUBLE)"
        parts.append(f"""
SELECT filename, '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
       min({value}) AS lowest, quantile_disc({value}, 0.5) AS median, max({value}) AS highest,
       (count(*) - count({name})) / count(*) AS null_share,
       lag((count(*) - count({name})) / count(*)) OVER (ORDER BY filename) AS null_share_before
FROM {service}_tripdata GROUP BY filename""")
    return " UNION ALL ".join(f"({part})" for part in parts)


# All but the number of distinct values, which is an estimate.
PROFILED_FILES_SQL = " UNION ALL ".join(
    _profiled_sql(service, {name: kind in ("int", "bigint", "double") for name, kind in schemas.columns(schemas.RAW_BY_SERVICE[service])})
    for service in SERVICES
)


def profiled_files(spark: SparkSession, root: str) -> DataFrame:
    """Missing, distinct, lowest, middle and highest values of every column of every monthly file of all services."""
    return reduce(DataFrame.unionByName, (
        feed_quality.profile_monthly_files(raw_table(spark, root, f"{service}_tripdata")) for service in SERVICES
    ))


def audited_files(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, re-sent, new, late and early trips of every monthly file of all services."""
    return reduce(DataFrame.unionByName, (
        feed_quality.audit_monthly_files(raw_table(spark, root, f"{service}_tripdata"), service) for service in SERVICES
    ))


def rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Store the trips of all services as clean or quarantined, and return the quarantined ones with their reasons."""
    base, parts = run_dir(spark, "quarantine"), []
    for service in SERVICES:
        feed = raw_table(spark, root, f"{service}_tripdata")
        _, rejected = feed_quality.quarantine_trips(spark, feed, service, raw_table(spark, root, "taxi_zones"), f"{base}/{service}_tripdata")
        times = [F.col(name) if service == "fhv" else F.date_format(name, "yyyy-MM-dd HH:mm:ss") for name in (schemas.PICKUP_COLUMN[service], schemas.DROPOFF_COLUMN[service])]
        places = feed_quality.LOCATION_COLUMNS[service]
        parts.append(rejected.select(
            F.lit(service).alias("taxi_type"), "filename", times[0].alias("pickup_datetime"), times[1].alias("dropoff_datetime"),
            F.col(places[0]).alias("pickup_location_id"), F.col(places[1]).alias("dropoff_location_id"), "reasons",
        ))
    return reduce(DataFrame.unionByName, parts)
