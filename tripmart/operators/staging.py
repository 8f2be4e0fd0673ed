"""Staging: rename, type and filter raw trips into the layouts the pipelines use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.sql import (
    literal,
    money_sql,
    parse_timestamp_sql,
    quote,
    safe_cast_sql,
    strict_cast_sql,
)

# Pickup range kept by the star-schema staging models.
STAGE_START = dt.datetime(2019, 1, 1)
STAGE_END = dt.datetime(2021, 1, 1)

_AMOUNTS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "ehail_fee", "tolls_amount",
    "improvement_surcharge", "total_amount",
]


def _as_text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def _staging(service: str, start, end, ehail_fee: str, trip_type: str) -> tuple[str, list[str]]:
    """The condition on raw rows and the columns of the staged layout, as SQL."""
    pickup = schemas.PICKUP_COLUMN[service]
    dropoff = schemas.DROPOFF_COLUMN[service]
    # Filters on raw columns, before any cast, so they reach the Parquet scan.
    condition = (
        f"VendorID IS NOT NULL AND {pickup} >= TIMESTAMP_NTZ'{_as_text(start)}' "
        f"AND {pickup} < TIMESTAMP_NTZ'{_as_text(end)}'"
    )
    cols = {
        "vendor_id": strict_cast_sql("VendorID", "int", "VendorID"),
        "rate_code_id": safe_cast_sql("RatecodeID", "int"),
        "pickup_location_id": strict_cast_sql("PULocationID", "int", "PULocationID"),
        "dropoff_location_id": strict_cast_sql("DOLocationID", "int", "DOLocationID"),
        "service_type": literal(service),
        "pickup_datetime": f"CAST({pickup} AS timestamp_ntz)",
        "dropoff_datetime": f"CAST({dropoff} AS timestamp_ntz)",
        "store_and_fwd_flag": "store_and_fwd_flag",
        "passenger_count": strict_cast_sql("passenger_count", "int", "passenger_count"),
        "trip_distance": money_sql("trip_distance"),
        "trip_type": trip_type,
        "fare_amount": money_sql("fare_amount"),
        "extra": money_sql("extra"),
        "mta_tax": money_sql("mta_tax"),
        "tip_amount": money_sql("tip_amount"),
        "ehail_fee": ehail_fee,
        "tolls_amount": money_sql("tolls_amount"),
        "improvement_surcharge": money_sql("improvement_surcharge"),
        "total_amount": money_sql("total_amount"),
        "payment_type": safe_cast_sql("payment_type", "int"),
    }
    return condition, [f"{sql} AS {name}" for name, sql in cols.items()]


def _green_staging(start, end) -> tuple[str, list[str]]:
    return _staging("green", start, end, ehail_fee=money_sql("ehail_fee"), trip_type=safe_cast_sql("trip_type", "int"))


def green_staging_query(source: str, start=STAGE_START, end=STAGE_END) -> str:
    """:func:`stage_green` as a query over ``source``, a table name or a path such as ``parquet.`/data/green```."""
    condition, columns = _green_staging(start, end)
    return f"SELECT {', '.join(columns)} FROM {source} WHERE {condition}"


def stage_green(raw: DataFrame, start=STAGE_START, end=STAGE_END, keep: tuple[str, ...] = ()) -> DataFrame:
    """Green trips in the 20-column staged layout: rows with a vendor and a pickup in
    ``[start, end)``; codes cast tolerantly, amounts as decimal(18,3).  Raw columns named
    in ``keep`` are carried along after the staged ones."""
    condition, columns = _green_staging(start, end)
    return raw.where(condition).selectExpr(*columns, *map(quote, keep))


def stage_yellow(raw: DataFrame, start=STAGE_START, end=STAGE_END, keep: tuple[str, ...] = ()) -> DataFrame:
    """Yellow trips in the staged layout, with trip type 1 and e-hail fee 0 for every row."""
    condition, columns = _staging(
        "yellow", start, end, ehail_fee=f"CAST(0 AS {schemas.MONEY})", trip_type="CAST(1 AS int)"
    )
    return raw.where(condition).selectExpr(*columns, *map(quote, keep))


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips that name a dispatching base, all columns unchanged."""
    return raw.where(F.col("dispatching_base_num").isNotNull())


def dim_locations(zones: DataFrame) -> DataFrame:
    """Location dimension: the zone lookup under standard column names."""
    return zones.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


# Raw-to-canonical renames of each service; names are matched ignoring case.
CANONICAL_RENAMES = {
    "yellow": {
        "VendorID": "vendor_id", "tpep_pickup_datetime": "pickup_datetime",
        "tpep_dropoff_datetime": "dropoff_datetime", "PULocationID": "pickup_location_id",
        "DOLocationID": "dropoff_location_id", "RatecodeID": "ratecode_id",
    },
    "green": {
        "VendorID": "vendor_id", "lpep_pickup_datetime": "pickup_datetime",
        "lpep_dropoff_datetime": "dropoff_datetime", "PULocationID": "pickup_location_id",
        "DOLocationID": "dropoff_location_id", "RatecodeID": "ratecode_id",
    },
    "fhv": {
        "PUlocationID": "pickup_location_id", "DOlocationID": "dropoff_location_id",
        "Affiliated_base_number": "affiliated_base_number", "SR_Flag": "sr_flag",
        "dropOff_datetime": "dropoff_datetime",
    },
}


def conform_trips(raw: DataFrame, service: str, extracted_at=None) -> DataFrame:
    """Conform one service's raw trips to the 24 canonical columns.

    Raw names are matched to canonical ones ignoring case; canonical columns the feed lacks
    are NULL and surplus raw columns are dropped.  Text times (the for-hire feed) are parsed
    with ``parse_timestamp``, so unparseable text becomes NULL.  ``taxi_type`` is the service
    and ``extracted_at`` one UTC instant for every row (the current time by default).
    """
    renames = {k.lower(): v for k, v in CANONICAL_RENAMES.get(service, {}).items()}
    by_canonical = {}
    for field in raw.schema.fields:
        canonical = renames.get(field.name.lower(), field.name.lower())
        by_canonical.setdefault(canonical, field)
    out = []
    for name, data_type in schemas.columns(schemas.CANONICAL):
        if name == "taxi_type":
            out.append(f"{literal(service)} AS taxi_type")
        elif name == "extracted_at":
            stamp = "current_timestamp()" if extracted_at is None else f"CAST({literal(str(extracted_at))} AS timestamp)"
            out.append(f"{stamp} AS extracted_at")
        elif name in by_canonical:
            src = by_canonical[name]
            e = quote(src.name)
            if data_type == "timestamp_ntz" and src.dataType.typeName() == "string":
                e = parse_timestamp_sql(e)
            out.append(f"CAST({e} AS {data_type}) AS {name}")
        else:
            out.append(f"CAST(NULL AS {data_type}) AS {name}")
    return raw.selectExpr(*out)
