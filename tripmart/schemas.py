"""Column layouts of the raw feeds and of every table the pipelines produce.

Layouts are written as Spark DDL so they read like the table definitions they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Yellow feed: 18 columns in source-file order.
YELLOW_RAW = (
    "VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
    "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double"
)

# Green feed: 20 columns in source-file order.
GREEN_RAW = (
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint, "
    "congestion_surcharge double"
)

# For-hire feed: 7 columns as text from the source files.
FHV_RAW = (
    "dispatching_base_num string, pickup_datetime string, dropOff_datetime string, "
    "PUlocationID bigint, DOlocationID bigint, SR_Flag bigint, Affiliated_base_number string"
)

RAW_BY_SERVICE = {"yellow": YELLOW_RAW, "green": GREEN_RAW, "fhv": FHV_RAW}

# Pickup and dropoff column of each raw feed.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime", "fhv": "dropOff_datetime"}

# Money and distances in the star schema: fixed-point with three decimals.
MONEY = "decimal(18,3)"

# Staged trips of the star schema, 20 columns.
STAGED = (
    "vendor_id int, rate_code_id int, pickup_location_id int, dropoff_location_id int, "
    "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, passenger_count int, trip_distance decimal(18,3), trip_type int, "
    "fare_amount decimal(18,3), extra decimal(18,3), mta_tax decimal(18,3), "
    "tip_amount decimal(18,3), ehail_fee decimal(18,3), tolls_amount decimal(18,3), "
    "improvement_surcharge decimal(18,3), total_amount decimal(18,3), payment_type int"
)

# Keyed trips with payment description, 22 columns.
INT_TRIPS = (
    "trip_id string, vendor_id int, service_type string, rate_code_id int, "
    "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, store_and_fwd_flag string, passenger_count int, "
    "trip_distance decimal(18,3), trip_type int, fare_amount decimal(18,3), extra decimal(18,3), "
    "mta_tax decimal(18,3), tip_amount decimal(18,3), ehail_fee decimal(18,3), "
    "tolls_amount decimal(18,3), improvement_surcharge decimal(18,3), "
    "total_amount decimal(18,3), payment_type int, payment_type_description string"
)

# The declared column contract of the trip fact table, 27 columns.
FACT_TRIPS = (
    "trip_id string, vendor_id int, service_type string, rate_code_id int, "
    "pickup_location_id int, pickup_borough string, pickup_zone string, "
    "dropoff_location_id int, dropoff_borough string, dropoff_zone string, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "passenger_count int, trip_distance decimal(18,3), trip_type int, "
    "trip_duration_minutes bigint, fare_amount decimal(18,3), extra decimal(18,3), "
    "mta_tax decimal(18,3), tip_amount decimal(18,3), ehail_fee decimal(18,3), "
    "tolls_amount decimal(18,3), improvement_surcharge decimal(18,3), "
    "total_amount decimal(18,3), payment_type int, payment_type_description string"
)

MONTHLY_REVENUE = (
    "pickup_zone string, revenue_month date, service_type string, "
    "revenue_monthly_fare decimal(28,3), revenue_monthly_extra decimal(28,3), "
    "revenue_monthly_mta_tax decimal(28,3), revenue_monthly_tip_amount decimal(28,3), "
    "revenue_monthly_tolls_amount decimal(28,3), revenue_monthly_ehail_fee decimal(28,3), "
    "revenue_monthly_improvement_surcharge decimal(28,3), "
    "revenue_monthly_total_amount decimal(28,3), total_monthly_trips bigint, "
    "avg_monthly_passenger_count double, avg_monthly_trip_distance double"
)

# Canonical trips of the daily-report pipeline, 24 columns in canonical order.
CANONICAL = (
    "vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pickup_location_id bigint, dropoff_location_id bigint, passenger_count bigint, "
    "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double, "
    "payment_type bigint, trip_type bigint, congestion_surcharge double, "
    "store_and_fwd_flag string, ratecode_id bigint, dispatching_base_num string, "
    "affiliated_base_number string, sr_flag bigint, taxi_type string, extracted_at timestamp"
)

# Deduplicated staging rows of the daily report, 7 columns.
DEDUPED_TRIPS = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id bigint, "
    "dropoff_location_id bigint, fare_amount double, taxi_type string, payment_type_name string"
)

DAILY_REPORT = (
    "trip_date date, taxi_type string, payment_type string, trip_count bigint, "
    "total_fare double, avg_fare double"
)

# Descriptions stored with the keyed yellow load target.
YELLOW_TARGET_COMMENTS = {
    "filename": "Monthly source file the row was loaded from",
    "VendorID": "Technology provider code",
    "tpep_pickup_datetime": "Meter start, wall clock",
    "tpep_dropoff_datetime": "Meter stop, wall clock",
    "passenger_count": "Passengers as entered by the driver",
    "trip_distance": "Metered distance in miles",
    "RatecodeID": "Rate code at trip end",
    "store_and_fwd_flag": "Y when the record was held in the vehicle before sending",
    "PULocationID": "Pickup zone id",
    "DOLocationID": "Dropoff zone id",
    "payment_type": "Payment method code",
    "fare_amount": "Time-and-distance fare",
    "extra": "Extras and surcharges",
    "mta_tax": "MTA tax",
    "tip_amount": "Tip",
    "tolls_amount": "Tolls",
    "improvement_surcharge": "Improvement surcharge",
    "total_amount": "Total charged, cash tips excluded",
    "congestion_surcharge": "Congestion surcharge",
}

# Descriptions stored with the keyed green load target.
GREEN_TARGET_COMMENTS = {
    **{name: text for name, text in YELLOW_TARGET_COMMENTS.items() if not name.startswith("tpep_")},
    "lpep_pickup_datetime": "Meter start, wall clock",
    "lpep_dropoff_datetime": "Meter stop, wall clock",
    "ehail_fee": "Fee for trips hailed by app",
    "trip_type": "1 for a street hail, 2 for a dispatch",
}


def struct(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType."""
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a flat DDL column list, parsed without a Spark session."""
    parts, depth, current = [], 0, ""
    for ch in ddl:
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        current += ch
    parts.append(current)
    out = []
    for part in parts:
        name, data_type = part.strip().split(" ", 1)
        out.append((name.strip("`"), data_type.strip()))
    return out


def names(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    return [name for name, _ in columns(ddl)]


def target_comments(service: str, binary_id: bool = False) -> dict[str, str]:
    """Column descriptions of a service's keyed load target.  Row ids of 16 bytes cover fewer fields than text ones."""
    comments = YELLOW_TARGET_COMMENTS if service == "yellow" else GREEN_TARGET_COMMENTS
    fields = "vendor, times and locations" if binary_id else "vendor, times, locations, fare and distance"
    return comments | {"unique_row_id": f"MD5 row id over {fields}"}


def described(df: DataFrame, comments: dict[str, str]) -> DataFrame:
    """``df`` with column descriptions, which Parquet files written from it keep."""
    return df.select(*[F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in df.columns])


def with_comments(schema: StructType, comments: dict[str, str]) -> StructType:
    """Attach column descriptions as ``comment`` metadata."""
    fields = []
    for f in schema.fields:
        meta = dict(f.metadata or {})
        if f.name in comments:
            meta["comment"] = comments[f.name]
        fields.append(f.__class__(f.name, f.dataType, f.nullable, meta))
    return StructType(fields)
