"""Reports and counts.  Every aggregate here is partial-then-final, so a hot key (a busy
zone, one vendor) is pre-combined on each map task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.codes import vendor_name
from tripmart.functions.dates import trip_date
from tripmart.functions.sql import month_start_sql
from tripmart.operators.filters import filter_date_range, filter_equals, filter_time_window

# Revenue components summed per zone, month and service, with their output names.
REVENUE_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
]


# Mean of the non-NULL values as a double: exact sum, then one division.
MEAN_AS_DOUBLE = "CAST(CAST(sum({c}) AS double) / count({c}) AS double)"



def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, month and service over the trip fact.

    Zones without a name fall under 'Unknown Zone'; zones that share a name are one group.
    Sums of NULL-only groups stay NULL; the two means are over non-NULL values.
    """
    keyed = fact.selectExpr(
        "coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone",
        f"{month_start_sql('pickup_datetime')} AS revenue_month",
        "service_type", "trip_id", "passenger_count", "trip_distance",
        *[src for src, _ in REVENUE_SUMS],
    )
    aggs = [f"CAST(sum({src}) AS decimal(28,3)) AS {out}" for src, out in REVENUE_SUMS]
    aggs += [
        "count(trip_id) AS total_monthly_trips",
        f"{MEAN_AS_DOUBLE.format(c='passenger_count')} AS avg_monthly_passenger_count",
        f"{MEAN_AS_DOUBLE.format(c='trip_distance')} AS avg_monthly_trip_distance",
    ]
    return keyed.groupBy("pickup_zone", "revenue_month", "service_type").agg(*[F.expr(a) for a in aggs])


def daily_trip_report(trips: DataFrame, start=None, end=None) -> DataFrame:
    """Trips, fare total and mean fare per pickup date, taxi type and payment name.

    ``trips`` has ``pickup_datetime``, ``taxi_type``, ``payment_type_name`` and
    ``fare_amount``.  Rows with a NULL pickup are left out, as are pickups outside
    ``[start, end)`` when a window is given.  A NULL payment name is its own group.
    """
    rows = trips.where(F.col("pickup_datetime").isNotNull())
    if start is not None or end is not None:
        rows = filter_time_window(rows, "pickup_datetime", start, end)
    return (
        rows.select(
            trip_date(F.col("pickup_datetime")).alias("trip_date"),
            "taxi_type",
            F.col("payment_type_name").alias("payment_type"),
            "fare_amount",
        )
        .groupBy("trip_date", "taxi_type", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("fare_amount").cast("double").alias("total_fare"),
            F.avg("fare_amount").cast("double").alias("avg_fare"),
        )
    )


def dim_vendors(trips: DataFrame, col: str = "vendor_id") -> DataFrame:
    """Distinct vendors with their names."""
    return trips.select(col).distinct().withColumn("vendor_name", vendor_name(F.col(col)))


def distinct_vendors(trips: DataFrame, ts_col: str, first, last, vendor_col: str = "VendorID",
                     date_col: str | None = None) -> DataFrame:
    """Distinct vendors with a pickup date in ``[first, last]``; NULL is one row."""
    rows = filter_date_range(trips, ts_col, first, last, date_col=date_col)
    return rows.select(vendor_col).distinct()


def count_vendor_trips(trips: DataFrame, ts_col: str, vendor, first, last,
                       vendor_col: str = "VendorID", date_col: str | None = None) -> DataFrame:
    """One row, ``trips``: rows of one vendor with a pickup date in ``[first, last]``."""
    rows = filter_equals(filter_date_range(trips, ts_col, first, last, date_col=date_col), vendor_col, vendor)
    return rows.agg(F.count(F.lit(1)).alias("trips"))


def load_row_counts(df: DataFrame, by: str = "taxi_type") -> DataFrame:
    """Rows per value of ``by`` plus one row, with ``by`` NULL, holding the total.

    ``rollup`` computes both levels in one pass over the data.
    """
    return df.rollup(by).agg(F.count(F.lit(1)).alias("rows_loaded")).select(by, "rows_loaded")
