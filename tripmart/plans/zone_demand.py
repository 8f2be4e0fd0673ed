"""The forecast of daily demand per pickup zone, beside what happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.demand import PERIOD, daily_pickups, forecast_demand
from tripmart.operators.filters import filter_time_window
from tripmart.plans.daily_report import conformed_services
from tripmart.plans.inputs import raw_table
from tripmart.session import run_dir
from tripmart.sinks.tables import materialize_table

LEARN_FROM, FORECAST_FROM = dt.date(2019, 1, 1), dt.date(2020, 12, 4)


def zone_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual trips of every zone for the four weeks from 4 December 2020, over all services."""
    trips = conformed_services({s: raw_table(spark, root, f"{s}_tripdata") for s in ("yellow", "green", "fhv")})
    end = FORECAST_FROM + dt.timedelta(PERIOD)
    within = filter_time_window(trips, "pickup_datetime", *(dt.datetime.combine(day, dt.time()) for day in (LEARN_FROM, end)))
    # Counted once and stored, since fitting, forecasting and comparing each read the counts.
    daily = materialize_table(daily_pickups(within), f"{run_dir(spark, 'zone_demand')}/daily")
    zones = raw_table(spark, root, "taxi_zones").select(F.col("LocationID").cast("int").alias("location_id"))
    expected = forecast_demand(daily, zones, LEARN_FROM, FORECAST_FROM)
    return expected.join(daily, ["location_id", "trip_date"], "left").select(
        F.col("location_id").cast("int").alias("location_id"), "trip_date", "forecast_trips", F.coalesce("trips", F.lit(0)).alias("actual_trips")
    )
