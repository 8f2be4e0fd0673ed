"""Daily demand per pickup zone, and its forecast from the weeks before."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.dates import trip_date

# Days that are forecast at once; the past is cut into periods of the same length.
PERIOD = 28
_FEATURES = ["same_weekday", "whole_period", "last_week"]


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Trips per pickup location and date, as ``location_id``, ``trip_date`` and ``trips``."""
    return trips.groupBy(F.col("pickup_location_id").alias("location_id"), trip_date(F.col("pickup_datetime")).alias("trip_date")).agg(
        F.count("*").alias("trips")
    )


def _periods(daily: DataFrame, zones: DataFrame, start: dt.date, first_day: dt.date) -> DataFrame:
    """What each zone's past periods say about each weekday of the period after them.

    Period 0 ends the day before ``first_day``.  ``same_weekday`` is the zone's mean on that weekday.  The means of
    the ``whole_period`` and of its ``last_week`` rest on more trips or on newer ones, and are spread over the
    weekdays as all zones' trips are.  ``following`` is the mean that the next period then had, NULL for period 0.
    """
    age = F.datediff(F.lit(first_day), "trip_date") - 1
    counted = daily.where((F.col("trip_date") >= F.lit(start)) & (F.col("trip_date") < F.lit(first_day))).select(
        "location_id", "trips", F.floor(age / PERIOD).cast("int").alias("period"), F.dayofweek("trip_date").alias("weekday"), (age % PERIOD < 7).alias("last")
    )
    counted = counted.groupBy("location_id", "period", "weekday").agg(F.sum("trips").alias("n"), F.sum(F.when(F.col("last"), F.col("trips"))).alias("n_last"))
    oldest = (first_day - start).days // PERIOD - 1
    every = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(oldest))).alias("period")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday")
    )
    # A row for each zone, period and weekday: their number doesn't depend on the number of trips.
    known = every.join(counted, ["location_id", "period", "weekday"], "left").fillna(0, ["n", "n_last"])
    zone, city = Window.partitionBy("location_id", "period"), Window.partitionBy("period")
    share = F.coalesce(F.try_divide(F.sum("n").over(Window.partitionBy("period", "weekday")), F.sum("n").over(city)), F.lit(1 / 7))
    means = known.select(
        "location_id", "period", "weekday",
        (F.col("n") * 7 / PERIOD).alias("same_weekday"),
        (F.sum("n").over(zone) * 7 / PERIOD * share).alias("whole_period"),
        (F.sum("n_last").over(zone) * share).alias("last_week"),
    )
    return means.withColumn("following", F.lag("same_weekday").over(Window.partitionBy("location_id", "weekday").orderBy("period")))


def _weights(periods: DataFrame, fading: float) -> list[float]:
    """Least-squares weights of the features; each period counts ``fading`` times as much as the one after it."""
    counts = F.pow(F.lit(fading), F.col("period"))
    products = periods.where("following is not null").agg(*(F.sum(counts * F.col(a) * F.col(b)) for a in _FEATURES for b in [*_FEATURES, "following"])).first()
    sums = np.array([value or 0.0 for value in products]).reshape(len(_FEATURES), -1)
    return np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=1e-9)[0].tolist()


def forecast_demand(daily: DataFrame, zones: DataFrame, start: dt.date, first_day: dt.date, fading: float = 0.8) -> DataFrame:
    """Expected trips per zone on each of the 28 days from ``first_day`` on.

    ``daily`` holds ``location_id``, ``trip_date`` and ``trips``; days without a row had no trips.  Only days from
    ``start`` until before ``first_day`` are learnt from.  How much a zone's own weekday, its whole last period and
    its last week count is fitted to how well they told each earlier period from the one before.  Every row of
    ``zones(location_id)`` gets all days; a zone without trips is expected to have none.
    """
    periods = _periods(daily, zones, start, first_day)
    expected = sum(F.lit(weight) * F.col(name) for name, weight in zip(_FEATURES, _weights(periods, fading)))
    days = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(PERIOD - 1)))).alias("trip_date")
    weekdays = periods.where("period = 0").select("location_id", "weekday", F.greatest(expected, F.lit(0.0)).alias("forecast_trips"))
    return zones.select("location_id", days).withColumn("weekday", F.dayofweek("trip_date")).join(weekdays, ["location_id", "weekday"]).drop("weekday")
