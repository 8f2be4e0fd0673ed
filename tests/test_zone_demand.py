"""The demand forecast, on a made-up week that repeats and on the given tables."""

import datetime as dt

import pytest

import oracle
from tripmart.operators.demand import forecast_demand
from tripmart.plans.zone_demand import zone_demand_forecast

START, FIRST = dt.date(2020, 1, 1), dt.date(2020, 6, 1)
DAILY = "location_id int, trip_date date, trips bigint"

# What is known before 4 December: the zone's mean on the same weekday of the last four weeks.
PLAIN_FORECAST_SQL = r"""
WITH trips AS (
  SELECT PULocationID AS place, CAST(tpep_pickup_datetime AS DATE) AS day FROM yellow_tripdata
  UNION ALL SELECT PULocationID, CAST(lpep_pickup_datetime AS DATE) FROM green_tripdata
  UNION ALL SELECT PUlocationID, CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                                      THEN CAST(TRY_CAST(pickup_datetime AS TIMESTAMP) AS DATE) END FROM fhv_tripdata),
days AS (SELECT place, day, count(*) AS n FROM trips GROUP BY ALL),
means AS (SELECT place, dayofweek(day) AS weekday, sum(n) / 4 AS mean FROM days
          WHERE day >= DATE '2020-11-06' AND day < DATE '2020-12-04' GROUP BY ALL),
asked AS (SELECT LocationID AS place, CAST(day AS DATE) AS day FROM taxi_zones, generate_series(DATE '2020-12-04', DATE '2020-12-31', INTERVAL 1 DAY) AS g(day))
SELECT a.place, a.day, coalesce(n, 0), coalesce(mean, 0)
FROM asked AS a LEFT JOIN days AS d ON a.place = d.place AND a.day = d.day
LEFT JOIN means AS m ON a.place = m.place AND dayofweek(a.day) = m.weekday
"""


def repeated_weeks(until):
    """Zone 1 has one trip more on each day from Sunday to Saturday, zone 2 has trips on Mondays only."""
    days = [START + dt.timedelta(i) for i in range((until - START).days)]
    return [(1, day, day.isoweekday() % 7 + 1) for day in days] + [(2, day, 9) for day in days if day.isoweekday() == 1]


def forecast(spark, rows, zones=(1, 2, 3)):
    places = spark.createDataFrame([(zone,) for zone in zones], "location_id int")
    found = forecast_demand(spark.createDataFrame(rows, DAILY), places, START, FIRST).collect()
    return {(row.location_id, row.trip_date): row.forecast_trips for row in found}


def test_a_week_that_repeats_is_expected_again(spark):
    found = forecast(spark, repeated_weeks(FIRST))
    assert len(found) == 3 * 28
    for (zone, day), trips in found.items():
        usual = {1: day.isoweekday() % 7 + 1, 2: 9 if day.isoweekday() == 1 else 0, 3: 0}[zone]
        assert trips == pytest.approx(usual, abs=1e-6)


def test_later_days_and_unknown_places_teach_nothing(spark):
    rows = repeated_weeks(FIRST)
    later = [(1, FIRST + dt.timedelta(i), 1000) for i in range(28)] + [(99, FIRST - dt.timedelta(1), 1000), (None, FIRST - dt.timedelta(1), 5), (1, None, 5)]
    assert forecast(spark, rows + later) == pytest.approx(forecast(spark, rows))


def test_no_trips_and_no_zones(spark):
    assert set(forecast(spark, []).values()) == {0.0}
    assert forecast(spark, repeated_weeks(FIRST), zones=()) == {}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_error_is_below_that_of_weekday_means(spark, scale):
    root = oracle.data_dir(scale)
    plain = {(place, day): (n, mean) for place, day, n, mean in oracle.duck(root).execute(PLAIN_FORECAST_SQL).fetchall()}
    rows = zone_demand_forecast(spark, root).collect()
    assert {(row.location_id, row.trip_date): row.actual_trips for row in rows} == {key: n for key, (n, _) in plain.items()}
    assert len(rows) == len(plain) and all(row.forecast_trips >= 0 for row in rows)
    assert sum((row.forecast_trips - row.actual_trips) ** 2 for row in rows) < sum((mean - n) ** 2 for n, mean in plain.values())
