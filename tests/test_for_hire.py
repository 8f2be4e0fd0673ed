"""The for-hire mart, on made-up dispatches and on the given tables."""

import datetime as dt
import os

import pytest

import oracle
from tripmart import schemas
from tripmart.operators.for_hire import base_activity, for_hire_trips
from tripmart.plans import for_hire

FHV = f"{schemas.FHV_RAW}, filename string"
LOCATIONS = "location_id int, borough string, zone string, service_zone string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_activity_of_given_feed(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ok, message = oracle.compare(for_hire.for_hire_activity(spark, root), oracle.duck(root), for_hire.BASE_ACTIVITY_SQL)
    assert ok, message


def test_trips_count_once_and_shares_add_up(spark):
    def dispatch(base, pickup="2019-06-01 10:00:59", dropoff="2019-06-01 10:02:00", place=4, month="2019-06"):
        return (base, pickup, dropoff, place, 7, None, None, f"fhv_tripdata_{month}.csv")

    rows = [dispatch("B1"), dispatch(" b1 "), dispatch("B1", month="2019-07")]  # one trip, written in three ways
    rows += [dispatch("B1", dropoff=None), dispatch("B1", dropoff="soon"), dispatch("B1", place=None), dispatch("B1", place=999)]
    rows += [dispatch("B2"), dispatch("B2", pickup="2019-07-01 00:00:00")]
    rows += [dispatch(None), dispatch("B3", pickup="2019-06-31 10:00:00"), dispatch("B3", pickup="2021-01-01 00:00:00"), dispatch("B3", pickup=None)]
    locations = spark.createDataFrame([(4, "Manhattan", "Alphabet City", "Yellow Zone"), (7, "Queens", "Astoria", "Boro Zone")], LOCATIONS)
    fact = for_hire_trips(spark.createDataFrame(rows, FHV), locations)
    first = fact.where("dispatching_base = 'B2' AND trip_month = DATE '2019-06-01'").first()
    assert (first.pickup_zone, first.dropoff_borough, first.trip_duration_minutes) == ("Alphabet City", "Queens", 2)
    june, july = dt.date(2019, 6, 1), dt.date(2019, 7, 1)
    assert {tuple(row) for row in base_activity(fact, locations).collect()} == {
        ("B1", june, 4, 0.8, 1, 2), ("B2", june, 1, 0.2, 1, 0), ("B2", july, 1, 1.0, 1, 0),
    }


def test_a_feed_without_rows(spark):
    locations = spark.createDataFrame([], LOCATIONS)
    assert base_activity(for_hire_trips(spark.createDataFrame([], FHV), locations), locations).count() == 0
