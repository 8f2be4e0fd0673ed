"""Re-issued files on a few made-up trip facts."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tripmart import schemas
from tripmart.operators.aggregates import monthly_revenue
from tripmart.plans import corrections

LAYOUT = f"{schemas.FACT_TRIPS}, filename string"
COLUMNS = schemas.names(LAYOUT)


def trip(file, day, total, zone="Astoria"):
    given = {"trip_id": f"{file}{day}{total}", "service_type": "green", "pickup_datetime": dt.datetime.fromisoformat(f"{day} 10:00:00"),
             "pickup_zone": zone, "total_amount": None if total is None else Decimal(total), "filename": file}
    return tuple(given.get(name) for name in COLUMNS)


MARCH = [trip("march.csv", "2020-03-05", 10), trip("march.csv", "2020-03-05", 10), trip("march.csv", "2020-02-29", 7), trip("march.csv", "2020-03-31", 4, None)]
APRIL = [trip("april.csv", "2020-04-02", 20), trip("april.csv", "2020-03-05", 10), trip("april.csv", "2020-05-01", None)]
NEW_MARCH = [trip("march.csv", "2020-03-05", 11), trip("march.csv", "2020-04-01", 3)]


@pytest.fixture()
def store(spark, scratch):
    def facts(rows):
        return spark.createDataFrame(rows, LAYOUT)

    def apply(rows, files):
        changes = corrections.apply_corrected_files(spark, *paths, facts(rows), files).collect()
        return {(row.pickup_zone, row.revenue_month.month): tuple(row)[3:] for row in changes}

    def content():
        fact, report = map(spark.read.parquet, paths)
        columns = monthly_revenue(fact).columns
        return sorted(map(str, fact.select(COLUMNS).collect())), sorted(map(str, report.select(columns).collect()))

    paths = (f"{scratch}/fact", f"{scratch}/report")
    corrections.store_facts_by_file(facts(MARCH + APRIL), *paths)

    def expect(rows):
        assert content() == (sorted(map(str, facts(rows).collect())), sorted(map(str, monthly_revenue(facts(rows)).collect())))

    return apply, expect, paths


CHANGES = {
    ("Astoria", 2): (1, 0, 7, None), ("Astoria", 3): (3, 2, 30, 21), ("Unknown Zone", 3): (1, 0, 4, None), ("Astoria", 4): (1, 2, 20, 23),
}


def test_trips_of_the_file_are_replaced_and_groups_without_trips_go(store):
    apply, expect, (fact, _) = store
    others = set(os.listdir(f"{fact}/filename=april.csv/pickup_month=2020-03-01"))
    assert apply(NEW_MARCH, ["march.csv"]) == CHANGES
    expect(NEW_MARCH + APRIL)
    assert set(os.listdir(f"{fact}/filename=april.csv/pickup_month=2020-03-01")) == others
    assert apply(NEW_MARCH, ["march.csv"]) == {}
    expect(NEW_MARCH + APRIL)


def test_a_file_without_trips_and_an_unknown_one(store):
    apply, expect, _ = store
    apply([trip("june.csv", "2020-06-01", 1)], ["march.csv", "june.csv"])
    expect([*APRIL, trip("june.csv", "2020-06-01", 1)])


def test_a_stopped_run_is_repeated(store, monkeypatch):
    apply, expect, _ = store
    replaced = corrections.replace_partitions

    def stop(rows, path, column, values):
        replaced(rows.where("revenue_month = DATE '2020-03-01'"), path, column, [dt.date(2020, 3, 1)])
        raise KeyboardInterrupt

    monkeypatch.setattr(corrections, "replace_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        apply(NEW_MARCH, ["march.csv"])
    monkeypatch.undo()
    apply(NEW_MARCH, ["march.csv"])
    expect(NEW_MARCH + APRIL)
