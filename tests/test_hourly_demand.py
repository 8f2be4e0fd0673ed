"""Hourly demand from made-up monthly files that arrive one after another."""

import datetime as dt
from decimal import Decimal

import pytest

from tripmart.streaming import demand

LAYOUT = "VendorID bigint, tpep_pickup_datetime timestamp_ntz, PULocationID bigint, store_and_fwd_flag string, total_amount double"
HEADER = "VendorID,tpep_pickup_datetime,PULocationID,store_and_fwd_flag,total_amount\n"
FILES = {
    # The first trip stands twice in its file, and the next month holds it again, beside a late trip of the same hour.
    "a": "1,2020-01-05 10:59:59,7,N,10.005\n1,2020-01-05 10:59:59,7,N,10.005\n1,2020-01-05 10:00:00,,N,\n",
    "b": "1,2020-01-05 10:59:59,7,N,10.005\n2,2020-01-05 10:00:00,7,N,1.1\n1,2020-02-01 00:00:00,7,,3\n",
    "c": "1,2020-01-05 10:00:00,,N,\n1,2020-02-01 00:00:00,7,,3\n1,2020-02-01 00:00:00,7,N,3\n",
}
EXPECTED = {
    ("yellow", 7, dt.datetime(2020, 1, 5, 10)): (2, Decimal("11.11")),
    ("yellow", None, dt.datetime(2020, 1, 5, 10)): (1, None),
    ("yellow", 7, dt.datetime(2020, 2, 1)): (2, Decimal("6.00")),
}


@pytest.fixture()
def arrive(spark, scratch, tmp_path):
    def load(*names):
        for name in names:
            (tmp_path / f"{name}.csv").write_text(HEADER + FILES[name])
        demand.start_hourly_demand(spark, str(tmp_path), f"{scratch}/demand", LAYOUT, f"{scratch}/checkpoint", "yellow").awaitTermination()
        return {tuple(row)[:3]: tuple(row)[3:] for row in demand.hourly_demand(spark, f"{scratch}/demand").collect()}

    return load


@pytest.mark.parametrize("order", ["abc", "cba"])
def test_trips_sent_again_count_once_in_any_order(arrive, order):
    for name in order:
        found = arrive(name)
    assert found == EXPECTED
    assert arrive() == EXPECTED


def test_a_batch_that_was_stopped_is_repeated(arrive, monkeypatch):
    arrive("a")
    add = demand.add_batch

    def stop(batch, path, name, service):
        add(batch.limit(2), path, name, service)
        raise RuntimeError("stopped")

    monkeypatch.setattr(demand, "add_batch", stop)
    with pytest.raises(Exception, match="stopped"):
        arrive("b")
    monkeypatch.undo()
    assert arrive("c") == EXPECTED
