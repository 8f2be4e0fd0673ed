import datetime as dt
import random

from tripmart.operators.dedupe import dedupe_trips

SCHEMA = ("pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id bigint, "
          "dropoff_location_id bigint, fare_amount double, taxi_type string, payment_type_name string")


def _brute_force(rows):
    """Survivor per key by sorting every group in plain Python."""
    groups = {}
    for r in rows:
        groups.setdefault(repr(r[:5]), []).append(r)
    out = []
    for members in groups.values():
        members.sort(key=lambda r: (r[5], r[6] is not None, r[6] or ""))
        out.append(members[0])
    return sorted(repr(r) for r in out)


def test_survivor_is_smallest_taxi_type_then_payment_name_nulls_first(spark):
    t = dt.datetime(2019, 6, 1, 10)
    rows = [
        (t, t, 1, 2, 5.0, "yellow", "card"),
        (t, t, 1, 2, 5.0, "green", "cash"),
        (t, t, 1, 2, 5.0, "green", None),
        (t, None, None, None, None, "fhv", None),
        (t, None, None, None, None, "fhv", None),
    ]
    got = sorted(repr(tuple(r)) for r in dedupe_trips(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == _brute_force(rows)
    assert len(got) == 2


def test_hot_key_holding_a_third_of_rows(spark):
    rng = random.Random(7)
    base = dt.datetime(2019, 6, 1)
    hot = (base, base, 132, 132, 10.0)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            rows.append(hot + (rng.choice(["yellow", "green", "fhv"]), rng.choice(["card", "cash", None])))
        else:
            minute = dt.timedelta(minutes=rng.randrange(200))
            rows.append((base + minute, None, rng.randrange(3), None, float(rng.randrange(3)),
                         rng.choice(["yellow", "green"]), rng.choice(["card", None])))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(repr(tuple(r)) for r in dedupe_trips(df).collect())
    assert got == _brute_force(rows)
