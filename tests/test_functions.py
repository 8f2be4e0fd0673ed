import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions import (
    month_start,
    parse_timestamp,
    row_id_binary,
    row_id_text,
    safe_cast,
    strict_cast,
    trip_date,
    trip_duration_minutes,
    trip_id,
)


def test_trip_id_writes_null_parts_as_empty_text(spark):
    df = spark.createDataFrame(
        [(2, dt.datetime(2019, 3, 1, 10), None, "green"), (None, dt.datetime(2019, 3, 1, 10), 2, "green"),
         (2, dt.datetime(2019, 3, 1, 10), 2, "green")],
        "vendor_id int, pickup_datetime timestamp_ntz, pickup_location_id int, service_type string")
    got = [r[0] for r in df.select(trip_id(df)).collect()]
    import hashlib
    assert got[0] == hashlib.md5(b"2|2019-03-01 10:00:00||green").hexdigest()
    assert got[1] == hashlib.md5(b"|2019-03-01 10:00:00|2|green").hexdigest()
    assert len(set(got)) == 3


def test_row_ids_have_no_separator_and_fixed_amount_text(spark):
    df = spark.createDataFrame(
        [(1, 23, 7.0), (12, 3, 7.0), (None, None, None), (1, 2, -4.5)],
        "a bigint, b bigint, fare double")
    got = [r[0] for r in df.select(row_id_text(df, ["a", "b", "fare"])).collect()]
    import hashlib
    assert got[0] == got[1] == hashlib.md5(b"1237.00").hexdigest()
    assert got[2] == hashlib.md5(b"").hexdigest()
    assert got[3] == hashlib.md5(b"12-4.50").hexdigest()
    raw = df.select(row_id_binary(df, ["a", "b", "fare"])).collect()[0][0]
    assert bytes(raw).hex() == got[0]


def test_safe_cast_rounds_numbers_and_nulls_the_rest(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("2.5",), ("3.5",), ("x",), ("",), ("99999999999",), (None,)], "s string")
    got = [r[0] for r in df.select(safe_cast(F.col("s"), "int")).collect()]
    assert got == [1, 1, 2, 4, None, None, None, None]


def test_strict_cast_fails_on_overflow(spark):
    ok = spark.createDataFrame([(1,), (None,)], "v bigint")
    assert [r[0] for r in ok.select(strict_cast(F.col("v"), "int")).collect()] == [1, None]
    bad = spark.createDataFrame([(3_000_000_000,)], "v bigint")
    with pytest.raises(Exception, match="cannot cast"):
        bad.select(strict_cast(F.col("v"), "int", "v")).collect()


def test_parse_timestamp_accepts_only_real_calendar_times(spark):
    texts = ["2019-03-01 10:00:59", "2019-02-30 10:00:00", "2019-13-01 00:00:00", "24:00:00",
             "2019-3-1 10:00:00", "12/03/2019 10:01 PM", "", "NULL", None, "2020-03-08 02:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got[0] == dt.datetime(2019, 3, 1, 10, 0, 59)
    assert got[1:9] == [None] * 8
    assert got[9] == dt.datetime(2020, 3, 8, 2, 30)


def test_wall_clock_functions_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2020, 3, 8, 1, 59), dt.datetime(2020, 3, 8, 3, 1)),
             (dt.datetime(2019, 3, 31, 23, 59, 59), dt.datetime(2019, 4, 1, 0, 0, 1)),
             (dt.datetime(2019, 3, 1, 10, 0, 59), dt.datetime(2019, 3, 1, 10, 1, 1)),
             (dt.datetime(2019, 3, 1, 10, 1, 1), dt.datetime(2019, 3, 1, 10, 0, 59)),
             (dt.datetime(2019, 3, 1, 10, 0, 0), dt.datetime(2019, 3, 1, 10, 0, 59))],
            "a timestamp_ntz, b timestamp_ntz")
        rows = df.select(trip_duration_minutes(F.col("a"), F.col("b")), month_start(F.col("a")),
                         trip_date(F.col("a"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in rows] == [62, 1, 1, -1, 0]
    assert rows[1][1] == dt.date(2019, 3, 1) and rows[1][2] == dt.date(2019, 3, 31)
