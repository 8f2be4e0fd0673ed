"""Audits and quarantine of monthly files, on made-up trips with planted faults and on the given tables."""

import collections
import datetime as dt
import os

import pytest

import oracle
from tripmart import schemas
from tripmart.plans import feed_quality

FHV = f"{schemas.FHV_RAW}, filename string"


def _dispatch(pickup, month, dropoff="2019-06-01 12:00:00", base="B00001", place=4):
    return (base, pickup, dropoff, place, None, None, None, f"fhv_tripdata_{month}.csv")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(feed_quality.audited_files, feed_quality.AUDITED_FILES_SQL), (feed_quality.rejected_trips, feed_quality.REJECTED_TRIPS_SQL)])
def test_given_feeds(spark, scale, job, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ok, message = oracle.compare(job(spark, root), oracle.duck(root), sql)
    assert ok, message


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_profiles_of_given_feeds(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = oracle.duck(root)
    found = feed_quality.profiled_files(spark, root).cache()
    ok, message = oracle.compare(found.drop("distinct_values"), con, feed_quality.PROFILED_FILES_SQL)
    assert ok, message
    exact = dict(con.execute("SELECT filename, count(DISTINCT total_amount) FROM yellow_tripdata GROUP BY filename").fetchall())
    for row in found.where("column_name = 'total_amount' AND filename LIKE 'yellow%'").collect():
        assert abs(row.distinct_values - exact[row.filename]) <= 0.05 * exact[row.filename]
