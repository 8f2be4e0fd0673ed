import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.operators import quality

ROWS = [
    (1, "a", 5.0, dt.datetime(2019, 1, 1), dt.datetime(2019, 1, 1, 0, 10)),
    (1, "a", -1.0, dt.datetime(2018, 12, 31), dt.datetime(2018, 12, 30)),
    (None, None, 0.0, dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 1)),
    (2, None, None, dt.datetime(2020, 6, 1), dt.datetime(2020, 6, 1, 1)),
    (2, None, None, dt.datetime(2020, 6, 1), dt.datetime(2020, 6, 1, 1)),
]
SCHEMA = "k int, tag string, amount double, t0 timestamp_ntz, t1 timestamp_ntz"


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_row_checks(df):
    assert quality.check_not_null(df, "k").count() == 1
    assert quality.check_non_negative(df, "amount").count() == 1
    assert quality.check_non_negative(df, "amount", strict=True).count() == 2
    assert quality.check_time_order(df, "t0", "t1").count() == 1
    assert quality.check_date_range(df, "t0", dt.datetime(2019, 1, 1), dt.datetime(2021, 1, 1)).count() == 2


def test_grouped_checks(spark, df):
    assert sorted(tuple(r) for r in quality.check_unique(df, "k").collect()) == [(1, 2), (2, 2)]
    assert quality.check_unique(df, "tag").collect()[0].asDict() == {"tag": "a", "n": 2}
    assert sorted(tuple(r) for r in quality.check_accepted_values(df, "k", [1]).collect()) == [(2, 2)]
    combos = quality.check_unique_combination(df, ["tag", "amount"]).collect()
    assert [tuple(r) for r in combos] == [(None, None, 2)]
    parent = spark.createDataFrame([(1,)], "id int")
    assert quality.check_relationships(df, "k", parent, "id").count() == 2
    passing = spark.createDataFrame([(1,), (2,)], "id int")
    assert quality.check_relationships(df, "k", passing, "id").count() == 0


def test_primary_key(df):
    problems = sorted(repr((r.k, r.tag, r.problem)) for r in quality.check_primary_key(df, ["k", "tag"]).collect())
    assert problems == sorted(repr(p) for p in [
        (1, "a", "duplicate"), (2, None, "null"), (2, None, "null"), (None, None, "null")])


def test_contract_reports_missing_extra_and_type(spark, df):
    contract = "k int, tag int, missing_col string"
    rows = {(r.column_name, r.problem) for r in quality.check_contract(spark, df, contract).collect()}
    assert rows == {("tag", "type"), ("missing_col", "missing"), ("amount", "extra"), ("t0", "extra"),
                    ("t1", "extra")}
    with pytest.raises(quality.ContractViolation):
        quality.enforce_contract(spark, df, contract)
    assert quality.enforce_contract(spark, df, SCHEMA).columns == df.columns


def test_run_checks_counts_every_check(spark, df):
    parent = spark.createDataFrame([(1,)], "id int")
    checks = [
        quality.RowCheck("k_not_null", F.col("k").isNull()),
        quality.UniqueCheck("k_unique", "k"),
        quality.RelationshipCheck("k_parent", "k", parent, "id"),
        quality.RowCheck("amount_non_negative", F.col("amount") < 0),
    ]
    got = {r.check: (r.failures, r.passed) for r in quality.run_checks(df, checks).collect()}
    assert got == {"k_not_null": (1, False), "k_unique": (2, False), "k_parent": (2, False),
                   "amount_non_negative": (1, False)}


def test_contract_accepts_type_synonyms(spark, df):
    declared = "k INTEGER, tag STRING, amount DOUBLE, t0 TIMESTAMP_NTZ, t1 timestamp_ntz"
    assert quality.check_contract(spark, df, declared).count() == 0


def test_reconcile_flags_missing_extra_and_differing_keys(spark):
    schema = "d string, p string, n bigint, fare double"
    stored = spark.createDataFrame(
        [("a", None, 2, 0.1 + 0.2), ("b", "x", 1, 5.0), ("c", "x", 1, 1.0)], schema)
    recomputed = spark.createDataFrame(
        [("a", None, 2, 0.3), ("b", "x", 2, 5.0), ("e", None, 1, None)], schema)
    got = {(r.d, r.p): r.status for r in quality.reconcile(stored, recomputed, ["d", "p"], ["n", "fare"]).collect()}
    assert got == {("a", None): "match", ("b", "x"): "differs", ("c", "x"): "extra", ("e", None): "missing"}
