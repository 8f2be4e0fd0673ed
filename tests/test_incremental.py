import datetime as dt
import os

from pyspark.sql import functions as F

from tripmart.operators import incremental as inc

SCHEMA = "k int, t timestamp_ntz, v string, d date"


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _day(t):
    return dt.date(t.year, t.month, t.day)


def _frame(spark, rows):
    return spark.createDataFrame([(k, t, v, _day(t)) for k, t, v in rows], SCHEMA)


T1, T2, T3 = dt.datetime(2019, 1, 1, 8), dt.datetime(2019, 1, 2, 9), dt.datetime(2019, 1, 3, 10)


def test_insert_new_is_insert_only_and_rerunnable(spark, scratch):
    path = f"{scratch}/t"
    target = _frame(spark, [(1, T1, "a"), (None, T1, "n")])
    inc.insert_new_rows(spark, path, target, ["k", "t"], "d")
    batch = _frame(spark, [(1, T1, "changed"), (2, T2, "b"), (2, T2, "b"), (None, T1, "n2")])
    inc.insert_new_rows(spark, path, batch, ["k", "t"], "d")
    first = _rows(spark.read.parquet(path))
    inc.insert_new_rows(spark, path, batch, ["k", "t"], "d")
    assert _rows(spark.read.parquet(path)) == first
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).where(F.col("k").isNotNull()).collect())
    assert got == [(1, "a"), (2, "b"), (2, "b")]
    assert spark.read.parquet(path).where(F.col("k").isNull()).count() == 1


def test_upsert_prefers_batch_and_collapses_repeats(spark, scratch):
    path = f"{scratch}/t"
    inc.upsert_rows(spark, path, _frame(spark, [(1, T1, "a"), (1, T1, "a2"), (3, T3, "c")]), ["k"], "d")
    stamp = sorted(os.listdir(f"{path}/d=2019-01-03"))
    batch = _frame(spark, [(1, T1, "new"), (2, T2, "b"), (None, T2, "n"), (None, T2, "n")])
    inc.upsert_rows(spark, path, batch, ["k"], "d")
    inc.upsert_rows(spark, path, batch, ["k"], "d")
    got = sorted(repr((r.k, r.v)) for r in spark.read.parquet(path).collect())
    assert got == sorted(repr(x) for x in [(1, "new"), (2, "b"), (3, "c"), (None, "n")])
    assert sorted(os.listdir(f"{path}/d=2019-01-03")) == stamp


def test_delete_insert_replaces_rows_sharing_a_key(spark, scratch):
    path = f"{scratch}/t"
    inc.delete_insert_rows(spark, path, _frame(spark, [(1, T1, "a"), (2, T1, "b"), (3, T2, "c")]), "t", "d")
    batch = _frame(spark, [(9, T1, "x"), (9, T1, "x")])
    inc.delete_insert_rows(spark, path, batch, "t", "d")
    once = _rows(spark.read.parquet(path))
    inc.delete_insert_rows(spark, path, batch, "t", "d")
    assert _rows(spark.read.parquet(path)) == once
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [(3, "c"), (9, "x"), (9, "x")]


def test_replace_range_with_empty_batch_clears_it(spark, scratch):
    path = f"{scratch}/t"
    rows = [(1, T1, "a"), (2, T2, "b"), (3, T3, "c")]
    df = _frame(spark, rows)
    inc.replace_range_rows(spark, path, df, "d", F.lit(dt.date(2019, 1, 1)), F.lit(dt.date(2019, 2, 1)))
    kept_files = sorted(os.listdir(f"{path}/d=2019-01-03"))
    empty = df.limit(0)
    inc.replace_range_rows(spark, path, empty, "d", F.lit(dt.date(2019, 1, 1)), F.lit(dt.date(2019, 1, 3)))
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == [3]
    assert sorted(os.listdir(f"{path}/d=2019-01-03")) == kept_files
    pure = inc.replace_time_interval(df, empty, "d", dt.date(2019, 1, 1), dt.date(2019, 1, 3))
    assert sorted(r.k for r in pure.collect()) == [3]


def test_high_water_mark_is_strict_and_empty_target_takes_all(spark):
    source = _frame(spark, [(1, T1, "a"), (2, T2, "b"), (3, T3, "c")])
    target = _frame(spark, [(2, T2, "b")])
    assert [r.k for r in inc.after_high_water_mark(source, target, "t").collect()] == [3]
    assert inc.after_high_water_mark(source, target.limit(0), "t").count() == 3
    assert inc.after_high_water_mark(source, None, "t").count() == 3
    back = inc.after_high_water_mark(source, target, "t", lookback=dt.timedelta(days=1))
    assert sorted(r.k for r in back.collect()) == [2, 3]


def test_append_new_columns_widens_with_nulls(spark):
    old = spark.createDataFrame([(1, "a")], "k int, v string")
    new = spark.createDataFrame([(2, "b", 0.5)], "k int, v string, extra double")
    got = sorted(repr(tuple(r)) for r in inc.append_new_columns(old, new).collect())
    assert got == sorted([repr((1, "a", None)), repr((2, "b", 0.5))])


def _files(path):
    return {f"{folder}/{file}" for folder, _, files in os.walk(path) for file in files if file.endswith(".parquet") and "/_" not in folder}


def test_upsert_rewrites_only_partitions_with_a_matching_key(spark, scratch):
    path = f"{scratch}/t"
    rows = [(1, T1, "a"), (2, T2, "b"), (None, T2, "n"), (3, T3, "c")]
    inc.upsert_rows(spark, path, _frame(spark, rows), ["k"], "d")
    before = _files(path)
    # A new key on the first day, a known one (NULL) on the second, nothing on the third; and a new column.
    batch = _frame(spark, [(9, T1, "x"), (None, T2, "new")]).withColumn("extra", F.lit(1))
    for _ in range(2):
        inc.upsert_rows(spark, path, batch, ["k"], "d")
        got = {(r.k, r.v, r.extra) for r in spark.read.option("mergeSchema", "true").parquet(path).collect()}
        assert got == {(1, "a", None), (9, "x", 1), (2, "b", None), (None, "new", 1), (3, "c", None)}
        if _ == 0:
            assert {file for file in before if "d=2019-01-02" not in file} < _files(path)
    assert {file for file in before if "d=2019-01-03" in file} < _files(path)


def test_the_mark_is_kept_with_the_table(spark, scratch):
    path = f"{scratch}/t"
    inc.append_rows(_frame(spark, [(1, T2, "a")]), path, ["d"])
    assert inc.stored_mark(spark, path, "t") == T2
    for loaded, mark in (([(1, T2, "a")], T2), ([(2, T1, "late")], T2), ([], T2), ([(3, T3, "c")], T3)):
        inc.raise_mark(spark, path, _frame(spark, loaded), "t")
        assert inc.stored_mark(spark, path, "t") == mark
    inc.raise_mark(spark, path, _frame(spark, [(1, T1, "a")]), "t", restart=True)
    assert inc.stored_mark(spark, path, "t") == T1
    assert spark.read.parquet(path).count() == 1


def test_rows_with_a_key_of_their_own_are_set_apart(spark):
    from tripmart.operators.incremental import set_apart

    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f"), (4, "g")], "id long, name string")
    stored = spark.createDataFrame([(3, "x"), (5, "y"), (5, "z")], "id long, name string")
    single, repeated, rivals = set_apart(rows, ["id"], stored)
    assert [sorted(row.name for row in part.collect()) for part in (single, repeated, rivals)] == [["c", "g"], ["a", "b", "d", "e", "f"], ["x"]]
    single, repeated, rivals = set_apart(rows, ["id"])
    assert sorted(row.name for row in single.collect()) == ["c", "f", "g"] and repeated.count() == 4 and rivals is None


def test_gathered_keys_are_collapsed_without_sorting_before_the_shuffle(spark):
    rows = spark.range(1000).selectExpr("nullif(id % 400, 0) AS key", "id AS value")
    spread = inc.gathered(rows, ["key"], most=50)
    places = spread.withColumn("part", F.spark_partition_id()).select("key", "part").distinct()
    assert places.count() == 400 and spread.rdd.getNumPartitions() == 20
    collapsed = inc.collapse_keys(spread, ["key"])
    assert sorted(tuple(row) for row in collapsed.collect() if row.key) == [(key, key) for key in range(1, 400)]
    assert [row.value for row in collapsed.where("key IS NULL").collect()] == [0]
    above, *below = collapsed._jdf.queryExecution().sparkPlan().toString().split("Exchange")
    assert "Aggregate" in above and len(below) == 1 and "Aggregate" not in below[0]


def test_keyed_trips_are_shuffled_before_they_are_collapsed(spark, tables):
    from tripmart.plans.trip_reports import distinct_keyed_trips

    plan = distinct_keyed_trips(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("RepartitionByExpression")[0] and "RepartitionByExpression" in plan
