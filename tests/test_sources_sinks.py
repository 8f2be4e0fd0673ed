import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.filters import filter_date_range
from tripmart.sinks.files import csv_to_parquet, land_raw_files
from tripmart.sinks.tables import materialize_view, write_partitioned
from tripmart.sources.csv import external_csv_table, read_csv_lenient_fields, read_csv_typed
from tripmart.sources.files import read_monthly_files
from tripmart.sources.parquet import read_parquet_by_name
from tripmart.streaming.ingest import ingest_new_files

HEADER = ",".join(schemas.names(schemas.YELLOW_RAW))
# Yellow-shaped lines made up for the tests: stray flag spacing, empty fields, a refund.
LINES = [
    "1,2019-06-01 10:00:00,2019-06-01 10:12:00,1,2.5,1, N,132,48,1,12.5,0.5,0.5,2.0,0.0,0.3,15.8,2.5",
    "2,2019-06-01 11:00:00,2019-06-01 10:59:00,,0.0,,,264,264,,-7.0,0.0,-0.5,0.0,0.0,-0.3,-7.8,",
    "2,2019-06-01 11:00:00,2019-06-01 10:59:00,,0.0,,,264,264,,-7.0,0.0,-0.5,0.0,0.0,-0.3,-7.8,",
]


def _write(path, lines, header=HEADER, compress=False):
    text = "\n".join([header, *lines]) + "\n"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if compress:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)
    return path


def test_typed_csv_reads_values_and_fails_on_bad_records(spark, scratch):
    path = _write(f"{scratch}/yellow_tripdata_2019-06.csv.gz", LINES, compress=True)
    rows = read_csv_typed(spark, [path], schemas.YELLOW_RAW).collect()
    assert len(rows) == 3
    assert rows[0].store_and_fwd_flag == " N" and rows[1].passenger_count is None
    assert rows[1].total_amount == -7.8
    # Made-up corrupted record: text in an integer field.
    bad = _write(f"{scratch}/bad/yellow_tripdata_2019-07.csv", ["x" + LINES[0]])
    with pytest.raises(Exception):
        read_csv_typed(spark, [bad], schemas.YELLOW_RAW).collect()


def test_lenient_reader_ignores_surplus_fields(spark, scratch):
    path = _write(f"{scratch}/yellow_tripdata_2019-06.csv", [LINES[0] + ",x", LINES[1]])
    rows = read_csv_lenient_fields(spark, [path], schemas.YELLOW_RAW).collect()
    assert [r.VendorID for r in rows] == [1, 2]
    assert rows[0].congestion_surcharge == 2.5


def test_external_csv_table_shows_files_added_later(spark, scratch):
    _write(f"{scratch}/yellow_tripdata_2019-06.csv", [LINES[0] + ",x", LINES[1]])
    table = external_csv_table(spark, "external_yellow", [f"{scratch}/yellow_*.csv"], schemas.YELLOW_RAW)
    assert table.schema.simpleString() == read_csv_lenient_fields(spark, [scratch], schemas.YELLOW_RAW).schema.simpleString()
    assert sorted(map(repr, table.collect())) == sorted(map(repr, read_csv_lenient_fields(spark, [scratch], schemas.YELLOW_RAW).collect()))
    _write(f"{scratch}/yellow_tripdata_2019-07.csv", LINES[:1])
    assert spark.table("external_yellow").count() == 3


def test_parquet_by_name_aligns_drifting_files(spark, scratch):
    spark.createDataFrame([(1, 2)], "a bigint, b bigint").write.parquet(f"{scratch}/p/one")
    spark.createDataFrame([(1.5, 3)], "a double, b bigint").write.parquet(f"{scratch}/p/two")
    spark.createDataFrame([(4,)], "b bigint").write.parquet(f"{scratch}/p/three")
    got = read_parquet_by_name(spark, [f"{scratch}/p"], "a double, b bigint, c string")
    assert sorted(repr(tuple(r)) for r in got.collect()) == sorted(
        repr(x) for x in [(1.0, 2, None), (1.5, 3, None), (None, 4, None)])


def test_monthly_files_skip_or_fail_on_missing(spark, scratch):
    spark.createDataFrame([(1,)], "v int").write.parquet(f"{scratch}/yellow_tripdata_2020-11.parquet")
    frames = read_monthly_files(spark, scratch, ["yellow", "green"], ["2020-11", "2020-12"])
    assert list(frames) == ["yellow"]
    assert frames["yellow"].select("filename").first()[0].startswith("part-")
    with pytest.raises(FileNotFoundError):
        read_monthly_files(spark, scratch, ["yellow"], ["2020-11", "2020-12"], on_missing="fail")
    with pytest.raises(FileNotFoundError):
        read_monthly_files(spark, scratch, ["green"], ["2020-11"])


def test_csv_to_parquet_skips_converted_months(spark, scratch):
    _write(f"{scratch}/src/yellow_tripdata_2019-06.csv.gz", LINES, compress=True)
    _write(f"{scratch}/src/yellow_tripdata_2019-07.csv.gz", LINES[:1], compress=True)
    months = ["2019-06", "2019-07", "2019-08"]
    assert csv_to_parquet(spark, f"{scratch}/src", f"{scratch}/dst", "yellow", months, schemas.YELLOW_RAW) == months[:2]
    assert csv_to_parquet(spark, f"{scratch}/src", f"{scratch}/dst", "yellow", months, schemas.YELLOW_RAW) == []
    got = spark.read.parquet(f"{scratch}/dst").groupBy("file_month").count().collect()
    assert sorted((r.file_month, r["count"]) for r in got) == [("2019-06", 3), ("2019-07", 1)]


def test_landed_files_keep_their_bytes(spark, scratch):
    lines = [f"{i},{'x' * (i % 7)}" for i in range(2000)]
    src = [_write(f"{scratch}/src/green_tripdata_2019-0{m}.csv", lines[: 500 * m], header="a,b") for m in (1, 2)]
    counts = land_raw_files(spark, src, f"{scratch}/lake")
    assert sorted((r.service, r.file_month, r.lines) for r in counts.collect()) == [
        ("green", "2019-01", 501), ("green", "2019-02", 1001)]
    for m, path in zip((1, 2), src):
        landed = glob.glob(f"{scratch}/lake/service=green/file_month=2019-0{m}/*")
        assert len(landed) == 1
        assert open(landed[0], "rb").read() == open(path, "rb").read()


def test_a_file_of_several_blocks_lands_as_one_object(spark, scratch):
    path = _write(f"{scratch}/src/green_tripdata_2019-03.csv", [f"{i},{'x' * (i % 7)}" for i in range(5000)], header="a,b")
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        counts = land_raw_files(spark, [path], f"{scratch}/lake_parts").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r.lines for r in counts] == [5001]
    landed = glob.glob(f"{scratch}/lake_parts/service=green/file_month=2019-03/*")
    assert len(landed) == 1
    assert open(landed[0], "rb").read() == open(path, "rb").read()


def test_partitioned_table_prunes_date_filters(spark, scratch):
    df = spark.createDataFrame(
        [(1, dt.datetime(2019, 6, d, 12)) for d in range(1, 31)] + [(2, dt.datetime(2019, 7, 1))],
        "VendorID bigint, tpep_pickup_datetime timestamp_ntz")
    stored = write_partitioned(df, f"{scratch}/by_day", "tpep_pickup_datetime")
    june = filter_date_range(stored, "tpep_pickup_datetime", dt.date(2019, 6, 1), dt.date(2019, 6, 30),
                             date_col="pickup_date")
    assert june.count() == 30
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_stream_resumes_and_matches_month_by_month_load(spark, scratch):
    src = f"{scratch}/incoming"
    # Made-up trip lines: the June trip is re-sent in July's file.
    _write(f"{src}/yellow_tripdata_2019-06.csv", LINES[:2])
    ingest_new_files(spark, src, f"{scratch}/target", schemas.YELLOW_RAW, f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/target").count() == 2
    _write(f"{src}/yellow_tripdata_2019-07.csv", LINES)
    ingest_new_files(spark, src, f"{scratch}/target", schemas.YELLOW_RAW, f"{scratch}/checkpoint")
    ingest_new_files(spark, src, f"{scratch}/target", schemas.YELLOW_RAW, f"{scratch}/checkpoint")
    got = spark.read.parquet(f"{scratch}/target")
    assert sorted(r.filename for r in got.collect()) == ["yellow_tripdata_2019-06.csv"] * 2
    assert got.select("unique_row_id").distinct().count() == 2
    assert got.where(F.col("unique_row_id").isNull()).count() == 0


def test_reload_staging_replaces_every_partition(spark, scratch):
    from tripmart.sinks.tables import reload_staging

    suffix = os.path.basename(scratch).replace("-", "_")
    target, staging = f"target_{suffix}", f"staging_{suffix}"
    spark.sql(f"CREATE TABLE {target} (v int, m string) USING parquet PARTITIONED BY (m) LOCATION '{scratch}/t'")
    spark.sql(f"CREATE TABLE {staging} LIKE {target} USING parquet LOCATION '{scratch}/s'")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        reload_staging(spark, spark.createDataFrame([(1, "2019-06")], "v int, m string"), staging, target)
        got = reload_staging(spark, spark.createDataFrame([(2, "2019-07")], "v int, m string"), staging, target)
        assert [(r.v, r.m) for r in got.collect()] == [(2, "2019-07")]
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "dynamic"
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_view_shows_rows_added_to_its_source(spark, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(10).write.parquet(path)
    assert materialize_view(spark, f"SELECT id FROM parquet.`{path}` WHERE id > 0", "numbers_view").count() == 9
    spark.range(10, 20).write.mode("append").parquet(path)
    assert spark.table("numbers_view").count() == 19


def test_open_partitions_are_written_without_a_sort(spark, scratch):
    from tripmart.sinks.tables import open_partitions

    spark.sql(f"CREATE TABLE unsorted (id long, part long) USING parquet PARTITIONED BY (part) LOCATION '{scratch}/unsorted'")
    insert = "INSERT INTO unsorted SELECT id, id % 5 FROM range(100)"

    def plan():
        return spark.sql(f"EXPLAIN {insert}").first()[0]

    assert "Sort" in plan()
    with open_partitions(spark):
        assert "Sort" not in plan()
        spark.sql(insert)
    assert "Sort" in plan()
    with open_partitions(spark, most=2):
        spark.sql(insert)
    assert {(r.part, r["count"]) for r in spark.table("unsorted").groupBy("part").count().collect()} == {(i, 40) for i in range(5)}
