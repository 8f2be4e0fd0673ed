"""Loads that are repeated or stopped half-way, and inputs at the edge of what counts as valid."""

import datetime as dt
import glob
import gzip
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.dates import parse_timestamp
from tripmart.plans import daily_report, monthly_loads
from tripmart.sources.csv import read_csv_typed
from tripmart.sinks.files import land_raw_files
from tripmart.streaming.ingest import ingest_new_files

YELLOW = schemas.names(schemas.YELLOW_RAW)


def _trips(spark, *pickups, name="yellow_tripdata_2019-06.csv"):
    """Made-up yellow trips that differ in their pickup time only."""
    rows = [[1, p, dt.datetime(2019, 6, 1, 13), 1, 1.0, 1, "N", 4, 7, 1, *[1.0] * 8, name] for p in pickups]
    return spark.createDataFrame(rows, f"{schemas.YELLOW_RAW}, filename string")


def test_a_month_loads_once_even_after_its_catalog_entry_is_gone(spark, scratch):
    batch = _trips(spark, dt.datetime(2019, 6, 1, 12), dt.datetime(2019, 6, 2, 12), None)
    table = "yellow_" + os.path.basename(scratch).replace("-", "_")
    for _ in range(2):
        monthly_loads.load_month(spark, table, f"{scratch}/t", batch)
    spark.sql(f"DROP TABLE {table}")
    monthly_loads.load_month(spark, table, f"{scratch}/t", batch)
    assert spark.table(table).count() == 3


def test_a_new_column_widens_the_table(spark, scratch):
    table = "yellow_" + os.path.basename(scratch).replace("-", "_")
    first, second = dt.datetime(2019, 6, 1, 12), dt.datetime(2019, 6, 2, 12)
    monthly_loads.load_month(spark, table, f"{scratch}/t", _trips(spark, first))
    monthly_loads.load_month(spark, table, f"{scratch}/t", _trips(spark, first, second).withColumn("airport_fee", F.lit(1.25)))
    monthly_loads.load_month(spark, table, f"{scratch}/t", _trips(spark, dt.datetime(2019, 7, 1)))
    found = {row.tpep_pickup_datetime: row.airport_fee for row in spark.table(table).collect()}
    assert found == {first: None, second: 1.25, dt.datetime(2019, 7, 1): None}


def test_green_backfill_inserts_nothing_twice(spark, scratch, tables):
    feed = spark.read.parquet(f"{tables}/green_tripdata.parquet")
    table = "green_" + os.path.basename(scratch).replace("-", "_")
    counts = []
    for _ in range(2):
        monthly_loads.backfill(spark, table, f"{scratch}/t", feed, "green", "2019-01", "2019-03")
        counts.append(spark.table(table).count())
    assert counts[0] == counts[1] > 0


def _yellow_file(folder, month, *rows):
    """A made-up monthly file; rows differ in their pickup minute only."""
    with open(f"{folder}/yellow_tripdata_{month}.csv", "w") as file:
        file.write(",".join(YELLOW) + "\n")
        for minute in rows:
            file.write(f"1,2019-06-01 10:{minute:02d}:00,2019-06-01 11:00:00,1,2.5,1,N,132,48,1" + ",1.0" * 8 + "\n")


def _stored(spark, folder):
    return sorted((row.filename[-11:-4], row.tpep_pickup_datetime.minute) for row in spark.read.parquet(folder).collect())


def test_stream_starts_over_after_a_stop_in_its_first_write(spark, scratch):
    os.makedirs(f"{scratch}/target/_temporary/0")
    os.makedirs(f"{scratch}/in")
    _yellow_file(f"{scratch}/in", "2019-06", 0)
    ingest_new_files(spark, f"{scratch}/in", f"{scratch}/target", schemas.YELLOW_RAW, f"{scratch}/checkpoint")
    assert spark.read.parquet(f"{scratch}/target").count() == 1


def test_a_batch_stopped_half_way_is_repeated_whole(spark, scratch):
    os.makedirs(f"{scratch}/in")
    args = [spark, f"{scratch}/in", f"{scratch}/target", schemas.YELLOW_RAW, f"{scratch}/checkpoint"]
    _yellow_file(f"{scratch}/in", "2019-06", 1, 1, 2)
    ingest_new_files(*args)
    # The second file repeats a trip of the first, and two of its own.
    _yellow_file(f"{scratch}/in", "2019-07", 2, 3, 3, 3, 4, 4)
    ingest_new_files(*args)
    whole = [("2019-06", 1)] * 2 + [("2019-06", 2)] + [("2019-07", 3)] * 3 + [("2019-07", 4)] * 2
    assert _stored(spark, f"{scratch}/target") == whole
    # Back to where a stop within the second batch leaves things: not committed, and half of its rows stored.
    for file in ("1", ".1.crc"):
        os.remove(f"{scratch}/checkpoint/commits/{file}")
    (second,) = glob.glob(f"{scratch}/target/load_batch=*-*-*-*-*-1")
    half = spark.read.parquet(second).where("minute(tpep_pickup_datetime) = 3").limit(1).toPandas()
    spark.createDataFrame(half, spark.read.parquet(second).schema).write.mode("overwrite").partitionBy("pickup_month").parquet(second)
    assert len(_stored(spark, f"{scratch}/target")) == 4
    ingest_new_files(*args)
    assert _stored(spark, f"{scratch}/target") == whole
    ingest_new_files(*args)
    assert _stored(spark, f"{scratch}/target") == whole


def test_a_stream_rejects_a_header_in_another_order(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/yellow_tripdata_2019-06.csv", "w") as file:
        file.write(",".join(reversed(YELLOW)) + "\n" + ",".join("1" for _ in YELLOW) + "\n")
    with pytest.raises(Exception):
        ingest_new_files(spark, f"{scratch}/in", f"{scratch}/target", schemas.YELLOW_RAW, f"{scratch}/checkpoint")


def test_report_finds_a_late_trip_in_a_later_file(spark, scratch, tables):
    late = _trips(spark, dt.datetime(2019, 6, 30, 12), name="yellow_tripdata_2019-09.csv")
    store = daily_report.DailyReportStore(f"{scratch}/i", f"{scratch}/s", f"{scratch}/r")
    payments = spark.read.parquet(f"{tables}/payment_lookup.parquet")
    report = daily_report.build_daily_report(spark, {"yellow": late}, payments, *daily_report.JUNE_2019, store)
    assert report.count() == 1


def test_only_exact_real_times_parse(spark):
    texts = ["2019-06-01 10:00:59", "2019-06-01 10:00:60", "2019-06-01 10:00:00\n"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] is not None for r in df.select(parse_timestamp(F.col("s"))).collect()] == [True, False, False]


# Made-up corrupted files: a short record, a long one, and a header in another order.
@pytest.mark.parametrize("text", ["a,b\n1\n", "a,b\n1,2,3\n", "b,a\n1,2\n"])
def test_malformed_csv_fails_every_read(spark, scratch, text):
    with open(f"{scratch}/x.csv", "w") as file:
        file.write(text)
    with pytest.raises(Exception):
        read_csv_typed(spark, f"{scratch}/x.csv", "a int, b int").select("a").collect()


def test_landed_files_are_single_objects_of_the_same_bytes(spark, scratch):
    # Made-up files: carriage returns, no final line end, empty lines, bytes that aren't text, and a packed one.
    texts = {"green_tripdata_2019-01.csv": b"a,b\r\n1,2\r\n", "green_tripdata_2019-02.csv": b"a,b\n\n1,2", "fhv_tripdata_2019-01.csv": b"\xff\x00\n"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(text)
    texts["yellow_tripdata_2019-01.csv"] = b"a\n" * 3_000_000
    with gzip.open(f"{scratch}/yellow_tripdata_2019-01.csv.gz", "wb", compresslevel=1) as file:
        file.write(texts["yellow_tripdata_2019-01.csv"])
    paths = [f"{scratch}/{name}" + (".gz" if name.startswith("yellow") else "") for name in texts]
    for _ in range(2):
        lines = {(row.service, row.file_month): row.lines for row in land_raw_files(spark, paths, f"{scratch}/lake").collect()}
    landed = {file: open(f"{folder}/{file}", "rb").read() for folder, _, files in os.walk(f"{scratch}/lake") for file in files if not file.startswith(".")}
    assert landed == texts
    assert lines == {("green", "2019-01"): 2, ("green", "2019-02"): 3, ("fhv", "2019-01"): 1, ("yellow", "2019-01"): 3_000_000}


def test_stored_tables_work_without_a_configured_folder(tables, scratch):
    code = (
        "import sys; from tripmart.session import local_session, shared_dir\n"
        "spark = local_session(2, 2); print('FOLDER', shared_dir(spark), shared_dir(spark) == shared_dir(spark))"
    )
    env = os.environ | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "FOLDER file:" in done.stdout and done.stdout.strip().endswith("True"), done.stderr[-500:]
