"""Re-runnable monthly loads into keyed trip tables, and the stored-table maintenance jobs.

A monthly load stages one file's rows with a hashed row id and the file name, then inserts
the rows whose id the target does not hold yet (insert-only merge), so loading a month again
changes nothing.  Targets are partitioned by pickup month; the row id includes the pickup
time, so a load compares its rows only with the few months its pickups fall in.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tripmart import schemas
from tripmart.functions.dates import month_start
from tripmart.functions.keys import (
    GREEN_BINARY_ID_FIELDS,
    GREEN_ROW_ID_FIELDS,
    YELLOW_BINARY_ID_FIELDS,
    YELLOW_ROW_ID_FIELDS,
    row_id_binary,
    row_id_text,
)
from tripmart.operators.incremental import (
    after_high_water_mark,
    rows_behind_mark,
    collapse_keys,
    delete_insert_rows,
    insert_new_rows,
    merge_insert_new,
    raise_mark,
    stored_mark,
    upsert_rows,
)
from tripmart.plans.star_schema import UNIONED_TRIPS_SQL, staged_trips, trip_facts_of
from tripmart.plans.trip_columns import key_text_expected_sql
from tripmart.session import configure, run_dir
from tripmart.sinks.tables import (
    append_rows,
    create_table_if_absent,
    insert_widening,
    materialize_table,
    overwrite_partitions,
    reload_staging,
    table_exists,
    write_period_parquet,
)
from tripmart.sources.files import file_month, month_range, select_monthly_files
from tripmart.plans.inputs import raw_table

YELLOW_COLUMNS = schemas.names(schemas.YELLOW_RAW)
GREEN_COLUMNS = schemas.names(schemas.GREEN_RAW)
YELLOW_TARGET_COLUMNS = ["unique_row_id", *YELLOW_COLUMNS, "filename"]
GREEN_TARGET_COLUMNS = ["unique_row_id", *GREEN_COLUMNS, "filename"]
# Key of the yellow merges: the seven fields of the yellow row id, NULL equal to NULL.
YELLOW_MERGE_KEY = YELLOW_ROW_ID_FIELDS

# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, raw tables as views under their own names).


_YELLOW_ID = "md5(concat(" + ", ".join([
    key_text_expected_sql("VendorID", "int"), key_text_expected_sql("tpep_pickup_datetime", "ts"), key_text_expected_sql("tpep_dropoff_datetime", "ts"),
    key_text_expected_sql("PULocationID", "int"), key_text_expected_sql("DOLocationID", "int"), key_text_expected_sql("fare_amount", "amount"),
    key_text_expected_sql("trip_distance", "amount")]) + "))"
_GREEN_ID = "unhex(md5(concat(" + ", ".join([
    key_text_expected_sql("VendorID", "int"), key_text_expected_sql("lpep_pickup_datetime", "ts"), key_text_expected_sql("lpep_dropoff_datetime", "ts"),
    key_text_expected_sql("PULocationID", "int"), key_text_expected_sql("DOLocationID", "int")]) + ")))"

_YELLOW_COLS_SQL = ", ".join(YELLOW_COLUMNS)
_GREEN_COLS_SQL = ", ".join(GREEN_COLUMNS)

_KEYED_YELLOW = f"SELECT {_YELLOW_ID} AS unique_row_id, {_YELLOW_COLS_SQL}, filename FROM yellow_tripdata"
_KEYED_GREEN = f"SELECT {_GREEN_ID} AS unique_row_id, {_GREEN_COLS_SQL}, filename FROM green_tripdata"

LOADED_JUNE_JULY_SQL = f"""
WITH k AS ({_KEYED_YELLOW})
SELECT * FROM k WHERE filename = 'yellow_tripdata_2019-06.csv'
UNION ALL
SELECT * FROM k WHERE filename = 'yellow_tripdata_2019-07.csv'
  AND unique_row_id NOT IN (SELECT unique_row_id FROM k WHERE filename = 'yellow_tripdata_2019-06.csv')
"""

LOADED_GREEN_JUNE_JULY_SQL = f"""
WITH k AS ({_KEYED_GREEN})
SELECT * FROM k WHERE filename = 'green_tripdata_2019-06.csv'
UNION ALL
SELECT * FROM k WHERE filename = 'green_tripdata_2019-07.csv'
  AND unique_row_id NOT IN (SELECT unique_row_id FROM k WHERE filename = 'green_tripdata_2019-06.csv')
"""

BACKFILLED_YELLOW_SQL = f"""
WITH k AS ({_KEYED_YELLOW} WHERE filename BETWEEN 'yellow_tripdata_2019-01' AND 'yellow_tripdata_2020-12~')
SELECT k.* FROM k
JOIN (SELECT unique_row_id, min(filename) AS first_file FROM k GROUP BY unique_row_id) AS f
  ON k.unique_row_id = f.unique_row_id AND k.filename = f.first_file
"""

STAGED_JULY_SQL = f"{_KEYED_YELLOW} WHERE filename = 'yellow_tripdata_2019-07.csv'"

REPLACED_YELLOW_TABLE_SQL = f"""
SELECT {_YELLOW_COLS_SQL} FROM yellow_tripdata
WHERE filename LIKE 'yellow_tripdata_2019-%' OR filename LIKE 'yellow_tripdata_2020-%'
"""

_FIRST_HALF_2019 = "filename BETWEEN 'yellow_tripdata_2019-01' AND 'yellow_tripdata_2019-06~'"
_NULL_SAFE_KEY = " AND ".join(f"t.{c} IS NOT DISTINCT FROM b.{c}" for c in YELLOW_MERGE_KEY)

MERGED_NEW_YELLOW_SQL = f"""
SELECT * FROM yellow_tripdata WHERE {_FIRST_HALF_2019}
UNION ALL
SELECT * FROM yellow_tripdata AS b WHERE b.filename = 'yellow_tripdata_2019-07.csv'
  AND NOT EXISTS (SELECT 1 FROM yellow_tripdata AS t WHERE t.{_FIRST_HALF_2019} AND {_NULL_SAFE_KEY})
"""

WIDENED_YELLOW_SQL = f"""
SELECT {_YELLOW_COLS_SQL.replace('congestion_surcharge', 'CAST(NULL AS DOUBLE) AS congestion_surcharge')}, filename
FROM yellow_tripdata WHERE {_FIRST_HALF_2019}
UNION ALL
SELECT {_YELLOW_COLS_SQL}, filename FROM yellow_tripdata
WHERE filename BETWEEN 'yellow_tripdata_2019-07' AND 'yellow_tripdata_2020-12~'
"""

GREEN_DELETE_INSERT_SQL = """
SELECT * FROM green_tripdata AS t
WHERE filename BETWEEN 'green_tripdata_2019-01' AND 'green_tripdata_2019-06~'
  AND lpep_pickup_datetime NOT IN (SELECT lpep_pickup_datetime FROM green_tripdata
                                   WHERE filename = 'green_tripdata_2019-07.csv')
UNION ALL
SELECT * FROM green_tripdata WHERE filename = 'green_tripdata_2019-07.csv'
"""

GREEN_APPENDED_SQL = """
SELECT * FROM green_tripdata
WHERE filename IN ('green_tripdata_2019-01.csv', 'green_tripdata_2019-02.csv')
"""

GREEN_PERIODS_SQL = f"""
SELECT {_GREEN_COLS_SQL}, CAST(substr(filename, 16, 4) AS INTEGER) AS year,
       CAST(substr(filename, 21, 2) AS INTEGER) AS month
FROM green_tripdata WHERE filename IN ('green_tripdata_2020-03.csv', 'green_tripdata_2019-03.csv')
"""

_STAGED_FILE_MONTHS = """
  SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup_datetime, substr(filename, 16, 7) AS file_month
  FROM green_tripdata
  WHERE VendorID IS NOT NULL AND lpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
    AND lpep_pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'
    AND filename BETWEEN 'green_tripdata_2019-01' AND 'green_tripdata_2020-12~'
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, substr(filename, 17, 7)
  FROM yellow_tripdata
  WHERE VendorID IS NOT NULL AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2021-01-01 00:00:00'
    AND filename BETWEEN 'yellow_tripdata_2019-01' AND 'yellow_tripdata_2020-12~'
"""

FACT_ROWS_BEHIND_MARK_SQL = f"""
WITH s AS ({_STAGED_FILE_MONTHS}),
m AS (SELECT file_month, max(pickup_datetime) AS batch_max FROM s GROUP BY file_month),
k AS (SELECT file_month, max(batch_max) OVER (ORDER BY file_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS mark_before FROM m)
SELECT s.file_month, s.service_type, CAST(COUNT(*) AS BIGINT) AS fact_rows,
       CAST(COUNT(*) FILTER (WHERE k.mark_before IS NULL OR s.pickup_datetime > k.mark_before) AS BIGINT) AS loaded_rows,
       CAST(COUNT(*) FILTER (WHERE k.mark_before IS NOT NULL AND s.pickup_datetime <= k.mark_before) AS BIGINT)
         AS skipped_rows,
       max(k.mark_before) AS mark_before
FROM s JOIN k USING (file_month)
GROUP BY 1, 2
"""

TRIPS_AFTER_MARK_SQL = f"""
WITH s AS ({UNIONED_TRIPS_SQL})
SELECT * FROM s WHERE pickup_datetime > (
  SELECT max(pickup_datetime) FROM s WHERE pickup_datetime < TIMESTAMP '2019-07-01 00:00:00')
"""

# ---------------------------------------------------------------------------------------
# Building blocks.


def _keyed(rows: DataFrame, row_id: Column, known: list[str]) -> DataFrame:
    new = [c for c in rows.columns if c not in known and c != "filename"]
    return rows.select(row_id.alias("unique_row_id"), *known, "filename", *new)


def keyed_yellow(rows: DataFrame, binary_id: bool = False) -> DataFrame:
    """Yellow rows with the row id first, hex by default or 16 bytes, and last the file name and columns that are new."""
    row_id = row_id_binary(rows, YELLOW_BINARY_ID_FIELDS) if binary_id else row_id_text(rows, YELLOW_ROW_ID_FIELDS)
    return _keyed(rows, row_id, YELLOW_COLUMNS)


def keyed_green(rows: DataFrame, binary_id: bool = True) -> DataFrame:
    """Green rows with the row id first, 16 bytes by default or hex, and last the file name and columns that are new."""
    row_id = row_id_binary(rows, GREEN_BINARY_ID_FIELDS) if binary_id else row_id_text(rows, GREEN_ROW_ID_FIELDS)
    return _keyed(rows, row_id, GREEN_COLUMNS)


def keyed_trips(rows: DataFrame, service: str, binary_id: bool | None = None) -> DataFrame:
    """Rows of ``service`` with their pickup month and row id, by default in the service's usual form."""
    keyed, prefix = (keyed_yellow, "t") if service == "yellow" else (keyed_green, "l")
    return _with_month(keyed(rows) if binary_id is None else keyed(rows, binary_id), f"{prefix}pep_pickup_datetime")


def _target_schema(keyed: DataFrame, service: str):
    binary_id = isinstance(keyed.schema["unique_row_id"].dataType, BinaryType)
    return schemas.with_comments(keyed.schema, schemas.target_comments(service, binary_id))


def _with_month(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("pickup_month", month_start(F.col(ts_col)))


def load_month(spark: SparkSession, table: str, path: str, file_rows: DataFrame, kind: str = "yellow") -> None:
    """Load one monthly file's rows into the keyed table ``table`` stored at ``path``.

    The table is created when absent, with column descriptions and partitioned by pickup
    month.  The file's rows get their row id and are inserted when the id is not stored
    yet; rows repeated inside the file are all inserted, and a re-run inserts nothing.  A
    column that earlier files lacked is added to the table.
    """
    configure(spark)
    keyed = keyed_trips(file_rows, kind)
    create_table_if_absent(spark, table, _target_schema(keyed, kind), path, ["pickup_month"])
    _insert_new(spark, table, keyed, keyed)


def _insert_new(spark: SparkSession, table: str, keyed: DataFrame, source: DataFrame) -> None:
    """Insert the rows whose id isn't stored, comparing only with the pickup months of ``source``, which the
    rows are taken from by a longer plan."""
    months = [r[0] for r in source.select("pickup_month").distinct().collect()]
    month = F.col("pickup_month")
    touched = month.isin([m for m in months if m is not None])
    stored = spark.table(table).where(touched | month.isNull() if None in months else touched)
    new_rows = merge_insert_new(stored, keyed, ["unique_row_id", "pickup_month"])
    insert_widening(new_rows, table)


def backfill(spark: SparkSession, table: str, path: str, feed: DataFrame, service: str,
             first: str, last: str, binary_id: bool | None = None) -> None:
    """Load the months ``first``..``last`` of a feed in one job, with the result of loading
    them one by one in month order.

    A row id seen in several files keeps only the rows of its earliest file (all of them,
    repeats included), and ids already stored are skipped.  The earliest file per id is
    found with a grouped ``min``, combined on the map side, and joined back.
    """
    configure(spark)
    rows = select_monthly_files(feed, service, month_range(first, last))
    keyed = keyed_trips(rows, service, binary_id).withColumn("_file_month", file_month())
    first_file = keyed.groupBy("unique_row_id").agg(F.min("_file_month").alias("_file_month"))
    earliest = keyed.join(first_file, ["unique_row_id", "_file_month"], "left_semi").drop("_file_month")
    create_table_if_absent(spark, table, _target_schema(earliest, service), path, ["pickup_month"])
    _insert_new(spark, table, earliest, keyed)


def build_fact_incremental(spark: SparkSession, path: str, green: DataFrame, yellow: DataFrame,
                           zones: DataFrame, payments: DataFrame, months: list[str],
                           full_refresh: bool = False, lookback_months: int | None = None) -> DataFrame:
    """Maintain the trip fact month by month.

    The first run (or a full refresh) builds the table from all given months with one row
    per trip id.  Each later month keeps the fact rows strictly later than the stored
    maximum pickup time (one mark for both services) and upserts them on trip id.  With
    ``lookback_months`` it keeps those from that many months before the file's month on instead, so
    trips that arrive late are loaded whatever the latest stored pickup is.  Stored
    partitions (pickup month) outside the batch's months are not rewritten.
    """
    configure(spark)

    def facts(some: list[str]) -> DataFrame:
        rows = trip_facts_of(select_monthly_files(green, "green", some), select_monthly_files(yellow, "yellow", some), zones, payments)
        return _with_month(rows, "pickup_datetime")

    if full_refresh or not table_exists(spark, path):
        first = months if full_refresh else months[:1]
        overwrite_partitions(collapse_keys(facts(first), ["trip_id", "pickup_month"]), path, ["pickup_month"])
        raise_mark(spark, path, spark.read.parquet(path), "pickup_datetime", restart=True)
        months = [] if full_refresh else months[1:]
    for month in months:
        fresh = facts([month])
        if lookback_months is not None:
            first_day = F.add_months(F.lit(f"{month}-01").cast("date"), -lookback_months)
            fresh = fresh.where(F.col("pickup_datetime") >= first_day.cast("timestamp_ntz"))
        elif mark := stored_mark(spark, path, "pickup_datetime"):
            fresh = fresh.where(F.col("pickup_datetime") > F.lit(mark))
        raise_mark(spark, path, upsert_rows(spark, path, fresh, ["trip_id"], "pickup_month"), "pickup_datetime")
    return spark.read.option("mergeSchema", "true").parquet(path).drop("pickup_month")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of raw tables.


_raw = raw_table


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _file(feed: DataFrame, service: str, month: str) -> DataFrame:
    return select_monthly_files(feed, service, [month])


def yellow_june_july_load(spark: SparkSession, root: str) -> DataFrame:
    """Load yellow June 2019 into an empty keyed table, then July 2019."""
    feed = _raw(spark, root, "yellow_tripdata")
    base = run_dir(spark, "load_month")
    table = _table_name("yellow_tripdata")
    for month in ("2019-06", "2019-07"):
        load_month(spark, table, f"{base}/yellow_tripdata", _file(feed, "yellow", month), "yellow")
    return spark.table(table).select(*YELLOW_TARGET_COLUMNS)


def green_june_july_load(spark: SparkSession, root: str) -> DataFrame:
    """Load green June 2019 into an empty green table keyed by binary ids, then July 2019."""
    feed = _raw(spark, root, "green_tripdata")
    base = run_dir(spark, "load_month_binary")
    table = _table_name("green_tripdata")
    for month in ("2019-06", "2019-07"):
        load_month(spark, table, f"{base}/green_tripdata", _file(feed, "green", month), "green")
    return spark.table(table).select(*GREEN_TARGET_COLUMNS)


def backfilled_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Backfill yellow 2019-01..2020-12 into an empty keyed table in one job."""
    base = run_dir(spark, "backfill")
    table = _table_name("yellow_tripdata")
    backfill(spark, table, f"{base}/yellow_tripdata", _raw(spark, root, "yellow_tripdata"), "yellow",
             "2019-01", "2020-12")
    return spark.table(table).select(*YELLOW_TARGET_COLUMNS)


def backfilled_services(spark: SparkSession, root: str) -> DataFrame:
    """Backfill yellow and green 2019-01..2020-12 into a table each, both with 16-byte ids, and return the
    rows of both in common columns."""
    base, parts = run_dir(spark, "backfill_services"), []
    for service, columns, prefix in (("yellow", YELLOW_COLUMNS, "tpep"), ("green", GREEN_COLUMNS, "lpep")):
        name = f"{service}_tripdata"
        table = _table_name(name)
        backfill(spark, table, f"{base}/{name}", _raw(spark, root, name), service, "2019-01", "2020-12", binary_id=True)
        times = {f"{prefix}_pickup_datetime": "pickup_datetime", f"{prefix}_dropoff_datetime": "dropoff_datetime"}
        parts.append(spark.table(table).select(F.lit(service).alias("service_type"), "unique_row_id", "filename", *columns).withColumnsRenamed(times))
    columns = ["service_type", "unique_row_id", "filename", *(c.replace("lpep_", "") for c in GREEN_COLUMNS)]
    return parts[1].unionByName(parts[0], allowMissingColumns=True).select(*columns)


def staging_reloaded_with_july(spark: SparkSession, root: str) -> DataFrame:
    """Reload a staging table shaped like the yellow target with June, then with July 2019."""
    feed = _raw(spark, root, "yellow_tripdata")
    base = run_dir(spark, "reload_staging")
    target, staging = _table_name("yellow_tripdata"), _table_name("yellow_tripdata_staging")
    keyed = keyed_yellow(_file(feed, "yellow", "2019-06"))
    create_table_if_absent(spark, target, _target_schema(keyed, "yellow"), f"{base}/target")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {staging} LIKE {target} USING parquet LOCATION '{base}/staging'")
    for month in ("2019-06", "2019-07"):
        reload_staging(spark, keyed_yellow(_file(feed, "yellow", month)), staging, target)
    return spark.table(staging).select(*YELLOW_TARGET_COLUMNS)


def replaced_yellow_table(spark: SparkSession, root: str) -> DataFrame:
    """Store all yellow rows of 2019 and 2020 files as a table, twice: replaced, not doubled."""
    feed = _raw(spark, root, "yellow_tripdata")
    rows = select_monthly_files(feed, "yellow", month_range("2019-01", "2020-12")).select(*YELLOW_COLUMNS)
    path = f"{run_dir(spark, 'materialize')}/yellow_tripdata_2019_2020"
    materialize_table(rows, path)
    return materialize_table(rows, path)


def _first_half_2019(feed: DataFrame, service: str) -> DataFrame:
    return select_monthly_files(feed, service, month_range("2019-01", "2019-06"))


def merged_new_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Insert July 2019 yellow rows unseen in January-June 2019 (seven-field key)."""
    feed = _raw(spark, root, "yellow_tripdata")
    path = f"{run_dir(spark, 'merge_insert')}/yellow"
    append_rows(_with_month(_first_half_2019(feed, "yellow"), "tpep_pickup_datetime"), path, ["pickup_month"])
    batch = _with_month(_file(feed, "yellow", "2019-07"), "tpep_pickup_datetime")
    insert_new_rows(spark, path, batch, YELLOW_MERGE_KEY, "pickup_month")
    return spark.read.parquet(path).select(*YELLOW_COLUMNS, "filename")


def upserted_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Upsert July 2019 yellow rows into January-June 2019 on the seven-field key."""
    feed = _raw(spark, root, "yellow_tripdata")
    path = f"{run_dir(spark, 'merge_upsert')}/yellow"
    target = _with_month(_first_half_2019(feed, "yellow"), "tpep_pickup_datetime")
    upsert_rows(spark, path, target, YELLOW_MERGE_KEY, "pickup_month")
    batch = _with_month(_file(feed, "yellow", "2019-07"), "tpep_pickup_datetime")
    upsert_rows(spark, path, batch, YELLOW_MERGE_KEY, "pickup_month")
    return spark.read.parquet(path).select(*YELLOW_COLUMNS, "filename")


def trips_after_mark(spark: SparkSession, root: str) -> DataFrame:
    """Staged trips later than the latest pickup of the trips before July 2019."""
    source = staged_trips(_raw(spark, root, "green_tripdata"), _raw(spark, root, "yellow_tripdata"))
    target = source.where(F.col("pickup_datetime") < F.lit(dt.datetime(2019, 7, 1)))
    return after_high_water_mark(source, target, "pickup_datetime")


def widened_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Store January-June 2019 yellow rows without the congestion surcharge, append the
    later rows with it, and read the widened table."""
    feed = _raw(spark, root, "yellow_tripdata")
    path = f"{run_dir(spark, 'append_columns')}/yellow"
    append_rows(_first_half_2019(feed, "yellow").drop("congestion_surcharge"), path)
    append_rows(select_monthly_files(feed, "yellow", month_range("2019-07", "2020-12")), path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*YELLOW_COLUMNS, "filename")


def green_delete_insert(spark: SparkSession, root: str) -> DataFrame:
    """Replace January-June 2019 green rows sharing a pickup time with July 2019's rows."""
    feed = _raw(spark, root, "green_tripdata")
    path = f"{run_dir(spark, 'delete_insert')}/green"
    delete_insert_rows(spark, path, _with_month(_first_half_2019(feed, "green"), "lpep_pickup_datetime"),
                       "lpep_pickup_datetime", "pickup_month")
    batch = _with_month(_file(feed, "green", "2019-07"), "lpep_pickup_datetime")
    delete_insert_rows(spark, path, batch, "lpep_pickup_datetime", "pickup_month")
    return spark.read.parquet(path).select(*GREEN_COLUMNS, "filename")


def green_appended(spark: SparkSession, root: str) -> DataFrame:
    """Store green January 2019 rows and append February 2019's."""
    feed = _raw(spark, root, "green_tripdata")
    path = f"{run_dir(spark, 'append_rows')}/green"
    append_rows(_file(feed, "green", "2019-01"), path)
    append_rows(_file(feed, "green", "2019-02"), path)
    return spark.read.parquet(path).select(*GREEN_COLUMNS, "filename")


def green_periods(spark: SparkSession, root: str) -> DataFrame:
    """Write green 2020-03, then 2019-03, then 2020-03 again into a year/month store."""
    feed = _raw(spark, root, "green_tripdata")
    path = f"{run_dir(spark, 'period_parquet')}/green"
    for year, month in ((2020, 3), (2019, 3), (2020, 3)):
        rows = _file(feed, "green", f"{year:04d}-{month:02d}").select(*GREEN_COLUMNS)
        write_period_parquet(rows, path, year, month)
    return spark.read.parquet(path).select(*GREEN_COLUMNS, "year", "month")


def incremental_fact(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the trip fact month by month over 2019-01..2020-12."""
    path = f"{run_dir(spark, 'fact_incremental')}/fact_trips"
    return build_fact_incremental(
        spark, path, _raw(spark, root, "green_tripdata"), _raw(spark, root, "yellow_tripdata"),
        _raw(spark, root, "taxi_zones"), _raw(spark, root, "payment_type_lookup"),
        month_range("2019-01", "2020-12"),
    ).select(*schemas.names(schemas.FACT_TRIPS))


def fact_with_late_trips(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the trip fact month by month over 2019-01..2020-12, each run looking back three months."""
    path = f"{run_dir(spark, 'fact_lookback')}/fact_trips"
    return build_fact_incremental(
        spark, path, _raw(spark, root, "green_tripdata"), _raw(spark, root, "yellow_tripdata"),
        _raw(spark, root, "taxi_zones"), _raw(spark, root, "payment_type_lookup"),
        month_range("2019-01", "2020-12"), lookback_months=3,
    ).select(*schemas.names(schemas.FACT_TRIPS))


def fact_rows_behind_mark(spark: SparkSession, root: str) -> DataFrame:
    """Per file month (2019-01..2020-12) and service: the fact rows a month-by-month build
    with a strict high-water mark loads and the rows it skips as not later than the mark,
    with the mark in force before the month.  Computed in one pass over all months."""
    months = month_range("2019-01", "2020-12")
    green = select_monthly_files(_raw(spark, root, "green_tripdata"), "green", months)
    yellow = select_monthly_files(_raw(spark, root, "yellow_tripdata"), "yellow", months)
    facts = trip_facts_of(
        green.withColumn("file_month", file_month()), yellow.withColumn("file_month", file_month()),
        _raw(spark, root, "taxi_zones"), _raw(spark, root, "payment_type_lookup"), keep=("file_month",))
    judged = rows_behind_mark(facts, "file_month", "pickup_datetime")
    return judged.groupBy("file_month", "service_type").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.col("loaded")).alias("loaded_rows"),
        F.count_if(~F.col("loaded")).alias("skipped_rows"),
        F.max("mark_before").alias("mark_before"),
    )
