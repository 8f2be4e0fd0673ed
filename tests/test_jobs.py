"""Each job with expected-result SQL against that SQL, over the sf0.001 tables."""

import pytest

import oracle
from tripmart.plans import checks, daily_report, layouts, monthly_loads, star_schema, trip_columns, trip_filters, trip_reports

JOBS = [
    (trip_reports.revenue_year_on_year, trip_reports.REVENUE_YEAR_ON_YEAR_SQL),
    (trip_reports.route_travel_times, trip_reports.ROUTE_TRAVEL_TIMES_SQL),
    (star_schema.vendor_names, star_schema.VENDOR_NAMES_SQL),
    (star_schema.staged_green_trips, star_schema.STAGED_GREEN_SQL),
    (star_schema.staged_yellow_trips, star_schema.STAGED_YELLOW_SQL),
    (star_schema.dispatched_fhv_trips, star_schema.STAGED_FHV_SQL),
    (star_schema.unioned_trips, star_schema.UNIONED_TRIPS_SQL),
    (star_schema.trip_keys, star_schema.TRIP_KEYS_SQL),
    (star_schema.keyed_trips, star_schema.KEYED_TRIPS_SQL),
    (star_schema.trip_facts, star_schema.TRIP_FACTS_SQL),
    (star_schema.location_dimension, star_schema.LOCATION_DIMENSION_SQL),
    (star_schema.vendor_dimension, star_schema.VENDOR_DIMENSION_SQL),
    (star_schema.revenue_by_zone_month, star_schema.MONTHLY_REVENUE_SQL),
    (star_schema.star_schema_revenue, star_schema.MONTHLY_REVENUE_SQL),
    (star_schema.green_staging_view, star_schema.STAGED_GREEN_SQL),
    (trip_columns.payment_defaults, trip_columns.PAYMENT_DEFAULTS_SQL),
    (trip_columns.pickup_months, trip_columns.PICKUP_MONTHS_SQL),
    (trip_columns.pickup_dates, trip_columns.PICKUP_DATES_SQL),
    (trip_columns.parsed_fhv_times, trip_columns.PARSED_FHV_TIMES_SQL),
    (trip_columns.strictly_typed_yellow, trip_columns.STRICT_CAST_TRIPS_SQL),
    (trip_columns.trip_durations, trip_columns.TRIP_DURATIONS_SQL),
    (trip_columns.yellow_row_ids, trip_columns.YELLOW_ROW_IDS_SQL),
    (trip_columns.green_binary_ids, trip_columns.GREEN_BINARY_IDS_SQL),
    (trip_filters.march_2019_trips, trip_filters.MARCH_2019_TRIPS_SQL),
    (trip_filters.june_2019_trips, trip_filters.JUNE_2019_TRIPS_SQL),
    (trip_filters.vendor_one_trips, trip_filters.VENDOR_ONE_TRIPS_SQL),
    (trip_filters.june_2019_vendors, trip_filters.JUNE_2019_VENDORS_SQL),
    (trip_filters.vendor_one_trip_count, trip_filters.VENDOR_ONE_TRIP_COUNT_SQL),
    (trip_filters.all_yellow_trips, trip_filters.ALL_YELLOW_SQL),
    (checks.missing_vendor_rows, checks.MISSING_VENDOR_SQL),
    (checks.repeated_trip_ids, checks.REPEATED_TRIP_IDS_SQL),
    (checks.unlisted_payment_codes, checks.UNLISTED_PAYMENT_CODES_SQL),
    (checks.orphan_pickup_zones, checks.ORPHAN_PICKUP_ZONES_SQL),
    (checks.repeated_yellow_trips, checks.REPEATED_YELLOW_TRIPS_SQL),
    (checks.negative_fares, checks.NEGATIVE_FARES_SQL),
    (checks.green_pickups_out_of_range, checks.GREEN_OUT_OF_RANGE_SQL),
    (checks.dropoff_before_pickup, checks.DROPOFF_BEFORE_PICKUP_SQL),
    (checks.staged_yellow_contract, checks.STAGED_YELLOW_CONTRACT_SQL),
    (checks.fact_test_summary, checks.FACT_TEST_SUMMARY_SQL),
    (daily_report.fhv_with_parsed_pickups, daily_report.PARSED_FHV_PICKUPS_SQL),
    (daily_report.payment_named_trips, daily_report.PAYMENT_NAMED_TRIPS_SQL),
    (daily_report.deduplicated_trips, daily_report.DEDUPLICATED_TRIPS_SQL),
    (daily_report.june_2019_daily_report, daily_report.JUNE_2019_REPORT_SQL),
    (daily_report.daily_report, daily_report.DAILY_REPORT_SQL),
    (daily_report.report_key_violations, daily_report.REPORT_KEY_VIOLATIONS_SQL),
    (daily_report.loaded_row_counts, daily_report.LOADED_ROW_COUNTS_SQL),
    (daily_report.report_with_replaced_march_2020, daily_report.REPLACED_MARCH_2020_SQL),
    (monthly_loads.yellow_june_july_load, monthly_loads.LOADED_JUNE_JULY_SQL),
    (monthly_loads.green_june_july_load, monthly_loads.LOADED_GREEN_JUNE_JULY_SQL),
    (monthly_loads.backfilled_yellow, monthly_loads.BACKFILLED_YELLOW_SQL),
    (monthly_loads.staging_reloaded_with_july, monthly_loads.STAGED_JULY_SQL),
    (monthly_loads.replaced_yellow_table, monthly_loads.REPLACED_YELLOW_TABLE_SQL),
    (monthly_loads.merged_new_yellow, monthly_loads.MERGED_NEW_YELLOW_SQL),
    (monthly_loads.trips_after_mark, monthly_loads.TRIPS_AFTER_MARK_SQL),
    (monthly_loads.widened_yellow, monthly_loads.WIDENED_YELLOW_SQL),
    (monthly_loads.green_delete_insert, monthly_loads.GREEN_DELETE_INSERT_SQL),
    (monthly_loads.green_appended, monthly_loads.GREEN_APPENDED_SQL),
    (monthly_loads.green_periods, monthly_loads.GREEN_PERIODS_SQL),
    (layouts.yellow_by_day, layouts.YELLOW_BY_DAY_SQL),
    (layouts.yellow_partition_sizes, layouts.PARTITION_SIZES_SQL),
    (monthly_loads.fact_rows_behind_mark, monthly_loads.FACT_ROWS_BEHIND_MARK_SQL),
    (daily_report.daily_report_reconciliation, daily_report.RECONCILED_REPORT_SQL),
]


@pytest.fixture(scope="module")
def con(tables):
    return oracle.duck(tables)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_expected_sql(spark, con, tables, job, sql):
    ok, message = oracle.compare(job(spark, tables), con, sql)
    assert ok, message


def test_upsert_keeps_one_row_per_key_with_batch_rows_winning(spark, con, tables):
    got = monthly_loads.upserted_yellow(spark, tables)
    key = monthly_loads.YELLOW_MERGE_KEY
    assert got.groupBy(*key).count().where("count > 1").count() == 0
    keys_sql = (f"SELECT DISTINCT {', '.join(key)} FROM yellow_tripdata WHERE filename BETWEEN "
                "'yellow_tripdata_2019-01' AND 'yellow_tripdata_2019-07~'")
    ok, message = oracle.compare(got.select(*key), con, keys_sql)
    assert ok, message
    july = con.execute(
        "SELECT COUNT(*) FROM (SELECT DISTINCT " + ", ".join(key)
        + " FROM yellow_tripdata WHERE filename = 'yellow_tripdata_2019-07.csv')").fetchone()[0]
    assert got.where("filename = 'yellow_tripdata_2019-07.csv'").count() == july


def test_incremental_fact_equals_month_by_month_rule(spark, con, tables):
    got = monthly_loads.incremental_fact(spark, tables)
    assert got.groupBy("trip_id").count().where("count > 1").count() == 0
    expected, mark = {}, None
    for month in [f"{y}-{m:02d}" for y in (2019, 2020) for m in range(1, 13)]:
        sql = star_schema.TRIP_FACTS_SQL.replace(
            "FROM green_tripdata", f"FROM green_tripdata WHERE filename LIKE '%{month}%' AND").replace(
            "FROM yellow_tripdata", f"FROM yellow_tripdata WHERE filename LIKE '%{month}%' AND").replace(
            "AND\nWHERE", "AND")
        rows = con.execute(f"SELECT trip_id, pickup_datetime FROM ({sql})").fetchall()
        if expected:
            rows = [r for r in rows if r[1] > mark]
        expected.update(dict(rows))
        if expected:
            mark = max(expected.values())
    assert sorted(r.trip_id for r in got.select("trip_id").collect()) == sorted(expected)
    # The one-pass marks agree with the month-by-month build.
    from pyspark.sql import functions as F
    from tripmart.operators.incremental import rows_behind_mark
    from tripmart.sources.files import file_month, month_range, select_monthly_files
    months = month_range("2019-01", "2020-12")
    raw = {s: spark.read.parquet(f"{tables}/{s}_tripdata.parquet") for s in ("green", "yellow")}
    facts = star_schema.trip_facts_of(
        select_monthly_files(raw["green"], "green", months).withColumn("file_month", file_month()),
        select_monthly_files(raw["yellow"], "yellow", months).withColumn("file_month", file_month()),
        spark.read.parquet(f"{tables}/taxi_zones.parquet"),
        spark.read.parquet(f"{tables}/payment_type_lookup.parquet"), keep=("file_month",))
    loaded = rows_behind_mark(facts, "file_month", "pickup_datetime").where(F.col("loaded"))
    assert sorted(r[0] for r in loaded.select("trip_id").distinct().collect()) == sorted(expected)
