"""Table layouts for yellow trips and what each layout costs a query.

The same two vendor queries run over a plain copy, a copy partitioned by pickup date, and a
partitioned copy ordered by vendor inside each partition.  Partitioning lets a date filter
skip whole partitions; ordering lets Parquet min/max statistics skip row groups on vendor.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.aggregates import count_vendor_trips, distinct_vendors
from tripmart.plans.trip_filters import JUNE_2019, VENDOR_ONE_RANGE
from tripmart.session import run_dir
from tripmart.sinks.tables import materialize_table, partition_stats, write_clustered, write_partitioned
from tripmart.plans.inputs import raw_table

YELLOW_BY_DAY_SQL = "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_tripdata"

PARTITION_SIZES_SQL = """
SELECT 'yellow_trips_partitioned' AS table_name, strftime(CAST(tpep_pickup_datetime AS DATE), '%Y%m%d') AS partition_id,
       CAST(COUNT(*) AS BIGINT) AS total_rows
FROM yellow_tripdata GROUP BY 2
"""


def _yellow(spark: SparkSession, root: str) -> DataFrame:
    return raw_table(spark, root, "yellow_tripdata")


def yellow_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Store yellow trips partitioned by pickup date and read the table back."""
    return write_partitioned(_yellow(spark, root), f"{run_dir(spark, 'by_day')}/yellow_trips_partitioned",
                             "tpep_pickup_datetime")


def yellow_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Store yellow trips partitioned by pickup date and ordered by vendor, and read back."""
    return write_clustered(_yellow(spark, root), f"{run_dir(spark, 'clustered')}/yellow_trips_clustered",
                           "tpep_pickup_datetime", ["VendorID"])


def yellow_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per partition of the day-partitioned yellow table, largest first."""
    return partition_stats(yellow_by_day(spark, root), "yellow_trips_partitioned")


def _scan_metrics(df: DataFrame) -> dict:
    """Files and bytes the file scans of ``df``'s last execution read, from its SQL metrics.

    These are the figures Spark reports per scan node ("number of files read", "size of
    files read"); they are read from the executed plan after ``df`` has run.
    """
    totals = {"files_read": 0, "bytes_read": 0, "partitions_read": 0}
    plan = df._jdf.queryExecution().executedPlan()

    def visit(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            visit(node.executedPlan())
            return
        if hasattr(node, "plan") and "QueryStage" in name:
            visit(node.plan())
            return
        if name.startswith("Scan "):
            metrics = node.metrics()
            for key, out in (("numFiles", "files_read"), ("filesSize", "bytes_read"),
                             ("numPartitions", "partitions_read")):
                if metrics.contains(key):
                    totals[out] += int(metrics.apply(key).value())
        children = node.children()
        for i in range(children.size()):
            visit(children.apply(i))

    visit(plan)
    return totals


def layout_scan_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Run the June-2019 vendor list and the vendor-1 trip count over three stored copies of
    yellow trips (plain, partitioned by pickup date, partitioned and ordered by vendor) and
    report per query and layout the files, partitions and bytes read and the wall time."""
    yellow = _yellow(spark, root)
    base = run_dir(spark, "layouts")
    plain = materialize_table(yellow, f"{base}/plain")
    by_day = write_partitioned(yellow, f"{base}/by_day", "tpep_pickup_datetime")
    clustered = write_clustered(yellow, f"{base}/clustered", "tpep_pickup_datetime", ["VendorID"])
    rows = []
    for layout, table, date_col in (("plain", plain, None), ("partitioned", by_day, "pickup_date"),
                                    ("clustered", clustered, "pickup_date")):
        queries = {
            "distinct_vendors_june_2019": distinct_vendors(
                table, "tpep_pickup_datetime", *JUNE_2019, date_col=date_col),
            "vendor_1_trips": count_vendor_trips(
                table, "tpep_pickup_datetime", 1, *VENDOR_ONE_RANGE, date_col=date_col),
        }
        for query, df in queries.items():
            started = time.perf_counter()
            result_rows = len(df.collect())
            seconds = time.perf_counter() - started
            m = _scan_metrics(df)
            rows.append((query, layout, m["files_read"], m["partitions_read"], m["bytes_read"],
                         result_rows, round(seconds, 3)))
    return spark.createDataFrame(
        rows,
        "query string, layout string, files_read bigint, partitions_read bigint, bytes_read bigint, "
        "result_rows bigint, seconds double",
    )
