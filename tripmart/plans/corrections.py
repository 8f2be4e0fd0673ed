"""Applying re-issued monthly files to a stored trip fact and its revenue report.

The fact is stored by source file and pickup month.  A re-issue therefore replaces the folder of its file and
touches no other, and the report's months are computed again from those months' folders alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.functions.dates import month_start
from tripmart.operators.aggregates import monthly_revenue
from tripmart.operators.incremental import replace_partitions
from tripmart.session import run_dir
from tripmart.sinks.tables import materialize_table

_GROUP = ["pickup_zone", "revenue_month", "service_type"]
_FIGURES = {"trips": "total_monthly_trips", "revenue": "revenue_monthly_total_amount"}


def _by_file(facts: DataFrame) -> DataFrame:
    return facts.select(*schemas.names(schemas.FACT_TRIPS), "filename", month_start("pickup_datetime").alias("pickup_month"))


def store_facts_by_file(facts: DataFrame, fact_path: str, report_path: str) -> None:
    """Store trip facts (with the ``filename`` each came from) and the monthly revenue report over them."""
    stored = materialize_table(_by_file(facts).hint("rebalance", "filename", "pickup_month"), fact_path, ["filename", "pickup_month"])
    materialize_table(monthly_revenue(stored).hint("rebalance", "revenue_month"), report_path, ["revenue_month"])


def changed_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of two revenue reports whose trips or revenue differ; a missing group has 0 trips and NULL revenue."""
    sides = [
        report.select(*_GROUP, *(F.col(column).alias(f"{figure}_{side}") for figure, column in _FIGURES.items()))
        for side, report in (("before", before), ("after", after))
    ]
    both = sides[0].join(sides[1], _GROUP, "full").fillna(0, ["trips_before", "trips_after"])
    changed = both.where("trips_before <> trips_after OR revenue_before IS DISTINCT FROM revenue_after")
    return changed.select(*_GROUP, "trips_before", "trips_after", "revenue_before", "revenue_after")


def apply_corrected_files(spark: SparkSession, fact_path: str, report_path: str, facts: DataFrame, files: list[str]) -> DataFrame:
    """Replace the trips of ``files`` by ``facts``, correct the report, and return the figures that changed.

    ``facts`` holds the trip facts of the re-issued files, with ``filename``; a file without rows in it loses all
    its trips.  Trips of other files stay, even equal ones.  The report is corrected first and the fact after it, so a
    run that was stopped at any moment can be repeated: the months to correct are still found in the fact.  Applying
    the same files again changes nothing.
    """
    base = run_dir(spark, "corrected_files")
    new = materialize_table(_by_file(facts.where(F.col("filename").isin(files))), f"{base}/facts")
    stored, report = spark.read.parquet(fact_path), spark.read.parquet(report_path)
    old = stored.where(F.col("filename").isin(files))
    # As many as there are months, whatever the number of trips.
    months = [row[0] for row in old.select("pickup_month").union(new.select("pickup_month")).distinct().collect()]
    kept = stored.where(~F.col("filename").isin(files) & F.col("pickup_month").isin(months))
    corrected = materialize_table(monthly_revenue(kept.unionByName(new)), f"{base}/report")
    changes = materialize_table(changed_figures(report.where(F.col("revenue_month").isin(months)), corrected), f"{base}/changes")
    replace_partitions(corrected, report_path, "revenue_month", months)
    for name in files:
        rows = new.where(F.col("filename") == name).drop("filename").hint("rebalance", "pickup_month")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("pickup_month").parquet(f"{fact_path}/filename={name}")
    return changes
