"""Trips and revenue per pickup zone and hour, kept up to date while monthly files arrive.

Files may hold trips that earlier ones held already, however old.  Each batch therefore keeps the trips that no other
batch has, in a partition of its own, and beside them what they add to each zone and hour.  The report is the sum of
these additions.  A batch that was stopped is repeated whole and replaces what it left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart import schemas
from tripmart.functions.dates import month_start
from tripmart.operators.incremental import merge_insert_new, set_apart
from tripmart.sinks.tables import open_partitions, table_exists
from tripmart.streaming.ingest import arriving_files, start_load

_GROUP = ["pickup_location_id", "pickup_hour"]
_ADDED = "pickup_location_id bigint, pickup_hour timestamp_ntz, trips bigint, revenue decimal(28,2), service_type string"


def add_batch(batch: DataFrame, path: str, name: str, service: str) -> None:
    """Add the trips of ``batch`` that no other batch brought to the demand of ``service``, as the batch ``name``.

    Rows that agree in all columns but the file name, NULL equal to NULL, are one trip.  Only stored trips of the
    same pickup months are compared.
    """
    spark, pickup = batch.sparkSession, schemas.PICKUP_COLUMN[service]
    trips = batch.drop("filename").withColumn("pickup_month", month_start(F.col(pickup)))
    seen, part = f"{path}/trips/service_type={service}", f"load_batch={name}"
    stored = None
    if table_exists(spark, seen):
        months = [row[0] for row in trips.select("pickup_month").distinct().collect()]
        month = F.col("pickup_month")
        touched = month.isin([m for m in months if m is not None]) | (month.isNull() & F.lit(None in months))
        stored = spark.read.schema(StructType([*trips.schema]).add("load_batch", "string")).parquet(seen)
        stored = stored.where(touched & (F.col("load_batch") != name))
    new, repeated, stored = set_apart(trips, trips.columns, stored)
    repeated = repeated.dropDuplicates()
    if stored is not None:
        repeated = merge_insert_new(stored, repeated, trips.columns)
    with open_partitions(spark):
        new.unionByName(repeated).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("pickup_month").parquet(f"{seen}/{part}")
    added = spark.read.schema(trips.schema).parquet(f"{seen}/{part}").groupBy(
        F.col("PULocationID").cast("bigint").alias("pickup_location_id"), F.date_trunc("hour", pickup).cast("timestamp_ntz").alias("pickup_hour")
    ).agg(F.count("*").alias("trips"), F.sum(F.col("total_amount").cast("decimal(18,2)")).cast("decimal(28,2)").alias("revenue"))
    added.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/added/service_type={service}/{part}")


def start_hourly_demand(spark: SparkSession, source_dir: str, path: str, schema: StructType | str, checkpoint: str,
                        service: str) -> StreamingQuery:
    """Start to add every monthly CSV file of ``service`` not added before, one at a time; the query then ends.

    Streams of different services can run at once into the same ``path``."""
    stream = arriving_files(spark, source_dir, schema, max_files_per_trigger=1)
    return start_load(stream, lambda batch, name: add_batch(batch, path, name, service), checkpoint)


def hourly_demand(spark: SparkSession, path: str) -> DataFrame:
    """Trips and revenue per service, pickup location and hour, over all files added so far.

    Trips without a location are a group of their own; revenue is NULL where no trip has an amount."""
    added = spark.read.schema(f"{_ADDED}, load_batch string").parquet(f"{path}/added")
    return added.groupBy("service_type", *_GROUP).agg(F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))
