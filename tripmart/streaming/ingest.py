"""Streaming ingestion of monthly files as they arrive.

A file-source stream picks up new monthly CSV files in a folder; each micro-batch goes
through the insert-only merge of the monthly loads.  Progress lives in the checkpoint, so a
stopped job resumes with the files it has not committed, and ``availableNow`` makes one run
process what is present and stop.

Every micro-batch writes to a partition of its own, named after the stream and the batch.  A
batch that was stopped half-way is repeated by the stream: it then replaces that partition and
compares itself only with the others, so neither its rows nor their repeats get lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart import schemas
from tripmart.functions.dates import month_start
from tripmart.functions.keys import GREEN_ROW_ID_FIELDS, YELLOW_ROW_ID_FIELDS, row_id_text
from tripmart.operators.incremental import merge_insert_new, set_apart
from tripmart.sinks.tables import open_partitions, table_exists
from tripmart.sources.csv import TIME_FORMAT
from tripmart.sources.files import file_month

ROW_ID_FIELDS = {"yellow": YELLOW_ROW_ID_FIELDS, "green": GREEN_ROW_ID_FIELDS}


def earliest_file_rows(batch: DataFrame) -> DataFrame:
    """Rows of each row id's earliest file within the batch (all of them, repeats kept)."""
    keyed = batch.withColumn("_file_month", file_month())
    first = keyed.groupBy("unique_row_id").agg(F.min("_file_month").alias("_file_month"))
    return keyed.join(first, ["unique_row_id", "_file_month"], "left_semi").drop("_file_month")


def merge_batch(batch: DataFrame, path: str, name: str, service: str) -> None:
    """Insert the rows of ``batch`` whose id no other batch stored, as the batch ``name``.

    Whatever an earlier attempt at this batch left behind is replaced.  The stored table is
    partitioned by batch and pickup month; a row id includes the pickup time, so only the months the
    batch's pickups fall in are compared.
    """
    spark = batch.sparkSession
    pickup = schemas.PICKUP_COLUMN[service]
    keyed = batch.select(row_id_text(batch, ROW_ID_FIELDS[service]).alias("unique_row_id"), *batch.columns)
    keyed = schemas.described(keyed, schemas.target_comments(service)).withColumn("pickup_month", month_start(F.col(pickup)))
    stored = None
    if table_exists(spark, path):
        months = [row[0] for row in batch.select(month_start(F.col(pickup))).distinct().collect()]
        touched = F.col("pickup_month").isin([m for m in months if m is not None])
        layout = StructType([*keyed.schema]).add("load_batch", "string")
        stored = spark.read.schema(layout).parquet(path).where(F.col("load_batch") != name)
        stored = stored.where(touched | F.col("pickup_month").isNull() if None in months else touched)
    rows, repeated, stored = set_apart(keyed, ["unique_row_id"], stored)
    repeated = earliest_file_rows(repeated)
    if stored is not None:
        repeated = merge_insert_new(stored, repeated, ["unique_row_id", "pickup_month"])
    with open_partitions(spark):
        rows.unionByName(repeated).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("pickup_month").parquet(f"{path}/load_batch={name}")


def arriving_files(spark: SparkSession, source_dir: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The monthly CSV files under ``source_dir`` as a stream of rows, in arrival order, with the ``filename`` of each.

    ``max_files_per_trigger`` bounds a micro-batch.  A file whose header names other columns, or another order, fails.
    """
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = (
        spark.readStream.schema(target)
        .option("header", True)
        .option("columnPruning", False)
        .option("enforceSchema", False)
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir).withColumn("filename", F.col("_metadata.file_name"))


def start_load(stream: DataFrame, load: Callable[[DataFrame, str], None], checkpoint: str) -> StreamingQuery:
    """Start to ``load`` every batch of ``stream`` that is present and not loaded before; the query then ends.

    ``load`` also gets the batch's name, which stays the same when a stopped batch is repeated."""

    def named(batch: DataFrame, number: int) -> None:
        # The id is kept in the checkpoint, so it stays the same when the stream is started again.
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        load(batch, f"{stream_id}-{number}")

    return stream.writeStream.foreachBatch(named).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def ingest_new_files(spark: SparkSession, source_dir: str, path: str, schema: StructType | str,
                     checkpoint: str, max_files_per_trigger: int | None = None, service: str = "yellow") -> None:
    """Load every monthly CSV file of ``service`` under ``source_dir`` not loaded before into the
    keyed table at ``path``, then stop.

    Within a batch, a row id present in several files keeps its earliest file's rows, as a
    month-by-month load would.
    """
    stream = arriving_files(spark, source_dir, schema, max_files_per_trigger)
    start_load(stream, lambda batch, name: merge_batch(batch, path, name, service), checkpoint).awaitTermination()
