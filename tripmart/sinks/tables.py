"""Writing tables: replace, append, views, declared empty tables and partitioned layouts.

Tables are Parquet folders.  Partitioned tables are rewritten one partition at a time with
dynamic partition overwrite, so a job touches only the partitions its rows fall in.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.dates import trip_date


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds committed data.  A folder with nothing but what a stopped write left under
    names that start with ``_`` or ``.`` doesn't."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and any(
        not entry.getPath().getName().startswith(("_", ".")) for entry in fs.listStatus(hpath)
    )


@contextmanager
def open_partitions(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Let tasks that write a partitioned table keep up to ``most`` partitions open at once.

    Otherwise each task sorts its rows by partition before it writes the first one, which takes memory, and disk
    beyond that, for all of them.  A task that meets more partitions sorts only the rows still left."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    previous = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def materialize_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or replace the table at ``path`` from ``df`` and return the stored table.

    ``df`` must not read ``path`` itself; stage such a result elsewhere first.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Name the SQL ``query`` as a view that stores no data.

    Every read of the view plans the query again and lists the files of its source again, so rows
    added to the source since appear.  A view made from a DataFrame would keep the first list.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return spark.table(name)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None, gather: bool = True) -> None:
    """Insert ``df`` into the table at ``path``, leaving existing rows alone.

    ``gather`` brings the rows of a partition together first, as in :func:`overwrite_partitions`."""
    if partition_by:
        rows = df.hint("rebalance", *partition_by) if gather else df
        with open_partitions(df.sparkSession):
            rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], gather: bool = True) -> None:
    """Replace exactly the partitions of ``path`` that ``df`` has rows for.

    Other partitions keep their files.  A partition that should become empty receives no
    rows and is therefore left alone; callers empty such partitions explicitly.  The
    ``rebalance`` hint groups rows by partition so each partition is written by few tasks,
    while adaptive execution still splits a partition that is too large.  Without ``gather`` no row is
    shuffled, for rows that lie together already: every task writes a file to each partition it meets.
    """
    rows = df.hint("rebalance", *partition_by) if gather else df
    with open_partitions(df.sparkSession):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _ddl_column(f) -> str:
    comment = (f.metadata or {}).get("comment")
    text = f"`{f.name}` {f.dataType.simpleString()}"
    if comment:
        text += " COMMENT '" + comment.replace("'", "\\'") + "'"
    return text


def create_table_if_absent(spark: SparkSession, name: str, schema: StructType, path: str,
                           partition_by: list[str] | None = None) -> None:
    """Declare an empty typed Parquet table ``name`` at ``path`` unless it already exists.

    Column descriptions travel as ``comment`` metadata of ``schema``.  A database part of
    ``name`` is created first.  Rows already stored at ``path`` belong to the table: when the catalog
    doesn't know the table (a new session's own catalog, for one), their partitions are found again.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    cols = ", ".join(_ddl_column(f) for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    known = spark.catalog.tableExists(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet{parts} LOCATION '{path}'")
    if partition_by and not known and table_exists(spark, path):
        spark.sql(f"MSCK REPAIR TABLE {name}")


def insert_widening(df: DataFrame, name: str) -> None:
    """Insert rows into the table ``name`` by column name.

    Columns that the table lacks are added to it first, with their descriptions, and read NULL in its older
    rows; columns that ``df`` lacks are NULL in the new ones."""
    spark = df.sparkSession
    known = {c.lower() for c in spark.table(name).columns}
    new = [f for f in df.schema.fields if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(map(_ddl_column, new))})")
    given = {c.lower() for c in df.columns}
    rows = df.select(*[
        F.col(f.name) if f.name.lower() in given else F.lit(None).cast(f.dataType).alias(f.name) for f in spark.table(name).schema.fields
    ])
    rows.write.insertInto(name)


def reload_staging(spark: SparkSession, batch: DataFrame, staging: str, like: str) -> DataFrame:
    """Make ``staging`` a table shaped like ``like``, empty it and load ``batch`` into it.

    The load is a static overwrite of the whole table, whatever the session's partition
    overwrite mode, so nothing of an earlier batch remains; the batch's columns are matched
    to the target's by name.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {staging} LIKE {like} USING parquet")
    target_cols = spark.table(like).columns
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "static")
    try:
        batch.select(*target_cols).write.insertInto(staging, overwrite=True)
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
    return spark.table(staging)


def write_partitioned(df: DataFrame, path: str, ts_col: str, grain: str = "day",
                      date_col: str = "pickup_date") -> DataFrame:
    """Store ``df`` partitioned by the date (or month start) of ``ts_col``.

    Rows are rebalanced by the date so each date's rows are written by few tasks: few files
    per partition instead of one per task and partition, with oversized dates still split.
    """
    key = trip_date(F.col(ts_col)) if grain == "day" else F.trunc(F.to_date(F.col(ts_col)), "month")
    keyed = df.withColumn(date_col, key)
    keyed.hint("rebalance", date_col).write.mode("overwrite").partitionBy(date_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered(df: DataFrame, path: str, ts_col: str, cluster_by: list[str],
                    date_col: str = "pickup_date") -> DataFrame:
    """Store ``df`` partitioned by pickup date and sorted by ``cluster_by`` within each
    partition, so Parquet min/max statistics let filters on those columns skip row groups.

    Rows are rebalanced by date (a date too large for one task is split, each piece written
    as its own sorted file) and sorted by date and the cluster columns within each task.
    """
    keyed = df.withColumn(date_col, trip_date(F.col(ts_col)))
    (
        keyed.hint("rebalance", date_col)
        .sortWithinPartitions(date_col, *cluster_by)
        .write.mode("overwrite")
        .partitionBy(date_col)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def partition_stats(df: DataFrame, table_name: str, date_col: str = "pickup_date") -> DataFrame:
    """Rows per date partition of a date-partitioned table, largest first.

    ``partition_id`` is the date as ``YYYYMMDD``.  Counting by the partition column is
    answered from the partition values and Parquet footers, without reading row data.
    """
    return (
        df.groupBy(date_col)
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.date_format(F.col(date_col), "yyyyMMdd").alias("partition_id"),
            "total_rows",
        )
        .orderBy(F.col("total_rows").desc())
    )


def write_period_parquet(df: DataFrame, path: str, year: int, month: int) -> None:
    """Write one month of rows with constant ``year`` and ``month`` columns into a store
    partitioned by both, replacing only that period."""
    stamped = df.withColumn("year", F.lit(int(year))).withColumn("month", F.lit(int(month)))
    overwrite_partitions(stamped, path, ["year", "month"])
