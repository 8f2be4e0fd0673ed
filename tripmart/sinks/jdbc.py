"""Loading tables into a database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 100_000,
               column_types: str | None = None, properties: dict | None = None) -> None:
    """Replace database table ``table`` with ``df``.

    Each executor task opens its own connection and inserts its partition in batches of
    ``batch_size`` rows; ``column_types`` gives SQL types for chosen columns
    (e.g. ``"LocationID INTEGER"``).  The database must be reachable from every executor.
    """
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read database table ``table``."""
    return spark.read.jdbc(url, table, properties=properties or {})
