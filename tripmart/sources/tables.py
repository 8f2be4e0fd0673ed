"""Reading stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the stored table ``name`` of folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """Read a named source or an earlier model in full: a catalog table or view when
    ``root`` is None, else the Parquet table ``name`` in ``root``."""
    if root is None:
        return spark.table(name)
    return read_table(spark, root, name)


def inline_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A table from literal rows, NULL allowed, typed by a DDL schema."""
    return spark.createDataFrame(rows, schema)
