"""Reading the raw tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import configure
from tripmart.sources.tables import read_table


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Raw table ``name`` of folder ``root``, with the session configured."""
    return read_table(configure(spark), root, name)
