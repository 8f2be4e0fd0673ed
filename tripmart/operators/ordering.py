"""Ordering and sampling for reports and inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, col: str) -> DataFrame:
    """Rows ordered by ``col`` descending (a global range-partitioned sort)."""
    return df.orderBy(F.col(col).desc())


def preview(df: DataFrame, n: int = 100, columns: list[str] | None = None) -> DataFrame:
    """Any ``n`` rows, for inspection; Spark stops scanning once it has them."""
    out = df.select(*columns) if columns else df
    return out.limit(n)
