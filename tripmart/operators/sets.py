"""Concatenation of trip frames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_trips(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """All staged green and yellow rows, duplicates kept, columns matched by name."""
    return green.unionByName(yellow)


def union_services(frames: list[DataFrame]) -> DataFrame:
    """Concatenate conformed services by column name; at least one frame is required."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_services needs at least one conformed service")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
