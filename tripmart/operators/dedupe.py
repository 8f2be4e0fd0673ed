"""Removing repeated trips.

Trips have no natural key, so a logical trip is a tuple of fields (NULL equal to NULL).  The
survivor of each tuple is chosen with an aggregate rather than a window: a hash aggregate
combines rows on each map task before the shuffle, so a key held by a third of all rows
still reaches the reducer as one partial row per task, where a window would sort the whole
group inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.sql import quote


def dedupe(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per distinct ``keys`` tuple: the row that sorts first by ``order_by``
    (ascending, NULL first), with every other column from that same row.

    ``order_by`` should identify a row within its key for a deterministic survivor; when it
    does not, the remaining columns break the tie.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = order_by + rest
    survivor = F.expr(f"min(struct({', '.join(quote(c) for c in fields)}))").alias("_survivor")
    picked = df.groupBy(*keys).agg(survivor)
    return picked.selectExpr(*[quote(k) for k in keys], "_survivor.*").select(*df.columns)


# Fields that identify one logical trip in the daily-report staging step.
TRIP_IDENTITY = ["pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Keep one row per logical trip across services: the member with the smallest taxi
    type, then the smallest payment name (NULL first)."""
    return dedupe(trips, TRIP_IDENTITY, ["taxi_type", "payment_type_name"])
