"""Small lookup tables loaded from CSV: zones and payment codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.operators import quality
from tripmart.sinks.tables import materialize_table

ZONES = "LocationID int, Borough string, Zone string, service_zone string"
PAYMENT_CODES = "payment_type_id bigint, payment_type_name string"


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a quoted lookup CSV with a header.  Empty fields are NULL; text such as 'N/A'
    or 'NA' stays text, and case and spaces are kept."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_seed(spark: SparkSession, path: str, table_path: str, schema: StructType | str = ZONES,
              key: list[str] | None = None) -> DataFrame:
    """Load a lookup CSV and replace the stored copy at ``table_path``.

    With ``key``, the lookup must have no NULL or repeated keys; otherwise nothing is
    written and the load fails.
    """
    lookup = read_lookup_csv(spark, path, schema)
    if key:
        bad = quality.check_primary_key(lookup, key)
        if not bad.isEmpty():
            raise ValueError(f"lookup key {key} has NULL or repeated values")
    return materialize_table(lookup.coalesce(1), table_path)


def load_with_row_index(df: DataFrame, order_by: list[str], index_col: str = "index") -> DataFrame:
    """Add a leading 0-based row index in ``order_by`` order.

    Numbering needs one ordered pass; it is meant for lookup-sized tables only.
    """
    window = Window.orderBy(*order_by)
    indexed = df.withColumn(index_col, (F.row_number().over(window) - 1).cast("bigint"))
    return indexed.select(index_col, *df.columns)
