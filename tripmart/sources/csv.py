"""CSV readers: declared schema, detected schema, and tables over files left in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.functions.sql import literal, quote, strict_cast_sql
from tripmart.sinks.tables import materialize_view

# Text form of times in the trip files.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_csv_typed(spark: SparkSession, paths: list[str] | str, schema: StructType | str) -> DataFrame:
    """Read plain or gzip CSV files with a header under a declared schema.

    Empty fields are NULL, text keeps its case and spaces, and a record whose value does not
    fit its type, or whose field count is wrong, fails the read (FAILFAST), as does a header that names
    other columns or another order.  Every column is parsed for that, even when few are selected.
    """
    return (
        spark.read.schema(_schema(schema))
        .option("header", True)
        .option("columnPruning", False)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )


def read_csv_inferred(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read CSV files with a header and detect column types from all values.

    Whole numbers become int (or bigint when large), fractions double and wall-clock times
    timestamp_ntz.  Detection scans the data once; declare a schema for large inputs.
    """
    previous = spark.conf.get("spark.sql.timestampType", None)
    spark.conf.set("spark.sql.timestampType", "TIMESTAMP_NTZ")
    try:
        return (
            spark.read.option("header", True)
            .option("inferSchema", True)
            .option("timestampNTZFormat", TIME_FORMAT)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(paths)
        )
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.timestampType")
        else:
            spark.conf.set("spark.sql.timestampType", previous)


def read_csv_lenient_fields(spark: SparkSession, paths: list[str] | str, schema: StructType | str) -> DataFrame:
    """Read CSV with a header under ``schema``, ignoring surplus trailing fields.

    Fields are read as text, so a record with extra fields keeps its leading ones, and then
    cast strictly: a value that does not fit its type still fails the job
    instead of silently becoming NULL.
    """
    target = _schema(schema)
    as_text = StructType.fromDDL(", ".join(f"`{f.name}` string" for f in target.fields))
    raw = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
    return raw.selectExpr(*_typed_fields(target))


def _typed_fields(schema: StructType) -> list[str]:
    """SQL text that turns each text field into its declared type, failing on a value that does not fit."""
    fields = []
    for f in schema.fields:
        name, kind = quote(f.name), f.dataType.simpleString()
        if kind == "timestamp_ntz":
            value = f"CASE WHEN {name} IS NOT NULL THEN to_timestamp_ntz({name}, {literal(TIME_FORMAT)}) END"
        else:
            value = name if kind == "string" else strict_cast_sql(name, kind, f.name)
        fields.append(f"{value} AS {name}")
    return fields


def external_csv_table(spark: SparkSession, name: str, globs: list[str], schema: StructType | str) -> DataFrame:
    """Name a table over CSV files left in place; no data is copied.

    The table skips one header line per file, finds its columns by their names there, and ignores
    surplus trailing fields.  Every read lists the files again, so files added under the globs since
    appear.
    """
    fields = ", ".join(_typed_fields(_schema(schema)))
    parts = [f"SELECT {fields} FROM csv.{quote(path)} WITH ('header' = 'true')" for path in globs]
    return materialize_view(spark, " UNION ALL ".join(parts), name)
