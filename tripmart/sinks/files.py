"""File conversion and landing: monthly CSV to Parquet, and raw files copied into a lake."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.sinks.tables import overwrite_partitions
from tripmart.sources.csv import read_csv_typed
from tripmart.sources.files import monthly_file_name
from tripmart.sources.storage import opened


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def pending_months(spark: SparkSession, dst: str, months: list[str]) -> list[str]:
    """Months not yet converted: those without a ``file_month=`` folder under ``dst``."""
    return [m for m in months if not _exists(spark, f"{dst.rstrip('/')}/file_month={m}")]


def csv_to_parquet(spark: SparkSession, src: str, dst: str, service: str, months: list[str],
                   schema: StructType | str, extension: str = ".csv.gz") -> list[str]:
    """Convert the service's monthly CSV files under ``src`` to Parquet under ``dst``.

    Months already converted are skipped; the pending ones are read in one job under the
    declared schema and written one folder per month (``file_month=YYYY-MM``), replacing
    only those folders.  A month is marked converted only once its folder is committed,
    so a stopped run is simply run again.  Returns the months converted.
    """
    found = {}
    for m in pending_months(spark, dst, months):
        path = f"{src.rstrip('/')}/{monthly_file_name(service, m, extension)}"
        if _exists(spark, path):
            found[m] = path
    if not found:
        return []
    paths = list(found.values())
    rows = read_csv_typed(spark, paths, schema).withColumn(
        "file_month", F.regexp_extract(F.col("_metadata.file_path"), r"_tripdata_(\d{4}-\d{2})", 1))
    overwrite_partitions(rows, dst, ["file_month"])
    return list(found)


def _copied(source: str, target: str) -> None:
    """Stream one file's bytes to ``target``, which appears only once it is complete."""
    sources, inner = opened(source)
    lake, place = opened(target)
    lake.create_dir(place.rsplit("/", 1)[0], recursive=True)
    arriving = f"{place.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}"
    with sources.open_input_stream(inner) as read, lake.open_output_stream(arriving, compression=None) as write:
        while block := read.read(8 << 20):
            write.write(block)
    lake.move(arriving, place)


def land_raw_files(spark: SparkSession, paths: list[str], lake: str) -> DataFrame:
    """Copy raw monthly text files into ``lake``, as one object per service and month.

    Each task streams whole files, byte for byte; compressed ones (``.gz``) are unpacked on the way.  An
    object lies at ``service=.../file_month=.../`` under its monthly name, and landing it again replaces it.
    Returns one row per object: ``service``, ``file_month`` and its ``lines``.
    """
    def land(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name = re.fullmatch(r"(([a-z]+)_tripdata_(\d{4}-\d{2})\.csv)(\.gz)?", path.rsplit("/", 1)[1])
                _copied(path, f"{lake}/service={name[2]}/file_month={name[3]}/{name[1]}")
            yield batch

    files = spark.createDataFrame([(path,) for path in paths], "path string")
    # One file a task; the count runs the copies.
    landed = files.repartitionByRange(len(paths), "path").mapInArrow(land, files.schema).count()
    if landed != len(paths):
        raise RuntimeError(f"{landed} of {len(paths)} files were landed")
    layout = "value string, service string, file_month string"
    lines = spark.read.schema(layout).option("lineSep", "\n").text(lake)
    return lines.groupBy("service", "file_month").agg(F.count(F.lit(1)).alias("lines"))
