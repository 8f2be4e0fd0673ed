"""Monthly trip files: naming, selection by service and month, and reading from a lake.

A feed is a set of monthly files named ``{service}_tripdata_{YYYY-MM}`` plus an extension.
Feeds arrive either as separate files in a folder, or already concatenated into one table
whose ``filename`` column names each row's file; both forms select months the same way.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extensions a monthly file may carry.
MONTHLY_EXTENSIONS = [".csv", ".csv.gz", ".parquet"]


def monthly_file_name(service: str, month: str, extension: str = ".csv") -> str:
    """File name of one service's month, e.g. ``yellow_tripdata_2019-06.csv``."""
    return f"{service}_tripdata_{month}{extension}"


def months_between(start, end) -> list[str]:
    """Months ``'YYYY-MM'`` that intersect the half-open window ``[start, end)``."""
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start)[:10])
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end)[:10])
    if isinstance(e, dt.datetime):
        last = e - dt.timedelta(microseconds=1)
    else:
        last = dt.datetime.combine(e, dt.time()) - dt.timedelta(microseconds=1)
    y, m = s.year, s.month
    out = []
    while (y, m) <= (last.year, last.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def month_range(first: str, last: str) -> list[str]:
    """Months from ``first`` to ``last`` inclusive, as ``'YYYY-MM'``."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def file_month(col: str = "filename"):
    """``'YYYY-MM'`` of a monthly file name column."""
    return F.regexp_extract(F.col(col), r"_tripdata_(\d{4}-\d{2})", 1)


def select_monthly_files(feed: DataFrame, service: str, months: list[str]) -> DataFrame:
    """Rows of a concatenated feed that came from the service's files of ``months``.

    The selection is an ``IN`` list on ``filename``, which Parquet pushes down to row-group
    statistics and dictionaries.
    """
    names = [monthly_file_name(service, m, ext) for m in months for ext in MONTHLY_EXTENSIONS]
    return feed.where(F.col("filename").isin(names))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def monthly_paths(spark: SparkSession, root: str, service: str, months: list[str], extension: str,
                  on_missing: str = "skip") -> list[str]:
    """Existing files of one service and month list under ``root``.

    ``on_missing='fail'`` raises on the first missing month; ``'skip'`` leaves it out.
    """
    paths = []
    for m in months:
        p = f"{root.rstrip('/')}/{monthly_file_name(service, m, extension)}"
        if _exists(spark, p):
            paths.append(p)
        elif on_missing == "fail":
            raise FileNotFoundError(p)
    return paths


def read_monthly_files(spark: SparkSession, root: str, services: list[str], months: list[str],
                       on_missing: str = "skip", fmt: str = "parquet",
                       schemas: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Read the monthly files of each service, one ``spark.read`` per service.

    Each row gets ``filename``, the name of its file.  Missing months are skipped or, with
    ``on_missing='fail'``, raise; the call fails when no file of any service exists.
    """
    extension = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "." + fmt)
    frames = {}
    for service in services:
        paths = monthly_paths(spark, root, service, months, extension, on_missing)
        if not paths:
            continue
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        if schemas and service in schemas:
            reader = reader.schema(schemas[service])
        df = reader.load(paths)
        frames[service] = df.withColumn("filename", F.regexp_extract(F.col("_metadata.file_name"), r"([^/]+)$", 1))
    if not frames:
        raise FileNotFoundError(f"no monthly file of {services} for {months} under {root}")
    return frames


def monthly_file_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows per loaded monthly file: ``service``, ``file_month`` and ``rows``."""
    parts = [
        df.groupBy(file_month().alias("file_month")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(service).alias("service"), "file_month", "rows")
        for service, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
