"""Reading Parquet files whose schemas drift from month to month."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.sources.storage import opened


def list_files(spark: SparkSession, paths: list[str], suffix: str = ".parquet") -> list[str]:
    """Data files under ``paths`` (files, folders or globs), via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        statuses = fs.globStatus(hpath) or []
        for st in statuses:
            if st.isFile():
                out.append(st.getPath().toString())
                continue
            it = fs.listFiles(st.getPath(), True)
            while it.hasNext():
                f = it.next().getPath()
                name = f.getName()
                if name.endswith(suffix) and not name.startswith(("_", ".")):
                    out.append(f.toString())
    return sorted(out)


def files_by_layout(spark: SparkSession, files: list[str]) -> list[list[str]]:
    """Group Parquet files by their columns and types.  Tasks read the footers, many at a time."""
    def layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                system, inner = opened(path)
                found.append(pq.read_schema(inner, filesystem=system).remove_metadata().to_string())
            yield pa.RecordBatch.from_pydict({"path": batch.column("path"), "layout": pa.array(found, pa.string())})

    paths = spark.createDataFrame([(path,) for path in files], "path string").repartition(min(len(files), 1000))
    groups = paths.mapInArrow(layouts, "path string, layout string").groupBy("layout").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return sorted(list(row.paths) for row in groups.collect())


def read_parquet_by_name(spark: SparkSession, paths: list[str], schema: StructType | str | None = None) -> DataFrame:
    """Scan many Parquet files at once, aligning columns by name.

    When the files only add columns, Spark merges their schemas itself (``mergeSchema``
    reads the footers in a parallel job) and one scan reads everything.  When a column's
    type differs between files, which ``mergeSchema`` rejects, files are grouped by their
    stored schema, each group is read in one scan, and the groups are concatenated by name with
    numeric types widened and absent columns NULL.  Tasks read all footers; the driver opens no file.  With ``schema``, the result is cast to
    it; otherwise the widened union of all file schemas is used.
    """
    files = list_files(spark, paths)
    if not files:
        raise FileNotFoundError(f"no Parquet file under {paths}")
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(*files)
    except Exception as conflict:
        if "merge" not in str(conflict).lower():
            raise
        frames = [spark.read.parquet(*members) for members in files_by_layout(spark, files)]
        merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    if schema is None:
        return merged
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    present = set(merged.columns)
    return merged.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ])
