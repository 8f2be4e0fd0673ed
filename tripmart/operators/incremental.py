"""Incremental maintenance of stored tables.

Each merge exists as a pure DataFrame function (target and batch in, new table out) and as a
stored form that changes a Parquet table in place.  Stored forms rewrite only the partitions
the batch touches: every trip key includes the pickup time, so a batch of one month only
reaches that month's date partitions, and the rest of the table is neither read nor written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.sql import quote
from tripmart.session import run_dir
from tripmart.sinks.tables import append_rows, overwrite_partitions, table_exists


def _null_safe_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


# ---------------------------------------------------------------------------------------
# Pure forms.


def merge_insert_new(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows whose key (NULL equal to NULL) matches no target row.

    Batch rows repeated among themselves are all kept: the batch is compared only with the
    target.  Appending the result is an insert-only merge; a second run finds every key.
    """
    keys = target.select(*key)
    return batch.join(keys, _null_safe_match(batch, keys, key), "left_anti")


def _aligned(frame: DataFrame, fields: list) -> DataFrame:
    present = set(frame.columns)
    return frame.select(*[
        F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in fields
    ])


def _prefer(frames: list[tuple[DataFrame, int]], key: list[str]) -> DataFrame:
    """One row per key (NULL equal to NULL) from the frame with the lowest rank.

    Columns are the union of all frames' columns (first frame's order, then new ones), NULL
    where a frame lacks one.  A partial-then-final aggregate picks the survivor, so a hot
    key is combined on the map side instead of being sorted whole in one task.  Ties within
    a rank go to the smallest row, which keeps reruns deterministic.
    """
    fields, seen = [], set()
    for f, _ in frames:
        for fld in f.schema.fields:
            if fld.name not in seen:
                seen.add(fld.name)
                fields.append(fld)
    columns = [f.name for f in fields]
    rest = [c for c in columns if c not in key]
    ranked = reduce(
        DataFrame.unionByName,
        [_aligned(f, fields).withColumn("_rank", F.lit(r)) for f, r in frames],
    )
    best = ranked.groupBy(*key).agg(
        F.expr(f"min(struct(_rank, {', '.join(quote(c) for c in rest)}))").alias("_best"))
    return best.selectExpr(*[quote(k) for k in key], "_best.*").drop("_rank").select(*columns)


def collapse_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key (NULL equal to NULL); among rows sharing a key the smallest survives."""
    return _prefer([(df, 0)], key)


def gathered(df: DataFrame, key: list[str], most: int = 1_500_000) -> DataFrame:
    """``df`` with the rows of each key in one partition, and about ``most`` rows at most in each partition.

    A following aggregate by ``key`` then works partition by partition, so its memory doesn't grow with ``df``.
    It suits keys that few rows share: combining these before the shuffle saves nothing, but sorts all rows
    that a task reads.  ``df`` is read twice, the first time to count its rows.
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, -(-df.count() // most)), *key)


def merge_upsert(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """One row per key of target or batch: a batch row where the batch has the key,
    otherwise a target row.  Repeated keys within either side collapse to one row."""
    return _prefer([(target, 1), (batch, 0)], key)


def set_apart(rows: DataFrame, key: list[str], stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Split ``rows`` into those whose ``key`` no other row has, in ``stored`` neither, and the rest; also returns the
    rows of ``stored`` that may share a key with the rest.

    Only hashes of the keys are shuffled to tell them apart: different hashes mean different keys, and the few
    rows whose keys have equal hashes are left for an exact comparison.  The hashes that repeat are stored first, so
    the planner knows how few they are and needn't shuffle whole rows to find them.  All frames are read more than once.
    """
    spark, hashed = rows.sparkSession, F.xxhash64(*key).alias("_hash")
    seen = rows.select(hashed, F.lit(1).alias("_new"))
    if stored is not None:
        seen = seen.unionAll(stored.select(hashed, F.lit(0).alias("_new")))
    counts = seen.groupBy("_hash").agg(F.count("*").alias("_rows"), F.max("_new").alias("_new"))
    path = run_dir(spark, "repeated_keys")
    counts.where("_rows > 1 AND _new = 1").select("_hash").write.parquet(path)
    repeated = spark.read.schema("_hash bigint").parquet(path)

    def matching(frame: DataFrame, how: str) -> DataFrame:
        return frame.withColumn("_hash", hashed).join(repeated, "_hash", how).select(*frame.columns)

    return matching(rows, "left_anti"), matching(rows, "left_semi"), None if stored is None else matching(stored, "left_semi")


def high_water_mark(target: DataFrame, ts_col: str):
    """Largest ``ts_col`` of the target, or None when it is empty (one scalar)."""
    return target.agg(F.max(ts_col).alias("m")).first()["m"]


def after_high_water_mark(source: DataFrame, target: DataFrame | None, ts_col: str,
                          lookback=None) -> DataFrame:
    """Source rows strictly later than the target's largest ``ts_col``; every row when the
    target is missing or empty.  ``lookback`` (a timedelta) widens the window backwards to
    pick up late rows; the default keeps the strict mark."""
    mark = None if target is None else high_water_mark(target, ts_col)
    if mark is None:
        return source
    if lookback is not None:
        return source.where(F.col(ts_col) >= F.lit(mark - lookback))
    return source.where(F.col(ts_col) > F.lit(mark))


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows followed by batch rows, with the batch's new columns added; older rows
    hold NULL there."""
    return target.unionByName(batch, allowMissingColumns=True)


def delete_insert(target: DataFrame, batch: DataFrame, incremental_key: str) -> DataFrame:
    """Target rows whose key value occurs in no batch row, plus the whole batch."""
    keys = batch.select(incremental_key).distinct()
    kept = target.join(keys, incremental_key, "left_anti")
    return kept.unionByName(batch)


def replace_time_interval(target: DataFrame, batch: DataFrame, key: str, start, end) -> DataFrame:
    """Target rows outside ``[start, end)`` on ``key`` (NULL keys kept), plus the batch."""
    lo, hi = F.lit(start), F.lit(end)
    inside = (F.col(key) >= lo) & (F.col(key) < hi)
    kept = target.where(F.col(key).isNull() | ~inside)
    return kept.unionByName(batch.select(*target.columns))


# ---------------------------------------------------------------------------------------
# Stored forms over Parquet folders.


def _partition_values(batch: DataFrame, col: str) -> list:
    # Bounded by the number of partitions (dates) a batch spans, not by its rows.
    return [r[0] for r in batch.select(col).distinct().collect()]


def _touched(spark: SparkSession, path: str, batch: DataFrame, partition_col: str,
             merge_schema: bool = False) -> tuple[DataFrame, list]:
    values = _partition_values(batch, partition_col)
    stored = spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    non_null = [v for v in values if v is not None]
    cond = F.col(partition_col).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(partition_col).isNull()
    return stored.where(cond), values


def insert_new_rows(spark: SparkSession, path: str, batch: DataFrame, key: list[str],
                    partition_col: str | None = None) -> None:
    """Append the batch rows whose key is not stored yet; create the table on first use.

    With ``partition_col`` (derived from the key, e.g. the pickup date), only the stored
    partitions the batch falls in are read for the comparison.
    """
    if not table_exists(spark, path):
        append_rows(batch, path, [partition_col] if partition_col else None)
        return
    if partition_col:
        stored, _ = _touched(spark, path, batch, partition_col)
        match = key + [partition_col]
    else:
        stored, match = spark.read.parquet(path), key
    append_rows(merge_insert_new(stored, batch, match), path, [partition_col] if partition_col else None)


def upsert_rows(spark: SparkSession, path: str, batch: DataFrame, key: list[str], partition_col: str) -> DataFrame:
    """Upsert the batch into the stored table and return it as it was stored, one row per key.

    Only partitions that hold a key of the batch are rewritten; the batch's other rows are appended, so all
    other partitions keep their files.  Stored rows are expected to have one row per key, as upserts leave
    them, and are compared but not aggregated again.  ``partition_col`` must be a function of the key.  New
    batch columns widen the table: rows stored before read NULL there (the table is read with ``mergeSchema``).
    """
    match = key + [partition_col]
    # The batch is needed several times below; stored first, it is computed once.
    single, repeated, _ = set_apart(batch, match)
    collapsed = single.unionByName(collapse_keys(repeated, match))
    batch_path = run_dir(spark, "upsert_batch")
    collapsed.write.parquet(batch_path)
    batch = spark.read.schema(collapsed.schema).parquet(batch_path)
    if not table_exists(spark, path):
        overwrite_partitions(batch, path, [partition_col])
        return batch
    stored, _ = _touched(spark, path, batch, partition_col, merge_schema=True)
    _, known, rivals = set_apart(batch, match, stored)
    keys = rivals.select(*match)
    replaced_path = run_dir(spark, "replaced_keys")
    known.select(*match).join(keys, _null_safe_match(known, keys, match), "left_semi").write.parquet(replaced_path)
    replaced = spark.read.schema(keys.schema).parquet(replaced_path)
    changed = _partition_values(replaced, partition_col)
    inside = F.col(partition_col).isin([value for value in changed if value is not None])
    inside = F.coalesce(inside, F.lit(None in changed))
    if changed:
        kept = merge_insert_new(replaced, stored.where(inside), match)
        overwrite_partitions(append_new_columns(kept, batch.where(inside)), path, [partition_col], gather=False)
    append_rows(batch.where(~inside), path, [partition_col], gather=False)
    return batch


# A table's high-water marks lie in a folder that readers of the table pass over.
_MARKS = "_high_water_marks"


def stored_mark(spark: SparkSession, path: str, ts_col: str):
    """The high-water mark kept with the stored table, or None for an empty table.

    Only a table without marks, which other jobs wrote, is scanned for its largest ``ts_col``."""
    if table_exists(spark, f"{path}/{_MARKS}"):
        marks = spark.read.schema("load bigint, mark timestamp_ntz").parquet(f"{path}/{_MARKS}")
        return marks.orderBy(F.col("load").desc()).first()["mark"]
    return high_water_mark(spark.read.parquet(path), ts_col)


def raise_mark(spark: SparkSession, path: str, loaded: DataFrame, ts_col: str, restart: bool = False) -> None:
    """Keep the largest ``ts_col`` of the rows just loaded as the table's mark, if it is later than the last one.

    One row is added for each load.  A load that stops before this is loaded again by the next run, which an
    upsert makes harmless.  ``restart`` forgets earlier marks, after the whole table was built anew."""
    new = loaded.agg(F.max(ts_col).alias("mark"))
    folder = f"{path}/{_MARKS}"
    load = 0
    if table_exists(spark, folder):
        last = spark.read.schema("load bigint, mark timestamp_ntz").parquet(folder).orderBy(F.col("load").desc()).first()
        load = last["load"] + 1
        if not restart:
            new = new.select(F.greatest("mark", F.lit(last["mark"]).cast("timestamp_ntz")).alias("mark"))
    new.select(F.lit(load).cast("bigint").alias("load"), "mark").write.mode("append").parquet(folder)


def delete_insert_rows(spark: SparkSession, path: str, batch: DataFrame, incremental_key: str,
                       partition_col: str) -> None:
    """Delete stored rows sharing a key value with the batch, then insert the batch.

    ``partition_col`` must be a function of ``incremental_key`` (e.g. its date), so matching
    rows can only sit in partitions the batch touches.
    """
    if not table_exists(spark, path):
        overwrite_partitions(batch, path, [partition_col])
        return
    stored, _ = _touched(spark, path, batch, partition_col)
    overwrite_partitions(delete_insert(stored.select(*batch.columns), batch, incremental_key), path, [partition_col])


def _partition_folder(path: str, col: str, value) -> str:
    return f"{path.rstrip('/')}/{col}={value}"


def replace_partitions(rows: DataFrame, path: str, partition_col: str, values: list) -> None:
    """Make the partitions ``values`` of the stored table hold exactly ``rows``; one without rows is emptied.

    ``rows`` must not read the table itself."""
    overwrite_partitions(rows, path, [partition_col])
    for value in set(values) - set(_partition_values(rows, partition_col)):
        rows.drop(partition_col).limit(0).write.mode("overwrite").parquet(_partition_folder(path, partition_col, value))


def replace_range_rows(spark: SparkSession, path: str, batch: DataFrame, key: str, start, end,
                       partition_col: str | None = None) -> None:
    """Replace the stored rows with ``start <= key < end`` by the batch's rows in that range.

    ``partition_col`` (default: ``key`` itself) is the table's partition column and must be
    a function of ``key``.  Only partitions holding range rows, before or after, are
    rewritten: their rows outside the range are kept and the batch's rows added.  A
    partition left without rows is overwritten empty, so an empty batch still clears the
    range.  Rows with a NULL key and partitions outside the range are untouched.
    """
    pcol = partition_col or key
    inside = (F.col(key) >= start) & (F.col(key) < end)
    batch_in = batch.where(inside)
    if not table_exists(spark, path):
        overwrite_partitions(batch_in, path, [pcol])
        return
    # The batch is needed three times below; stored first, it is computed once.
    batch_path = run_dir(spark, "range_batch")
    batch_in.write.parquet(batch_path)
    batch_in = spark.read.schema(batch_in.schema).parquet(batch_path)
    stored = spark.read.parquet(path)
    touched = set(_partition_values(stored.where(inside), pcol)) | set(_partition_values(batch_in, pcol))
    touched.discard(None)
    if not touched:
        return
    in_touched = stored.where(F.col(pcol).isin(sorted(touched)))
    kept = in_touched.where(F.col(key).isNull() | ~inside)
    refilled = set(_partition_values(kept, pcol)) | set(_partition_values(batch_in, pcol))
    overwrite_partitions(kept.unionByName(batch_in.select(*stored.columns)), path, [pcol])
    empty = batch.select(*[c for c in stored.columns if c != pcol]).limit(0)
    for value in sorted(touched - refilled):
        empty.write.mode("overwrite").parquet(_partition_folder(path, pcol, value))


def rows_behind_mark(batches: DataFrame, batch_col: str, ts_col: str) -> DataFrame:
    """Mark each row of a sequence of batches as loaded or skipped by a strict high-water
    mark, as if the batches were loaded one by one in ``batch_col`` order.

    The mark before a batch is the largest ``ts_col`` of all earlier batches: a batch whose
    maximum exceeds the current mark loads its rows beyond it, and that maximum becomes
    the mark.  So the marks are a running maximum over per-batch maxima, computed over one
    row per batch, and every row is judged in one pass with no batch-by-batch loop.  Adds
    ``mark_before`` (NULL for the first batch) and ``loaded``.
    """
    maxima = batches.groupBy(batch_col).agg(F.max(ts_col).alias("_batch_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = maxima.select(batch_col, F.max("_batch_max").over(earlier).alias("mark_before"))
    judged = batches.join(marks, batch_col, "left")
    return judged.withColumn(
        "loaded", F.col("mark_before").isNull() | (F.col(ts_col) > F.col("mark_before")))
