"""Removing lines that repeat earlier ones, judged by windows of three lines in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import stored, table


def without_repeated_lines(docs: DataFrame, window: int = 3, text_column: str = "text") -> DataFrame:
    """``docs`` with every repeated run of ``window`` or more lines removed after its first place.

    A window is ``window`` lines in a row of one text; windows overlap.  Of equal windows, the one
    with the smallest ``doc_id`` (null comes last) and then position is the first and stays; every line that a later
    one covers goes.  All windows are judged on the input.  Lines are compared as they are, by a
    128-bit hash.  Texts with fewer lines hold no window and stay whole, null stays null, and rows that repeat
    an id are told apart by their place in the table.  Adds ``n_lines`` and ``n_removed``, in place of columns of
    these names.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "lines")
    lines = rows.select("doc_id", "_row", F.split(text_column, "\n", -1).alias("_lines")).where(F.size("_lines") >= window)
    starts = lines.select(
        "doc_id",
        "_row",
        F.posexplode(
            F.expr(f"""transform(sequence(1, size(_lines) - {window - 1}), i -> struct(
                xxhash64(slice(_lines, i, {window})) as h1,
                xxhash64('again', slice(_lines, i, {window})) as h2))""")
        ).alias("start", "w"),
    ).select("doc_id", "_row", "start", "w.h1", "w.h2")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "_row", "start")
    first = stored(
        starts.groupBy("h1", "h2")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1"),
        "repeated_windows",
    )
    later = starts.join(first, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    covered = later.groupBy("_row").agg(F.sort_array(F.collect_set("start")).alias("_later"))
    # Covered places merge in order: what stays are the lines between one window's end and the next one's start.
    gap = f"slice(_lines, before + {window + 1}, greatest(next - before - {window}, 0))"
    between = gap.replace("before", f"if(i = 0, {-window}, _later[i - 1])")
    rest = f"slice(_lines, array_max(_later) + {window + 1}, size(_lines))"
    kept = F.expr(f"concat(flatten(transform(_later, (next, i) -> {between})), {rest})")
    # The lines are split before the join, which keeps that out of the expression above.
    split = rows.withColumn(text_column, F.split(text_column, "\n", -1)).withColumnRenamed(text_column, "_lines")
    return (
        split.join(covered, "_row", "left")
        .withColumn("_kept", F.when(F.col("_later").isNull(), F.col("_lines")).otherwise(kept))
        .withColumns({
            text_column: F.array_join("_kept", "\n"),
            "n_lines": F.coalesce(F.size("_lines"), F.lit(0)),
            "n_removed": F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)),
        })
        .select(*(c for c in docs.columns if c not in ("n_lines", "n_removed")), "n_lines", "n_removed")
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the ``documents`` table with its remaining text."""
    return without_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
