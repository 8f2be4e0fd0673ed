"""Mixing sources to target weights, to the word: which documents a training mix takes, and how often."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.common import WORD_PATTERN, numbered, rows_by_place, stored, table, with_rows


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Each source's ``target`` number of words, from one row ``(source, source_size)`` per source.

    Sources in order of their names' code points, null last, weigh ``weights``, repeated as needed,
    and share ``share`` times all words.  No target exceeds ``most`` times its source; what is cut
    off goes to the others by weight, until none is above.  In other words every source gets the same
    number of words per weight, or its limit.
    """
    places = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("_room", "_place")
    ranked = (
        sizes.withColumn("_place", F.row_number().over(places) - 1)
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("_place") % len(weights) + 1))
        .withColumn("_limit", F.col("source_size") * F.lit(most))
        .withColumn("_room", F.col("_limit") / F.col("_weight"))
    )
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # In order of room, the first source that isn't full at the rate left to it sets the rate for the rest.
    rate = (F.sum("source_size").over(everyone) * F.lit(share) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    return (
        ranked.withColumn("_rate", rate)
        .withColumn("_rate", F.first(F.when(F.col("_rate") <= F.col("_room"), F.col("_rate")), ignorenulls=True).over(everyone))
        .select("source", "source_size", F.least("_limit", F.coalesce(F.col("_rate") * F.col("_weight"), F.col("_limit"))).alias("target"))
    )


def fitted_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int, slack: int = 1 << 16) -> np.ndarray:
    """How many documents of each size to take once so that their sizes sum to ``budget``.

    Most of the budget is spent evenly, the same share of every size.  About half of ``slack`` is left
    for a bounded-knapsack program over the documents still free: it goes through the sizes in a
    seeded order, marks every sum they can reach in the bits of one integer, and walks back from the
    highest sum within the budget.  Memory follows the number of sizes and the slack, not the corpus.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    even = max(0, budget - slack // 2)
    share, spare = even / max(1, int((sizes * counts).sum())), 0.0
    for i in np.argsort(-sizes, kind="stable"):
        wanted = share * counts[i] * sizes[i] + spare
        taken[i] = min(counts[i], int(wanted // sizes[i]))
        spare = wanted - taken[i] * sizes[i]
    left = budget - int((taken * sizes).sum())
    within, reached, steps, came_by = (1 << (left + 1)) - 1, 1, [], np.full(left + 1, -1, dtype=np.int64)
    for i in np.random.default_rng(seed).permutation(np.flatnonzero((sizes <= left) & (counts > taken))):
        free, bundle = min(int(counts[i] - taken[i]), left // int(sizes[i])), 1
        while free and not reached >> left & 1:
            many = min(bundle, free)
            new = (reached << many * int(sizes[i])) & within & ~reached
            bits = np.unpackbits(np.frombuffer(new.to_bytes(left // 8 + 1, "little"), dtype=np.uint8), bitorder="little")
            came_by[np.flatnonzero(bits)] = len(steps)
            steps.append((i, many))
            reached, free, bundle = reached | new, free - many, bundle * 2
    at = reached.bit_length() - 1
    while at:
        i, many = steps[came_by[at]]
        taken[i] += many
        at -= many * int(sizes[i])
    return taken


def mixed_sizes(sized: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows ``(doc_id, source, size)``.

    A source whose target reaches its size gives every document whole rounds; the rest of the target
    is fitted by exact sizes (:func:`fitted_counts`), and the documents of a size are drawn by a seeded
    hash.  Only counts by source and size meet in one task, never documents.  Documents without words
    are never taken on top.  The same rows give the same mix again.
    """
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), **shares)
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key")
    targets = stored(targets.select(key, "source_size", "target"), "mix_targets")
    rows = sized.select("*", key, F.xxhash64(F.lit(seed), "doc_id").alias("_draw"))
    counts = rows.groupBy("_key", "size").agg(F.count("*").alias("_count")).join(targets, "_key")

    def fit(one: pd.DataFrame) -> pd.DataFrame:
        total, target = int(one["source_size"].iloc[0]), float(one["target"].iloc[0])
        whole = int(target // total) if total else 0
        real = (one["size"] > 0).to_numpy()
        extra = np.zeros(len(one), dtype=np.int64)
        extra[real] = fitted_counts(
            one["size"].to_numpy()[real], one["_count"].to_numpy()[real], round(target - whole * total), seed
        )
        return pd.DataFrame({"_key": one["_key"], "size": one["size"], "_whole": whole, "_extra": extra})

    plan = stored(counts.groupBy("_key").applyInPandas(fit, "_key string, size long, _whole long, _extra long"), "mix_plan")
    return (
        numbered(rows, ["_key", "size"], ["_draw", "doc_id"], "_turn")
        .join(plan, ["_key", "size"])
        .join(targets, "_key")
        .withColumn("copies", F.col("_whole") + (F.col("_turn") < F.col("_extra")).cast("int"))
        .drop("_key", "_draw", "_turn", "_whole", "_extra")
    )


def word_count(text: str = "text"):
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table."""
    sized = table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return mixed_sizes(stored(sized, "document_sizes")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its copies say, with all its columns."""
    # Draws go by the order in which the rows are first read.
    rows, order = rows_by_place(docs), F.monotonically_increasing_id()
    if rows is None:
        rows, order = with_rows(docs), F.col("_row")
    sized = stored(rows.select("_row", order.alias("doc_id"), "source", word_count().alias("size")), "document_sizes")
    copies = mixed_sizes(sized).where("copies > 0").select("_row", "copies")
    return (
        rows.join(copies, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .drop("_row", "_copy", "copies")
    )
