"""Near-duplicate embeddings: Euclidean locality-sensitive hashing, then exact cosines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import components, mixed, spanned, stored, table


def table_keys(vectors: np.ndarray, tables: int, projections: int, width: float, seed: int = 4) -> np.ndarray:
    """One 64-bit bucket key per table for each normalised vector.

    A table draws ``projections`` Gaussian directions, shifts each projection at random and cuts it into
    steps of ``width``; vectors whose steps all agree share the bucket.
    """
    chance = np.random.default_rng(seed)
    directions = chance.normal(size=(vectors.shape[1], tables * projections))
    steps = np.floor(vectors @ directions / width + chance.random(tables * projections)).astype(np.int64).view(np.uint64)
    keys = np.zeros((len(vectors), tables), dtype=np.uint64) + np.arange(1, tables + 1, dtype=np.uint64)
    for i in range(projections):
        keys = mixed(keys * np.uint64(3) + steps[:, i::projections])
    return keys


def linked_within(group: np.ndarray, side: np.ndarray, vectors: np.ndarray, keys: np.ndarray, turn: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with a cosine of at least ``least`` among rows of the same ``group``.

    Rows come ordered by group.  A group of two chunks (``side`` 0 and 1) compares only across them, one of a
    single chunk (2) within it.  A pair counts only in the first table where its rows share a bucket, so over all tables it
    comes up once.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    bounds = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for start, stop in zip(bounds, bounds[1:]):
        one = slice(start, stop)
        a, b = np.nonzero(np.triu(vectors[one] @ vectors[one].T >= least, 1))
        a, b = a + start, b + start
        real = (side[a] != side[b]) | (side[a] == 2)
        a, b = a[real], b[real]
        first = (keys[a] == keys[b]).argmax(axis=1) == turn[start]
        found.append((a[first], b[first]))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def near_vectors(rows: DataFrame, least: float = 0.98, tables: int = 24, projections: int = 10, width: float = 1.6, chunk: int = 400) -> DataFrame:
    """For rows ``(vec_id, embedding, label)``: ``n_links``, the number of other vectors linked to each, and
    ``component_id``, the smallest ``vec_id`` reachable by links.

    Vectors are linked when their labels are equal and not null and their cosine, in double precision, is at
    least ``least``.  Null and zero vectors, and those with null or non-finite components, link with nothing.
    Vectors that share a bucket in any table are compared exactly, so no link is false; one at the limit is
    missed with a chance of about 1 in 10,000.

    Equal vectors count as one until the end.  A bucket of many different vectors is cut into chunks, and
    every two chunks are compared in a task of their own, so no task holds a whole hot bucket; only counts
    and a spanning tree of the links leave a task, never all pairs.
    """
    usable = "label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity')) and exists(embedding, x -> x <> 0)"
    known = stored(rows.select("vec_id", "embedding", "label", F.monotonically_increasing_id().alias("row"), F.coalesce(F.expr(usable), F.lit(False)).alias("usable")), "vectors")
    good = known.where("usable")
    classes = stored(good.groupBy("label", "embedding").agg(F.min("row").alias("lead"), F.count("*").alias("many")), "distinct_vectors")

    def file(batches):
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                vectors = np.stack(same["embedding"].to_list()).astype(float)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                keys = mixed(table_keys(vectors, tables, projections, width) + same["label"].to_numpy().astype(np.uint64)[:, None] * np.uint64(977) + np.uint64(vectors.shape[1]))
                yield pd.DataFrame({
                    "lead": same["lead"], "many": same["many"], "unit": [v.tobytes() for v in vectors], "keys": list(keys.view(np.int64)),
                })

    filed = stored(classes.mapInPandas(file, "lead long, many long, unit binary, keys array<long>"), "filed_vectors")
    buckets = filed.select("lead", F.posexplode("keys").alias("turn", "bucket"))
    chunks = stored(buckets.groupBy("bucket").agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"), F.count("*").alias("n")).where("n > 1"), "shared_buckets")
    blocks = (
        buckets.join(chunks, "bucket")
        .withColumn("own", F.expr("cast(pmod(xxhash64(lead), chunks) as int)"))
        .withColumn("with", F.explode(F.expr("sequence(0, chunks - 1)")))
        .select("lead", "turn", F.xxhash64("bucket", F.least("own", "with"), F.greatest("own", "with")).alias("block"), F.expr("case when own = with then 2 when own > with then 1 else 0 end").alias("side"))
    )
    blocks = stored(blocks, "vector_blocks")
    cells = blocks.count() // (8 * chunk) + 1

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("block", kind="stable").reset_index(drop=True)
        lead, many = cell["lead"].to_numpy(), cell["many"].to_numpy()
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        lengths = cell["unit"].map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            vectors = np.frombuffer(b"".join(cell["unit"].iloc[at]), dtype=float).reshape(len(at), -1)
            group = np.unique(cell["block"].to_numpy()[at], return_inverse=True)[1]
            a, b = linked_within(group, cell["side"].to_numpy()[at], vectors, np.stack(cell["keys"].iloc[at].to_list()), cell["turn"].to_numpy()[at], least)
            left.append(at[a])
            right.append(at[b])
        a, b = np.concatenate(left), np.concatenate(right)
        names, number = np.unique(lead, return_inverse=True)
        links = np.bincount(number[a], many[b], len(names)) + np.bincount(number[b], many[a], len(names))
        near = names[spanned(number[a], number[b], len(names))]
        return pd.DataFrame({"lead": names, "links": links.astype(np.int64), "near": near})[links > 0]

    links = stored(
        blocks.join(filed, "lead").withColumn("cell", F.expr(f"pmod(xxhash64(block, 3), {cells})"))
        .groupBy("cell").applyInPandas(compare, "lead long, links long, near long"),
        "vector_links",
    )
    groups = stored(components(links.select(F.col("lead").alias("a"), F.col("near").alias("b")), "vector_groups"), "vector_groups")
    found = (
        classes.join(links.groupBy("lead").agg(F.sum("links").alias("links")), "lead", "left")
        .join(groups.withColumnRenamed("node", "lead"), "lead", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("many") - 1).alias("n_links"), F.coalesce("component", "lead").alias("group"))
    )
    linked = stored(good.join(stored(found, "vector_classes"), ["label", "embedding"]).select("row", "vec_id", "n_links", "group"), "linked_vectors")
    smallest = stored(linked.groupBy("group").agg(F.min("vec_id").alias("component_id")), "vector_group_ids")
    alone = known.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.join(smallest, "group").select("vec_id", "n_links", "component_id").union(alone)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of every vector in the ``embeddings`` table; ``kept`` marks the first of each group."""
    found = near_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
