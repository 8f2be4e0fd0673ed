"""Near-duplicate documents by MinHash, with sequential Bayesian pruning and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import components, mixed, pieces, spanned, stored, table, text_buffer, with_rows, word_bounds, word_hashes

_LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], dtype=np.uint8)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes, end to end, and each text's first place.

    A shingle is ``width`` words in a row, letters A-Z in lower case; a text with fewer words has them
    all as one shingle, and a text without words has none.
    """
    data, bounds = text_buffer(column)
    data = _LOWER[data]
    first, end = word_bounds(data, bounds)
    words = np.append(word_hashes(data, first, end), np.zeros(width, np.uint64))
    joined = np.zeros(len(first), dtype=np.uint64)
    texts = np.searchsorted(first, bounds)
    left = np.repeat(texts[1:], np.diff(texts)) - np.arange(len(first))
    for step in range(width):
        joined = np.where(left > step, mixed(joined + words[step : step + len(first)]) * np.uint64(2 * step + 3), joined)
    starts = np.arange(len(first)) == np.repeat(texts[:-1], np.diff(texts))
    whole = (left >= width) | starts
    sets = [np.unique(joined[a:b][whole[a:b]]) for a, b in zip(texts, texts[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def signatures(values: np.ndarray, starts: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """``size`` MinHash values of each non-empty set, as 32-bit numbers."""
    factors = np.random.default_rng(seed).integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(starts), size), dtype=np.uint32)
    for i, factor in enumerate(factors):
        turned = values * factor
        turned ^= turned >> np.uint64(29)
        turned *= np.uint64(0xD6E8FEB86659FD93)
        out[:, i] = np.minimum.reduceat(turned >> np.uint64(32), starts) if len(starts) else 0
    return out


def set_names(values: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit hashes that name each set; empty sets are all named 0."""
    sums = [np.add.reduceat(np.append(mixed(values ^ np.uint64(salt)), np.uint64(0)), starts[:-1]) for salt in (5, 9)]
    return [np.where(np.diff(starts) > 0, total, np.uint64(0)).view(np.int64) for total in sums]


def sketched(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """For each row of ``docs(doc_id, text)``: its number of shingles, two hashes that name the set, the band
    keys and the signature; a text without words has neither keys nor signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values, starts = shingle_sets(piece.column("text"), width)
            counts = np.diff(starts)
            real = counts > 0
            signed = signatures(values, starts[:-1][real], bands * rows)
            keys = np.zeros((len(signed), bands), dtype=np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
            for row in range(rows):
                keys = mixed(keys * np.uint64(3) + signed[:, row::rows])
            written = iter([row.tobytes() for row in signed])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(counts),
                    *map(pa.array, set_names(values, starts)),
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(real * bands)]), pa.int32()), pa.array(keys.ravel().view(np.int64))),
                    pa.array([next(written) if has else b"" for has in real], pa.binary()),
                ],
                ["doc_id", "n_shingles", "name1", "name2", "keys", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, name1 long, name2 long, keys array<long>, signature binary"
    )


@cache
def least_matches(seen: int, percent: int, miss: float) -> int:
    """The fewest matches in ``seen`` MinHash values with which a pair may still reach the similarity.

    With an even prior, the similarity given the matches has a beta distribution; below the returned
    number, less than ``miss`` of it lies at or above ``percent`` hundredths.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    for matches in range(seen + 1):
        a, b = matches + 1, seen - matches + 1
        density = np.exp(lgamma(a + b) - lgamma(a) - lgamma(b) + (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid))
        if density[grid >= percent / 100].mean() * (1 - percent / 100) >= miss:
            return matches
    return seen


def surviving(signed: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int, miss: float, batch: int = 26) -> np.ndarray:
    """Places of the pairs ``(a, b)`` of rows of ``signed`` that may still reach the similarity.

    Signatures are compared ``batch`` values at a time; after each, pairs whose posterior chance to reach
    the similarity is below ``miss`` leave, so most false candidates cost one batch."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=int)
    for start in range(0, signed.shape[1], batch):
        part = signed[:, start : start + batch]
        matches[alive] += (part[a[alive]] == part[b[alive]]).sum(axis=1)
        alive = alive[matches[alive] >= least_matches(start + part.shape[1], percent, miss)]
    return alive


def possible(pairs: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs ``(a, b, sign_a, sign_b)`` that survive (:func:`surviving`), as ``(a, b)``."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                signed = _matrix([*rows.column("sign_a").to_pylist(), *rows.column("sign_b").to_pylist()])
                places = np.arange(rows.num_rows)
                yield rows.select(["a", "b"]).take(pa.array(surviving(signed, places, places + rows.num_rows, percent, miss)))

    return pairs.select("a", "b", "sign_a", "sign_b").mapInArrow(prune, "a long, b long")


def _matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(len(signatures), -1)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            linked = []
            for left, right in zip(rows.column("set_a"), rows.column("set_b")):
                a, b = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in (left, right))
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                shared = int((a[at] == b).sum())
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sides = [sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


class _Block:
    """Candidates that share a bucket, ordered by ``side``: 0 and 1 are compared only with each other, 2 with all."""

    def __init__(self, rows: pa.Table):
        self.bucket = rows["bucket"][0].as_py()
        self.side, self.group = rows["side"].to_numpy(), rows["group"].to_numpy()
        self.keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(self.side), -1)
        self.signed = _matrix(rows["signature"].to_pylist())
        self.sizes = rows["n_shingles"].to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.sets = rows["shingles"]

    @cached_property
    def shingles(self) -> np.ndarray:
        """The members' shingles end to end, numbered from 0."""
        return np.unique(np.frombuffer(b"".join(self.sets.to_pylist()), np.uint64), return_inverse=True)[1]

    def links(self, percent: int, miss: float) -> Iterator[tuple[int, np.ndarray]]:
        """Each member with the later ones it is linked to.  Members already in one group aren't compared, and
        two members that share several buckets are compared in the first of them."""
        for one in range(len(self.side) if self.side[0] == 2 else int((self.side == 0).sum())):
            start = one + 1 if self.side[0] == 2 else int((self.side == 0).sum())
            others = start + np.flatnonzero(self.group[start:] != self.group[one])
            first = (self.keys[others] == self.keys[one]).argmax(axis=1)
            others = others[self.keys[one][first] == self.bucket]
            others = others[surviving(self.signed, np.full(len(others), one), others, percent, miss)]
            if len(others):
                own = np.zeros(self.shingles.max() + 1, dtype=np.int32)
                own[self.shingles[self.starts[one] : self.starts[one] + self.sizes[one]]] = 1
                shared = np.add.reduceat(own[self.shingles], self.starts)[others]
                yield one, others[100 * shared >= percent * (self.sizes[one] + self.sizes[others] - shared)]


def linked_in_blocks(filed: DataFrame, members: DataFrame, percent: int, miss: float, chunk: int = 1024) -> DataFrame:
    """Links ``(a, b)`` that join up all linked members of the same bucket.

    ``filed`` has a row ``(bucket, node, group)`` for each candidate in a bucket, and ``members`` each node's
    band keys, signature and full set.  A large bucket is cut into chunks of about ``chunk`` candidates, or
    fewer long ones, and every two chunks meet in a block.  Pairs are pruned and confirmed inside the block, and
    only a spanning tree of its links leaves it, so neither a task nor a shuffle holds all pairs of a group.
    """
    filed = filed.join(members.select("node", "n_shingles"), "node")
    room = F.greatest(F.count("*") / chunk, F.sum("n_shingles") / (1 << 20))
    chunks = stored(filed.groupBy("bucket").agg(F.ceil(room).cast("int").alias("chunks")), "bucket_chunks")
    blocks = (
        filed.join(chunks, "bucket")
        .withColumn("own", F.expr("cast(pmod(xxhash64(node), chunks) as int)"))
        .withColumn("with", F.explode(F.expr("sequence(0, chunks - 1)")))
        .withColumn("block", F.xxhash64("bucket", F.least("own", "with"), F.greatest("own", "with")))
        .withColumn("side", F.expr("case when own = with then 2 when own > with then 1 else 0 end"))
        .select("bucket", "node", "group", "block", "side", "n_shingles")
    )
    blocks = stored(_both_sides(blocks), "candidate_blocks")
    cells = (blocks.agg(F.sum(F.col("n_shingles") * 8 + 1024)).first()[0] or 0) // (16 << 20) + 1

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("block", "ascending"), ("side", "ascending")])
        block, node = cell["block"].to_numpy(), cell["node"].to_numpy()
        cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        left, right = [np.zeros(0, int)], [np.zeros(0, int)]
        for start, stop in zip(cuts, cuts[1:]):
            for one, others in _Block(cell.slice(start, stop - start)).links(percent, miss):
                left.append(np.full(len(others), start + one))
                right.append(start + others)
        names, number = np.unique(node, return_inverse=True)
        near = names[spanned(number[np.concatenate(left)], number[np.concatenate(right)], len(names))]
        return pa.table({"a": names[near != names], "b": near[near != names]})

    return (
        blocks.drop("n_shingles").join(members, "node").withColumn("cell", F.expr(f"pmod(xxhash64(block, 3), {cells})"))
        .groupBy("cell").applyInArrow(compare, "a long, b long")
    )


def _both_sides(blocks: DataFrame) -> DataFrame:
    """``blocks`` without those that hold members of one group only."""
    mixed_blocks = blocks.groupBy("block").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    return blocks.join(mixed_blocks.select("block"), "block", "left_semi")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = 26, rows: int = 6, miss: float = 1e-6, hubs: int = 2, chunk: int = 1024) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: a number ``node`` of its own, ``n_shingles``, and ``group``, the
    smallest node reachable by links.

    Two texts are linked when their sets of ``width``-word shingles share at least ``percent`` hundredths
    of their union.  Texts with equal sets count as one.  Texts that agree in a band of their signatures
    are candidates, whatever the number of them:

    - In the first ``hubs`` rounds each group of candidates is compared with one member: first the one that
      shares the most bands with others, which in a group of copies is the original or close to it, then a
      random one.  This joins up large groups of copies without comparing all with all.
    - After that, only candidates that aren't yet connected are compared with each other, block by block
      (:func:`linked_in_blocks`).

    Candidates are pruned on signatures (:func:`possible`), and the rest is confirmed on full sets, so no
    link is false.  A link at the limit shares no band, and is missed, with a chance of about 370 in a million at
    the default 80 hundredths and 5 in a million at 85.  A text without words, or a null one, has no shingles
    and is its own group.
    """
    sketches = stored(sketched(docs, width, bands, rows).withColumn("node", F.monotonically_increasing_id()), "sketches")
    name = ["name1", "name2", "n_shingles"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*name).agg(F.min("node").alias("lead")), "shingle_sets")
    leads = sketches.join(classes.select(F.col("lead").alias("node")), "node", "left_semi")
    filed = leads.select("node", F.explode("keys").alias("bucket"))
    shared = stored(filed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared_bands")
    filed = stored(filed.join(shared, "bucket"), "candidates")
    central = stored(filed.groupBy("node").agg(F.sum("n").alias("weight")), "candidate_weights")
    filed = stored(filed.drop("n").join(central, "node"), "weighted_candidates")
    signed = stored(leads.join(filed.select("node").distinct(), "node", "left_semi").select("node", "doc_id", *name, "keys", "signature"), "signatures")
    # Only these texts are looked at again, so the rest is passed by once, not in every round.
    docs = stored(texts_of(docs, signed), "candidate_texts")
    groups = None
    for turn in range(hubs + 1):
        known = filed.withColumn("group", F.col("node")) if groups is None else (
            filed.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
        )
        by = F.struct(F.col("weight") if turn == 0 else F.lit(0), F.xxhash64(F.lit(turn), "node"))
        hub = F.max_by(F.struct("node", "group"), by).alias("hub")
        open_ = known.groupBy("bucket").agg(hub, F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        open_ = stored(open_.select("bucket", F.col("hub.node").alias("other"), F.col("hub.group").alias("other_group")), "open_groups")
        if turn < hubs:
            pairs = known.join(open_, "bucket").where("group <> other_group")
            pairs = stored(pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct(), "candidate_pairs")
            sides = [signed.select(F.col("node").alias(side), F.col("signature").alias(f"sign_{side}")) for side in "ab"]
            survivors = stored(possible(pairs.join(sides[0], "a").join(sides[1], "b"), percent, miss), "possible_pairs")
            found = confirmed(survivors, full_sets(docs, signed.join(_ends(survivors), "node", "left_semi"), width), percent)
        else:
            known = stored(known.join(open_, "bucket", "left_semi").select("bucket", "node", "group"), "open_candidates")
            wanted = signed.join(known.select("node").distinct(), "node", "left_semi")
            members = wanted.select("node", "n_shingles", "keys", "signature").join(full_sets(docs, wanted, width), "node")
            found = linked_in_blocks(known, stored(members, "open_members"), percent, miss, chunk)
        found = stored(found, "new_links")
        if found.isEmpty():
            continue
        links = found if groups is None else found.union(groups.select("node", "group"))
        groups = stored(components(links, "near_groups").withColumnRenamed("component", "group"), "near_groups")
    result = sketches.select("doc_id", "node", *name).join(classes, name, "left")
    if groups is not None:
        result = result.join(groups.withColumnRenamed("node", "lead"), "lead", "left")
    else:
        result = result.withColumn("group", F.lit(None).cast("long"))
    return result.select("doc_id", "node", "n_shingles", F.coalesce("group", "lead", "node").alias("group"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text)`` with a ``doc_id`` of ``wanted``.

    The ids are stored first: the planner then knows their size, and sends few ids to the texts instead of
    shuffling all texts."""
    ids = stored(wanted.select(F.col("doc_id").alias("_id")).distinct(), "wanted_ids")
    return docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, shingles)``: the whole set of each wanted row, made again from the texts.

    The texts are found by ``doc_id`` and then told apart by the name of their set."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            values, starts = shingle_sets(piece.column("text"), width)
            found = pa.array([values[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())
            names = map(pa.array, set_names(values, starts))
            yield pa.RecordBatch.from_arrays([*names, pa.array(np.diff(starts)), found], ["name1", "name2", "n_shingles", "shingles"])

    sets = texts_of(docs, wanted).mapInArrow(gather, "name1 long, name2 long, n_shingles long, shingles binary")
    named = wanted.select("node", "name1", "name2", "n_shingles")
    return stored(sets.join(named, ["name1", "name2", "n_shingles"]).dropDuplicates(["node"]).select("node", "shingles"), "full_sets")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates in the ``documents`` table, by three-word shingles and a similarity of 0.85.

    Rows that repeat an id are compared like any others, and carry the smallest id of their group."""
    found = stored(near_duplicates(table(spark, folder, "documents"), width=3, percent=85), "document_groups")
    smallest = stored(found.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group_ids")
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return found.join(smallest, "group").select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of every group of near-duplicates, the one with the smallest ``doc_id``, and with
    all its columns.  See :func:`near_duplicates` for the options."""
    rows = with_rows(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), **options).withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    stays = rows.select("_row", "doc_id").join(groups, "_row").groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(stays.select(F.col("first._row").alias("_row")), "_row", "left_semi").drop("_row")
