"""Conversations as a trie of turns: who begins alike, for how long, and what storing that once saves.

A conversation may continue another one: it starts with the first turns of its base, and its own turns follow.
Such texts are never put together.  Each turn becomes an element of a monoid (here a polynomial over four
prime fields), so the fingerprint of "these turns of the base, then those of my own" is the product of two
stored products.  Conversations with equal fingerprints at a depth form a node of the trie, and a node is
accepted only if all its members refer to the same last turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tripmart.llm.common import stored

_PRIME = (1 << 31) - 1
_WEIGHTS = (1103515245, 1566083941, 1931535794, 1812433253)
_LANES = ("p0", "p1", "p2", "p3")
# Rows of one conversation that a task takes at once, and ids that are joined to one text at once.
_BLOCK = 1000


def _continued(df: DataFrame, group: str, block: str, order: list[Column], sums: dict[str, Column], kept: list[str], name: str) -> DataFrame:
    """Running sums of values that aren't negative, along each group.

    A group is cut into blocks.  Each block is summed alone, and what the blocks before it hold is added after,
    so one very long group spreads over many tasks."""
    within = Window.partitionBy(group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = stored(df.select(group, block, *kept, *(F.sum(value).over(within).alias(key) for key, value in sums.items())), name)
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = local.groupBy(group, block).agg(*(F.max(key).alias(key) for key in sums))
    # Only groups of several blocks carry anything over, so this table is small.
    carried = stored(totals.select(group, block, *(F.sum(key).over(before).alias(f"_{key}") for key in sums)).where(f"_{next(iter(sums))} is not null"), name)
    both = local.join(carried, [group, block], "left")
    return both.select(group, *kept, *((F.col(key) + F.coalesce(f"_{key}", F.lit(0))).alias(key) for key in sums))


def _spread_join(rows: DataFrame, known: DataFrame, keys: list[str], size: str, share: int = 10_000) -> DataFrame:
    """Join ``rows`` to the one row of ``known`` that has their keys; ``size`` says how many rows have them.

    Keys of more than one ``share``-th of all rows are joined by broadcast.  There are fewer than ``share`` of
    them at any scale, and without them no task gets a large part of the rows."""
    limit = rows.count() // share + 1
    frequent = known.where(F.col(size) > limit)
    common = rows.join(F.broadcast(frequent), keys)
    rest = rows.join(F.broadcast(frequent.select(keys)), keys, "left_anti").join(known.where(F.col(size) <= limit), keys)
    return common.unionByName(rest)


@F.pandas_udf(ArrayType(LongType()))
def _element(position: pd.Series, first: pd.Series, second: pd.Series) -> pd.Series:
    """What a turn at a position adds to its conversation's product, in each field."""
    found = np.empty((len(position), len(_LANES)), dtype=np.int64)
    halves = [part for hashes in (first, second) for part in (hashes.to_numpy() & 0x7FFFFFFF, hashes.to_numpy() >> 32 & 0x7FFFFFFF)]
    for lane, weight in enumerate(_WEIGHTS):
        left, square = position.to_numpy().copy(), weight % _PRIME
        value = halves[lane] % _PRIME
        while left.any():
            value = np.where(left & 1, value * square % _PRIME, value)
            square, left = square * square % _PRIME, left >> 1
        found[:, lane] = value
    return pd.Series(list(found))


def turn_products(conversations: DataFrame) -> DataFrame:
    """For each turn its place in its conversation (from 1), the product up to it, its hashes and its length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.expr(f"coalesce(turn div {_BLOCK}, -9223372036854775807)").alias("block"),
        F.xxhash64(role, text).alias("hash"), F.xxhash64(text, F.lit(7), role).alias("hash2"), F.length(text).cast("long").alias("n_chars"),
    )
    facts = ["hash", "hash2", "n_chars"]
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = _continued(turns, "conv_id", "block", order, {"position": F.lit(1)}, facts, "turn_places")
    placed = placed.withColumn("element", _element("position", "hash", "hash2")).withColumn("block", F.expr(f"position div {_BLOCK}"))
    sums = {lane: F.col("element")[i] for i, lane in enumerate(_LANES)}
    summed = _continued(placed, "conv_id", "block", [F.col("position")], sums, ["position", *facts], "turn_products")
    return summed.withColumns({lane: F.col(lane) % _PRIME for lane in _LANES})


def _check_hashes(conversations: DataFrame) -> None:
    """Stop if two different turns share both hashes, which makes equal hashes mean equal turns."""
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    different = conversations.select(role, text).distinct()
    hashes = different.select(F.xxhash64("role", "text").alias("hash"), F.xxhash64("text", F.lit(7), "role").alias("hash2"))
    if not hashes.groupBy("hash", "hash2").count().where("count > 1").isEmpty():
        raise RuntimeError("two different turns have the same 128-bit hash")


def rebuilt_prefixes(conversations: DataFrame, bases: DataFrame, longest_head: int) -> DataFrame:
    """Every prefix of every conversation as it reads once its base's turns are put in front: its ``depth``, its
    product, and the hashes and length of its last turn.  ``length`` is the whole conversation's."""
    turns = stored(turn_products(conversations), "turns")
    head = F.when(F.col("position") <= longest_head, F.struct("position", *_LANES, "hash", "hash2", "n_chars"))
    sizes = stored(turns.groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(head)).alias("head")), "heads")
    heads = sizes.select(F.col("conv_id").alias("base"), F.col("head").alias("lent"))
    known = sizes.join(bases.select("conv_id", "base", "shared"), "conv_id").join(heads, "base", "left")
    taken = F.least("shared", F.coalesce(F.array_size("lent"), F.lit(0)))
    known = known.withColumn("taken", taken).withColumn("length", F.col("taken") + F.greatest(F.col("n_turns") - F.col("shared"), F.lit(0)))

    def product(turns: str, count: str, lane: str) -> Column:
        return F.expr(f"coalesce(try_element_at({turns}, cast(nullif({count}, 0) as int)).{lane}, 0)")

    # Own turns move from behind their first ``shared`` ones to behind those taken from the base.
    moved = {lane: [pow(weight, -step, _PRIME) for step in range(longest_head + 1)] for lane, weight in zip(_LANES, _WEIGHTS)}
    plan = stored(known.select(
        "conv_id", "n_turns", "shared", "taken", "length", F.slice("lent", F.lit(1), F.col("taken")).alias("lent"),
        *(product("lent", "taken", lane).alias(f"lent_{lane}") for lane in _LANES),
        *(product("head", "shared", lane).alias(f"own_{lane}") for lane in _LANES),
        *(F.expr(f"array({', '.join(f'{by}L' for by in moved[lane])})[shared - taken]").alias(f"by_{lane}") for lane in _LANES),
    ), "continuations")
    facts = [*_LANES, "hash", "hash2", "n_chars"]
    none = [F.lit(0).cast("long").alias(name) for name in facts]
    top = plan.select("conv_id", F.lit(0).cast("long").alias("depth"), "length", *none)
    lent = plan.select("conv_id", "length", F.explode("lent").alias("t")).select(
        "conv_id", F.col("t.position").alias("depth"), "length", *(F.col(f"t.{name}").alias(name) for name in facts)
    )
    own = _spread_join(turns, plan.where("n_turns > shared").drop("lent"), ["conv_id"], "n_turns").where("position > shared").select(
        "conv_id", (F.col("position") - F.col("shared") + F.col("taken")).alias("depth"), "length",
        *(F.expr(f"(lent_{lane} + ({lane} - own_{lane} + {_PRIME}) % {_PRIME} * by_{lane}) % {_PRIME}").alias(lane) for lane in _LANES),
        "hash", "hash2", "n_chars",
    )
    return top.unionByName(lent).unionByName(own)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids; their parts arrive in order, so a node of any size is hashed as it streams by."""
    node, state = None, None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"first": pa.array(firsts, pa.int64()), "depth": pa.array(depths, pa.int64()), "ends": pa.array(ends, pa.string())})

    for batch in batches:
        firsts, depths, ends = [], [], []
        for first, depth, ids in zip(*(batch.column(name).to_pylist() for name in ("first", "depth", "ids"))):
            if (first, depth) == node:
                state.update(b",")
            else:
                if node:
                    firsts.append(node[0]), depths.append(node[1]), ends.append(state.hexdigest())
                node, state = (first, depth), hashlib.sha256()
            state.update(ids.encode())
        yield closed()
    if node:
        firsts, depths, ends = [node[0]], [node[1]], [state.hexdigest()]
        yield closed()


def prefix_trie(conversations: DataFrame, bases: DataFrame, longest_head: int = 5) -> DataFrame:
    """The trie of ``conversations(conv_id, turn, role, text)``.

    ``bases(conv_id, base, shared)`` says for each conversation that its first ``shared`` turns (at most
    ``longest_head``) are replaced by as many of the conversation ``base``, or by all if that has fewer, or by none
    if it doesn't exist.  Turns are ordered by ``turn``, null first, then by role and text; null roles and texts are
    empty; repeated rows are turns of their own; rows without ``conv_id`` are left out.  No conversations, no trie.

    One row for each node, which is a sequence of turns that at least one conversation starts with, the empty one
    included: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (characters that storing the subtree's turns once
    saves) and ``ends_sha256`` (of the ids of conversations that end there, ascending, joined by commas).
    """
    _check_hashes(conversations)
    prefixes = stored(rebuilt_prefixes(conversations, bases, longest_head), "prefixes")
    key = ["depth", *_LANES]
    nodes = prefixes.groupBy(*key).agg(
        F.min("conv_id").alias("first"), F.count("*").alias("n_convs"), F.max("length").alias("longest"),
        ((F.min("hash") == F.max("hash")) & (F.min("hash2") == F.max("hash2"))).alias("same"),
    )
    nodes = stored(nodes, "trie_nodes")
    if not nodes.where("not same").isEmpty():
        raise RuntimeError("conversations that differ have the same fingerprint")

    # A node is charged to its smallest member.  What a member is charged with from a depth downwards, summed over
    # all members, is then what the whole subtree holds.
    charged = F.col("conv_id") == F.col("first")
    sums = {
        "below": F.when(charged, 1).otherwise(0),
        "leaves": F.when(charged & (F.col("depth") == F.col("longest")), 1).otherwise(0),
        "saved": F.when(charged, (F.col("n_convs") - 1) * F.col("n_chars")).otherwise(0),
    }
    members = _spread_join(prefixes.drop("hash", "hash2"), nodes.drop("same"), key, "n_convs").withColumn("block", F.expr(f"-(depth div {_BLOCK})"))
    members = stored(_continued(members, "conv_id", "block", [F.col("depth").desc()], sums, ["depth", "length", "first", "n_convs"], "members"), "subtrees")
    # The next node of this conversation is charged to it if all its nodes from there on are.
    parent = (F.col("depth") < F.col("length")) & (F.col("below") >= F.col("length") - F.col("depth"))
    counts = members.groupBy("first", "depth").agg(
        F.max("n_convs").alias("n_convs"), F.count_if(parent).alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )
    parents = members.where(parent).select(F.col("conv_id").alias("first"), (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent_conv_id"))
    parts = members.where("depth = length").groupBy("first", "depth", F.expr(f"conv_id div {_BLOCK}").alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ends = parts.repartition("first", "depth").sortWithinPartitions("first", "depth", "part").drop("part").mapInArrow(_digests, "first long, depth long, ends string")
    return counts.join(parents, ["first", "depth"], "left").join(ends, ["first", "depth"], "left").select(
        F.col("first").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
