"""Dealing documents into shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import numbered, stored, table, unit_interval


@dataclass(frozen=True)
class Node:
    """A shard with its weight, or a region or rack that weighs what its children weigh."""

    children: tuple[Node, ...] = ()
    shard: int = -1
    own_weight: float = 0.0

    @property
    def weight(self) -> float:
        return self.own_weight + sum(child.weight for child in self.children)


def topology(shards: int, rack_size: int = 4, racks_per_region: int = 3, base: int = 24) -> Node:
    """The tree for ``shards`` shards of weight 1.

    The first ``base`` shards fill racks and regions evenly.  Every later shard is a region of
    its own, so no weight above an older shard changes when one is added.
    """
    leaves = [Node(shard=number, own_weight=1.0) for number in range(shards)]
    first, later = leaves[:base], leaves[base:]
    racks = [Node(tuple(first[i : i + rack_size])) for i in range(0, len(first), rack_size)]
    regions = [Node(tuple(racks[i : i + racks_per_region])) for i in range(0, len(racks), racks_per_region)]
    return Node((*regions, *(Node((Node((leaf,)),)) for leaf in later)))


def shard_of(key: Column | str, node: Node, place: str = "") -> Column:
    """The shard that ``key`` descends to in the tree below ``node``.

    At each level every child draws an exponential waiting time, with its weight as rate, from a
    hash of the key and the child's place; the shortest wins.  A child wins in proportion to its
    weight, and when one child's weight grows, keys move only into that child's subtree.
    """
    if not node.children:
        return F.lit(node.shard)
    below = [shard_of(key, child, f"{place}/{i}") for i, child in enumerate(node.children)]
    if len(below) == 1:
        return below[0]
    waits = [
        F.struct((-F.log(unit_interval(F.lit(f"{place}/{i}"), key)) / child.weight).alias("wait"), F.lit(i).alias("child"))
        for i, child in enumerate(node.children)
    ]
    winner = F.array_min(F.array(*waits))["child"]
    return reduce(lambda other, i: F.when(winner == i, below[i]).otherwise(other), range(1, len(below)), below[0])


def sharded(docs: DataFrame, shards: int, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with the columns ``shard`` and ``grown_shard``, the shard with one more of them.

    Only the id and the number of shards decide, so equal ids share a shard and a null id has one
    too.  Going from ``shards`` to one more moves rows only into the new shard (from 24 up).
    """
    return docs.withColumns({
        "shard": shard_of(id_column, topology(shards)),
        "grown_shard": shard_of(id_column, topology(shards + 1)),
    })


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with the size and checksum a shard writer needs.

    Null texts count as empty.  Rows that share a doc_id share the shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = stored(sharded(rows, shards), "document_shards")
    return numbered(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
