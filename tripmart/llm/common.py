"""What several corpus operators need: stored intermediate tables, gapless numbering within
large groups, connected components, and reading words out of text buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import run_dir

# Word separators: the space and the five ASCII control characters from tab to return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GAP_PATTERN = r"[\x20\x09-\x0D]+"
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[9, 10, 11, 12, 13, 32]] = True


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored Parquet table ``name`` of ``folder``.

    Also lets Python workers import this package from where the driver did, which helps sessions that
    start elsewhere; a cluster gets the package with ``--py-files`` or an installation.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs a read of the file, not a recomputation,
    and columns that depend on the placement of rows stay fixed afterwards.  Storing an aggregate
    before joining it back also lets adaptive execution split a hot key's rows in that join, which it
    can't while the join reuses the aggregate's own partitioning.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_by_place(docs: DataFrame) -> DataFrame | None:
    """``docs`` with a number ``_row`` for each row by its file and its place there, the same in every read; None
    if the rows don't come straight from Parquet files."""
    # A step after the scan could repeat rows, and with them their places.
    scanned = docs._jdf.queryExecution().analyzed().children().isEmpty()
    try:
        place = docs.metadataColumn("_metadata")
        here = docs.select("*", place["file_path"].alias("_file"), place["row_index"].alias("_place"))
    except AnalysisException:
        scanned = False
    if not scanned:
        return None
    # The window holds one row a file.
    number = F.row_number().over(Window.orderBy("_file")).cast("long")
    files = stored(here.select("_file").distinct().withColumn("_number", number), "file_numbers")
    return here.join(files, "_file").withColumn("_row", F.shiftleft("_number", 40) + F.col("_place")).drop("_file", "_place", "_number")


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` of its own for each row, the same in every read.

    Rows of Parquet files are numbered by place, which needs no copy of their texts; others are stored with
    their numbers."""
    placed = rows_by_place(docs)
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents") if placed is None else placed


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which a deployment fits to its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add the gapless position, from 0, of each row in its group.

    No task orders a whole group: a group of n rows is dealt by hash into about sqrt(n) parts,
    each part is ordered alone, and the parts' sizes give every part its first position.
    ``keys`` must not be null.  Rows equal in ``order`` may swap positions, so ``order`` should
    tell rows apart.  ``df`` is read twice and must give the same rows each time.
    """
    sizes = stored(df.groupBy(*keys).agg(F.count("*").alias("_n")), "group_sizes")
    dealt = df.join(sizes, keys).withColumn(
        "_part", F.expr(f"pmod(xxhash64({', '.join(order)}, 7), cast(ceil(sqrt(_n)) as bigint))")
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, "_part").agg(F.count("*").alias("_rows"))
        .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .drop("_rows")
    )
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order))
    return (
        dealt.withColumn("_within", within)
        .join(starts, [*keys, "_part"])
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_n", "_part", "_within", "_start")
    )


def components(links: DataFrame, name: str, max_rounds: int = 60) -> DataFrame:
    """Connected components of ``links(a, b)``: one row ``(node, component)`` for each node that
    has a link, where ``component`` is the smallest node reachable.

    Alternates the large-star and small-star steps: each node's neighbours are hung below the
    smallest of them, until every link leads straight to its component's smallest node.  The
    minimum is an aggregate and is joined back, so a node with very many links is never
    gathered into one task.
    """
    stars = stored(_oriented(links), name)
    for _ in range(max_rounds):
        if _settled(stars):
            break
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a")), name)
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(_oriented(large), name)
        least = stored(large.groupBy("a").agg(F.min("b").alias("low")), name)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(_oriented(small.union(least.select("a", F.col("low").alias("b")))), name)
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", F.col("b").alias("component")).distinct()
    )


def _settled(stars: DataFrame) -> bool:
    """Whether every node hangs below one other that hangs below none."""
    hung = stars.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    roots = stars.select("b", F.lit(0), F.lit(1))
    return hung.union(roots).groupBy("node").agg((F.sum("up") + F.max("down")).alias("ends")).where("ends > 1").isEmpty()


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def spanned(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest one it is connected to by the links ``(a, b)``."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of an Arrow column end to end, and the texts' bounds in them
    (one more than there are texts).  Null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word in a text buffer; no word crosses a text's bound.
    ``separators`` says for each of the 256 bytes whether it parts words."""
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cut = bounds[1:-1][bounds[1:-1] < len(data)]
    first[cut] = inside[cut]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that close inputs get unrelated results."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """64-bit polynomial hashes of many ranges of one byte buffer, each from two prefix sums."""

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)
    LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    _powers = np.ones((2, 1), dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if n >= self._powers.shape[1]:
            steps = np.full((2, n + n // 4 + 1), self.BASE, dtype=np.uint64)
            steps[1] = self.INVERSE
            steps[:, 0] = 1
            type(self)._powers = np.multiply.accumulate(steps, axis=1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.LETTERS[data] * self._powers[0, :n], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each place that has so many."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self._powers[1, : len(self.sums) - length] + np.uint64(length))

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``first`` to before ``end``, whatever their place."""
        length = (end - first).astype(np.uint64)
        return mixed((self.sums[end] - self.sums[first]) * self._powers[1, first] + length)


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray, slice_bytes: int = 1 << 22) -> np.ndarray:
    """Hashes of words that follow each other in a text buffer, taken in slices, so that a very long text
    needs no more working memory than a short one."""
    found = np.empty(len(first), dtype=np.uint64)
    at = 0
    while at < len(first):
        start = first[at]
        stop = max(at + 1, int(np.searchsorted(end, start + slice_bytes, side="right")))
        found[at:stop] = RollingHash(data[start : end[stop - 1]])(first[at:stop] - start, end[at:stop] - start)
        at = stop
    return found


def unit_interval(*columns: Column | str) -> Column:
    """A draw in (0, 1) that depends only on the given columns."""
    return (F.expr("0D") + F.shiftrightunsigned(F.xxhash64(*columns), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def pieces(batches: Iterable[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column so that each holds about ``size`` bytes of text, or one
    longer text.  No row is left out; working memory follows the piece, not the batch."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column("text")), 0), dtype=np.int64)
        group = (np.cumsum(lengths) - lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
