"""Exact deduplication: sorted runs of text digests, merged in rounds between partitions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import GAP_PATTERN, shuffle_width, stored, table, with_rows

_RUN = "holder int, digest binary, length long, doc_id long, row long, copies long"


def digested(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, row)`` with the SHA-256 digest and length of the text after each run of
    white space became one space.  A null text counts as empty."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), GAP_PATTERN, " ")
    return docs.select("doc_id", "row", text.alias("text")).select(
        "doc_id",
        "row",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").cast("long").alias("length"),
    )


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of equal digest and length; the batches come in digest order.

    The last entry of a batch waits for the next one, so memory stays at one batch.
    """
    held = None
    for batch in batches:
        run = pa.Table.from_batches([batch])
        if held is not None:
            run = pa.concat_tables([held, run])
        if not run.num_rows:
            continue
        # Entries arrive ordered by digest, length, doc_id and row, so the first of each is the survivor.
        merged = run.group_by(["holder", "digest", "length"], use_threads=False).aggregate(
            [("doc_id", "first"), ("row", "first"), ("copies", "sum")]
        )
        merged = merged.rename_columns(["holder", "digest", "length", "doc_id", "row", "copies"]).cast(run.schema)
        held = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def merged_runs(digests: DataFrame, fan_in: int = 4) -> DataFrame:
    """One entry for each distinct text: its smallest ``doc_id`` (with that row's number) and its
    number of copies.

    Each partition starts with one sorted run.  In every round, groups of ``fan_in`` partitions
    exchange the parts of their runs, each keeps the digests whose next digits name it, and merges
    what it got into one sorted run with one entry per text.  After the last round each text has
    one entry overall.  Copies shrink to one entry a partition before the first exchange, so a
    text that fills a third of the table costs no more than another.  Null ids come last.
    """
    rounds, holders = 1, fan_in
    while holders < shuffle_width(digests.sparkSession):
        rounds, holders = rounds + 1, holders * fan_in
    order = ["holder", "digest", "length", F.col("doc_id").asc_nulls_last(), "row"]
    place = F.expr(f"pmod(xxhash64(digest), {holders})")
    runs = digests.select(
        (F.spark_partition_id() % holders).alias("holder"), "digest", "length", "doc_id", "row", F.lit(1).cast("long").alias("copies")
    )
    runs = runs.sortWithinPartitions(*order).mapInArrow(_merge_runs, _RUN)
    for step in range(rounds):
        digit = fan_in**step
        own = F.floor(F.col("holder") / digit) % fan_in
        wanted = F.floor(place / digit) % fan_in
        runs = (
            runs.withColumn("holder", (F.col("holder") + (wanted - own) * digit).cast("int"))
            .repartitionById(holders, "holder")
            .sortWithinPartitions(*order)
            .mapInArrow(_merge_runs, _RUN)
        )
    return runs.drop("holder")


def decided(digests: DataFrame) -> DataFrame:
    """``digests`` with the id that stays for each text, its number of copies, and whether the row stays."""
    stays = merged_runs(digests).withColumnsRenamed({"doc_id": "keep_id", "row": "_stays", "copies": "group_size"})
    return digests.join(stays, ["digest", "length"]).withColumn("kept", F.col("row") == F.col("_stays"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: the id that stays for its text, the number of rows
    with that text, whether this row stays, and the text's digest.

    Texts are equal when they agree after each run of white space became one space; a null text is
    an empty one.  Exactly one row of equal texts stays: the one with the smallest ``doc_id``, and
    among rows that repeat that id, one of them.
    """
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return decided(stored(digested(rows), "text_digests")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by :func:`exact_duplicates`, with all their columns."""
    rows = with_rows(docs)
    digests = stored(digested(rows.select("doc_id", "text", F.col("_row").alias("row"))), "text_digests")
    return rows.join(decided(digests).where("kept").select(F.col("row").alias("_row")), "_row", "left_semi").drop("_row")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The decision on every row of the ``documents`` table."""
    return exact_duplicates(table(spark, folder, "documents"))
