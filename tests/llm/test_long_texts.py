"""Very long texts: time grows in proportion to their length, and working memory stays small."""

import random
import time
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tripmart.llm.common import RollingHash, text_buffer, word_bounds, word_hashes
from tripmart.llm.credentials import secret_spans, Format
from tripmart.llm.line_windows import without_repeated_lines


def test_words_hash_alike_in_slices_of_any_size():
    words = " ".join(random.Random(1).choice(("a", "bb", "é" * 40)) for _ in range(3000))
    data, bounds = text_buffer(pa.array([words, None, words]))
    first, end = word_bounds(data, bounds)
    for size in (1, 50, 1 << 22):
        assert (word_hashes(data, first, end, size) == RollingHash(data)(first, end)).all()
    assert len(word_hashes(data, first[:0], end[:0])) == 0


def test_hashing_a_text_of_50_mb_takes_little_memory():
    data, bounds = text_buffer(pa.array(["some words " * 4_600_000]))
    first, end = word_bounds(data, bounds)
    tracemalloc.start()
    hashes = word_hashes(data, first, end)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(hashes)) == 2 and peak < 500 << 20


def test_a_file_of_keys_is_scanned_in_linear_time():
    # Made-up keys: known ones, and ones in the format learnt from examples.
    chance = random.Random(2)
    formats = [Format(["k" + "".join(chance.choice("0123456789abcdef") for _ in range(39)) for _ in range(60)])]

    def text(lines):
        return "\n".join(f"password = {chance.getrandbits(90):x}\nsee k{chance.getrandbits(156):039x}" for _ in range(lines))

    seconds = []
    for lines in (2_000, 16_000):
        began = time.process_time()
        assert len(secret_spans(text(lines), formats)) >= lines
        seconds.append(time.process_time() - began)
    assert seconds[1] < 20 * seconds[0]


def test_repeated_lines_against_covering_each_window(spark):
    chance = random.Random(3)
    texts = ["\n".join(chance.choice("abc") for _ in range(n)) for n in (0, 1, 2, 3, 9, 30, 60)] + [None, "x\ny\nz", "x\ny\nz"]
    rows = [(None if i == 3 else 100 - i, text, 7) for i, text in enumerate(texts)]
    seen, expected = set(), {}
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        lines, gone = [] if text is None else text.split("\n"), set()
        for i in range(len(lines) - 2):
            window = tuple(lines[i : i + 3])
            gone |= {i, i + 1, i + 2} if window in seen else set()
            seen.add(window)
        expected[doc_id] = (None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone), len(lines), len(gone))
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines int")).collect()
    assert {row.doc_id: (row.text, row.n_lines, row.n_removed) for row in found} == expected


def test_a_text_of_many_repeated_lines(spark):
    text = F.concat_ws("\n", F.transform(F.sequence(F.lit(1), F.lit(100_000)), lambda i: i.cast("string")))
    docs = spark.range(2).select(F.col("id").alias("doc_id"), text.alias("text"))
    began = time.monotonic()
    assert {row.doc_id: row.n_removed for row in without_repeated_lines(docs).collect()} == {0: 0, 1: 100_000}
    assert time.monotonic() - began < 60
