"""Rare spellings of frequent words: words that differ by one letter, and which of them is the usual form.

Two words that differ by one edit agree in their first or in their last half.  So words meet in groups by half
and length, forwards and backwards, and each group is a sorted list.  A word is compared with the rest of its
list by a band of three cells of the edit matrix: neighbours in the list share their first letters and so the
rows computed for them, and once a shared beginning has two edits, all words with it are passed over.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import stored

# Letters of a word: A-Z, a-z and those of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = pa.schema([("a", pa.string()), ("n_a", pa.int64()), ("b", pa.string()), ("n_b", pa.int64())])


def word_runs(docs: DataFrame, shortest: int) -> DataFrame:
    """``doc_id`` and ``run`` for every run of at least ``shortest`` letters in the whole texts, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", _UPPER, _LOWER))


def one_edit_apart(words: list[str], same: int) -> Iterator[tuple[int, int]]:
    """Places of all pairs of a sorted list of different words that one inserted, deleted or replaced letter parts.

    All words share their first ``same`` letters."""
    shared = [same, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    for i, word in enumerate(words[:-1]):
        letters, rest = word + "\0\0", len(word)
        # Row d of the edit matrix, for the first d letters of the other word, from one letter before to one after.
        rows = [(1, 0, 1)] * (rest + 3)
        known, j = rest, i + 1
        while j < len(words):
            other = words[j]
            known = min(known, shared[j])
            before, here, after = rows[known]
            for d in range(known, min(len(other), rest + 1)):
                letter = other[d]
                before = min(before + (letter != letters[d - 1]), here + 1)
                here = min(here + (letter != letters[d]), after + 1, before + 1)
                after = min(after + (letter != letters[d + 1]), here + 1)
                known = d + 1
                rows[known] = before, here, after
                if before > 1 and here > 1 and after > 1:
                    j = bisect_left(words, other[:known] + "\U0010FFFF", j + 1)
                    # The next word differs from this one within the letters that were compared.
                    break
            else:
                if -1 <= rest - len(other) <= 1 and rows[known][rest - len(other) + 1] == 1:
                    yield i, j
                j += 1


def _links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of every group; rows come sorted by group and spelling."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found: list[tuple] = []
    for (backwards, length, half), group in groupby(rows, itemgetter(0, 1, 2)):
        spelled, counts = zip(*((word, n) for *_, word, n in group))
        if len(spelled) == 1:
            continue
        for i, j in one_edit_apart(list(spelled), len(half)):
            a, b = spelled[i], spelled[j]
            # Two longer words meet again in the next length's group, and equal first halves forwards.
            if len(a) + len(b) > 2 * length + 1:
                continue
            if backwards:
                a, b = a[::-1], b[::-1]
                if a[: length // 2] == b[: length // 2]:
                    continue
            found.append((a, counts[i], b, counts[j]))
        if len(found) >= 20_000:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), _LINK.types)], schema=_LINK)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), _LINK.types)], schema=_LINK)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of ``vocabulary(word, n)`` that are one edit apart, each once, as ``a, n_a, b, n_b``."""
    def group(backwards: str, length: str) -> str:
        word = "reverse(word)" if backwards == "true" else "word"
        half = f"({length}) - ({length}) div 2" if backwards == "true" else f"({length}) div 2"
        return f"struct({backwards} AS backwards, {length} AS length, left({word}, cast({half} as int)) AS half, {word} AS spelled)"

    # A word is the shorter one (or as long) in the groups of its own length, the longer one in those below.
    groups = [group(backwards, length) for backwards in ("false", "true") for length in ("length(word)", "length(word) - 1")]
    rows = vocabulary.select("n", F.explode(F.expr(f"array({', '.join(groups)})")).alias("g")).select("g.*", "n")
    keys = ["backwards", "length", "half"]
    return rows.repartition(*keys).sortWithinPartitions(*keys, "spelled").mapInArrow(_links, "a string, n_a long, b string, n_b long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms(word, form)`` to the last form, doubling the steps; a form is always more frequent, so this ends."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``words(word)``, one row for each occurrence, by their usual spelling.

    Counted are words of at least ``shortest`` letters with at least ``least`` occurrences (``n``).  A word's ``form``
    is the most frequent word one edit away (of equally frequent ones, the first by code points) if that occurs at
    least ``ratio`` times as often; ``root`` is the last form on the way up, or the word itself.  ``n_near`` is the
    number of words one edit away, ``form_n`` the form's count.  Null and empty words don't count.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = stored(counted, "vocabulary")
    near = near_words(vocabulary)
    near = near.selectExpr("inline(array(struct(a AS word, b AS near, n_b AS m), struct(b AS word, a AS near, n_a AS m)))")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= ratio * F.col("n")
    known = stored(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    ), "word_forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
