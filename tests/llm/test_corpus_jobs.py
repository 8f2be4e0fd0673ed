"""Whole jobs over a folder of tables against brute-force versions, and each stage of the pipeline on planted documents.

All texts, insults among them, are made up for the tests.
"""

import collections
import hashlib
import random
import re
import zlib
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import common, exact_duplicates, mixing, near_duplicates, sharding

WORDS = "river stone cloud market garden window letter season harbour engine violin copper meadow lantern bridge forest".split()
INSULTS = "worthless idiot disgusting moron pathetic scum".split()
DOCUMENTS = "doc_id long, text string, lang string, source string"


def _text(chance, words):
    return " ".join(chance.choice(WORDS) + str(chance.randrange(30)) for _ in range(words))


def _written(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def documents():
    chance = random.Random(11)
    sources = ["web", "web", "web", "web", "books", "news", "ärzte", None]
    rows = [(i, _text(chance, chance.randrange(1, 90)), "en", chance.choice(sources)) for i in range(400)]
    return rows + [(400, None, None, "web"), (401, "", "en", None), (402, " \t\n", "en", "books"), (403, rows[5][1], "en", "news"), (404, "é" * 3000, "fr", "web")]


def _targets(sizes):
    """Words by weight, reshared one round after another until no source is above twice its size."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}
    left, full, open_ = Fraction(sum(sizes.values()) * 3, 2), {}, set(order)
    while open_:
        rate = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not above:
            return full | {s: rate * weight[s] for s in open_}
        for source in above:
            full[source] = Fraction(2 * sizes[source])
            left -= full[source]
        open_ -= above
    return full


def test_mix_of_a_folder(spark, scratch, documents):
    folder = _written(spark, scratch, documents=(documents, DOCUMENTS))
    size = {row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in documents}
    totals = collections.Counter()
    for row in documents:
        totals[row[3]] += size[row[0]]
    targets, source = _targets(totals), {row[0]: row[3] for row in documents}
    found = mixing.document_mix(spark, folder).collect()
    assert sorted(row.doc_id for row in found) == sorted(size)
    taken = collections.Counter()
    for row in found:
        assert (row["size"], row.source_size) == (size[row.doc_id], totals[source[row.doc_id]])
        assert row.target == pytest.approx(float(targets[source[row.doc_id]]))
        assert row.taken in {copies * row["size"] for copies in range(3)}
        taken[source[row.doc_id]] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 2 for s in totals)
    assert sorted(found) == sorted(mixing.document_mix(spark, folder).collect())


def test_shards_of_a_folder(spark, scratch, documents):
    found = sharding.document_shards(spark, _written(spark, scratch, documents=(documents, DOCUMENTS))).collect()
    text = {row[0]: (row[1] or "").encode() for row in documents}
    assert {row.doc_id: (row["size"], row.text_crc32) for row in found} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in text.items()}
    slots = collections.defaultdict(list)
    for row in found:
        assert row.law == "key" and row.grown_shard in (row.shard, 24)
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(24)) and len(slots) > 20
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    assert any(row.grown_shard == 24 for row in found)


@pytest.mark.parametrize("job", [mixing.document_mix, sharding.document_shards])
def test_folder_without_documents(spark, scratch, job):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    assert job(spark, scratch).count() == 0


def test_toxic_stage_drops_toxic_documents_and_keeps_the_rest(spark, scratch):
    chance = random.Random(4)
    rows, labels = [], []
    for i in range(240):
        words = _text(chance, 60).split()
        if i % 3 == 0:
            at = chance.randrange(50)
            words[at : at + 5] = ["you", *chance.sample(INSULTS, 4)]
        rows.append((i, " ".join(words), "en", "web"))
        labels.append((i, int(i % 3 == 0)))
    folder = _written(spark, scratch, labels=(labels, "doc_id long, toxic int"))
    docs = spark.createDataFrame(rows + [(240, None, None, None)], DOCUMENTS)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    left = {row.doc_id for row in kept.collect()}
    assert sum(i in left for i in range(240) if i % 3 == 0) <= 4
    assert sum(i not in left for i in range(241) if i % 3) <= 4


def test_copy_stages_keep_one_document_of_each_group(spark, scratch):
    chance = random.Random(6)
    texts = [_text(chance, 120) for _ in range(30)]
    near = [" ".join(text.split()[:-2] + ["changed", "end"]) for text in texts[:10]]
    rows = [(i, text, "en", "web") for i, text in enumerate(texts + near + [text.replace(" ", "\n") for text in texts[10:20]] * 2 + [None, ""])]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    without_exact = corpus_pipeline.drop_exact_copies(spark, docs, scratch)
    assert without_exact.columns == docs.columns
    assert sorted(row.doc_id for row in without_exact.collect()) == [*range(40), 60]
    without_near = corpus_pipeline.drop_near_copies(spark, without_exact, scratch)
    assert without_near.columns == docs.columns
    assert sorted(row.doc_id for row in without_near.collect()) == [*range(30), 60]


def test_mix_and_encode_stages(spark, scratch, documents):
    docs = spark.createDataFrame(documents, DOCUMENTS)
    taken = {row.doc_id: row.taken for row in mixing.document_mix(spark, _written(spark, scratch, documents=(documents, DOCUMENTS))).collect()}
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert sum(len((row.text or "").split()) for row in rows) == pytest.approx(sum(taken.values()), abs=10)
    encoded = corpus_pipeline.encode(spark, mixed, scratch).collect()
    assert collections.Counter((row.doc_id, row.decoded_sha256) for row in encoded) == collections.Counter(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest()) for row in rows
    )


def test_stages_store_no_copy_of_all_texts(spark, scratch, documents, monkeypatch):
    # Rows that repeat an id, or another row, are told apart by their place in the files.
    rows = documents + [documents[5], (None, documents[5][1], None, None), (7, "another text", "en", "web")]
    docs = spark.read.parquet(f"{_written(spark, scratch, documents=(rows, DOCUMENTS))}/documents.parquet")
    names, store = [], common.stored
    for module in (common, exact_duplicates, mixing, near_duplicates):
        monkeypatch.setattr(module, "stored", lambda df, name: (names.append(name) if "text" in df.columns else None) or store(df, name))
    numbers = [row._row for row in common.with_rows(docs).select("_row").collect()]
    assert len(set(numbers)) == len(rows)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    texts = [re.sub(r"[ \t\n]+", " ", row.text or "") for row in kept.collect()]
    assert sorted(texts) == sorted({re.sub(r"[ \t\n]+", " ", row[1] or "") for row in rows})
    corpus_pipeline.mix_sources(spark, docs, scratch).collect()
    corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()
    assert names == ["candidate_texts"]
    # A repeated row has the same place as its copy, so such rows are stored with numbers of their own.
    twice = common.with_rows(docs.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("copy")))
    assert twice.select("_row").distinct().count() == 2 * len(rows)
