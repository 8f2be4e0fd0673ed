"""Corpus operators against brute-force versions, on small rows that the tests make up.

The rows hold null and empty texts, repeated rows and ids, ties, and columns with clashing names.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.llm import byte_pairs, credentials, exact_duplicates, line_windows, mixing, near_duplicates
from tripmart.llm import repeated_passages, sharding, toxicity, vector_neighbours
from tripmart.llm.common import components

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho sigma tau".split()


def _text(chance, words):
    return " ".join(chance.choice(WORDS) + str(chance.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(3)
    texts = [_text(chance, n) for n in (5, 12, 40, 80, 80, 120, 200, 60)]
    near = texts[5].split()
    passage = texts[3][40:160]
    texts += [texts[2], texts[2].replace(" ", "\n"), " ".join(near[:60] + ["edited"] + near[61:]), " ".join([*near[:-1], "cut"])]
    texts += [None, "", " \t", "one", "one two", f"intro {passage} outro", f"é{passage}", texts[6] + "\n" + texts[6]]
    ids = list(range(50, 50 + len(texts)))
    chance.shuffle(ids)
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1.5) for i, t in zip(ids, texts)]
    return out + [out[0], (None, texts[1], None, None, None), (ids[3], texts[4], "de", "s1", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """``size``, ``node`` and ``row`` are names that operators use inside."""
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size double")
    return df.withColumn("node", F.lit("x")).withColumn("row", F.lit("y")).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_exact_duplicates(docs, rows, empty):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row[0])
    expected = collections.Counter(
        (i, min(x for x in ids if x is not None), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_duplicates.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, empty, width, percent):
    sets = [_shingles(row[1], width) for row in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = sorted(sorted((rows[i][0] or -1, len(sets[i])) for i in range(len(rows)) if group[i] == g) for g in set(group))
    found = collections.defaultdict(list)
    for r in near_duplicates.near_duplicates(docs, width=width, percent=percent).collect():
        found[r.group].append((r.doc_id or -1, r.n_shingles))
    assert sorted(map(sorted, found.values())) == expected
    kept = near_duplicates.without_near_duplicates(docs, width=width, percent=percent)
    assert kept.columns == docs.columns and kept.count() == len(expected)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicate_rounds_look_at_candidate_texts_only(docs, monkeypatch):
    seen, full_sets = [], near_duplicates.full_sets
    monkeypatch.setattr(near_duplicates, "full_sets", lambda texts, *rest: seen.append(texts.count()) or full_sets(texts, *rest))
    near_duplicates.near_duplicates(docs)
    assert seen and max(seen) < docs.count()


def test_near_duplicates_in_blocks(docs):
    """Comparing candidates in small blocks only gives the same groups as comparing them with central members first."""
    def groups(**options):
        found = collections.defaultdict(list)
        for r in near_duplicates.near_duplicates(docs, **options).collect():
            found[r.group].append((r.doc_id is None, r.doc_id or 0, r.n_shingles))
        return sorted(map(sorted, found.values()))

    assert groups(hubs=0, chunk=3) == groups()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    found = dict(components(spark.createDataFrame(links, "a long, b long"), "test").collect())
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 160)}


def _without_repeats(rows):
    starts = {}
    for row in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        raw = (row[1] or "").encode()
        for at in range(len(raw) - 49):
            starts.setdefault(raw[at : at + 50], row[0])
    expected = collections.Counter()
    for row in rows:
        raw = (row[1] or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 49):
            if starts[raw[at : at + 50]] != row[0]:
                gone[at : at + 50] = True
        expected[row[0], bytes(b for b, g in zip(raw, gone) if not g)] += 1
    return expected


def test_repeated_passages(docs, rows, empty):
    expected = _without_repeats(rows)
    found = repeated_passages.without_repeated_passages(docs).collect()
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in found) == expected
    assert sum(b - a for r in found for a, b in r.spans) > 500
    assert repeated_passages.without_repeated_passages(empty).count() == 0
    for frequent in (0, 2):
        one_by_one = repeated_passages.without_repeated_passages(docs, frequent=frequent).collect()
        assert collections.Counter((r.doc_id, bytes(r.kept)) for r in one_by_one) == expected


def test_a_common_line_among_different_neighbours_fills_no_bucket(spark):
    chance = random.Random(8)
    line = "".join(chance.choice("abcdefghijklmnop") for _ in range(60))
    sides = [["".join(chance.choice("qrstuvwxyz") for _ in range(40)) for _ in range(2)] for _ in range(3000)]
    rows = [(i, a + line + b) for i, (a, b) in enumerate(sides)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    _, spans = repeated_passages.covered_spans(df, 50, 20)
    sizes = [r.size for r in spans.groupBy("bucket").agg(F.sum(F.octet_length("payload")).alias("size")).collect()]
    assert max(sizes) < 1.5 * sum(sizes) / len(sizes)
    found = repeated_passages.without_repeated_passages(df).collect()
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in found) == _without_repeats(rows)


def test_repeated_lines(spark):
    a, b = "a\nb\nc\nd\ne", "x\nb\nc\nd\ne\ny\nb\nc"
    df = spark.createDataFrame([(1, a), (2, b), (3, "b\nc"), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_windows.without_repeated_lines(df).collect()}
    assert found == {1: (a, 0), 2: ("x\ny\nb\nc", 4), 3: ("b\nc", 0), 4: (None, 0), 5: ("", 0)}


def test_mix_meets_targets(spark, docs, rows, empty):
    chance = random.Random(1)
    many = [(i, chance.choice(["a", "b", "c", None]), chance.choice([0, 1, 3, 50, 51, 700])) for i in range(3000)]
    sized = spark.createDataFrame(many, "doc_id long, source string, size long")
    found = mixing.mixed_sizes(sized).collect()
    taken = collections.Counter()
    for r in found:
        taken[r.source, r.target] += r.size * r.copies
        assert 0 <= r.copies <= 2
    assert len(found) == 3000 and all(abs(words - target) <= 1 for (_, target), words in taken.items())
    assert abs(sum(taken.values()) - 1.5 * sum(row[2] for row in many)) < 4
    assert collections.Counter(mixing.mixed_sizes(sized).collect()) == collections.Counter(found)
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(empty).count() == 0


def test_encoding_equals_the_library_and_decodes_back():
    import tiktoken

    encoder = byte_pairs.Encoder(byte_pairs.rank_file())
    ranks = {token: rank for rank, token in encoder.tokens.items()}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    chance = random.Random(2)
    letters = ["a", "b", "É", "ñ", " ", "  ", "\n", "\t", "'s", "'", "7", "९", "!", ".", "漢", " ", "\x1c", "<|endoftext|>", "ing", "𝕏", "ſ"]
    texts = ["", "a" * 5000, *("".join(chance.choices(letters, k=60)) for _ in range(400))]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_token_digests(docs, rows):
    found = byte_pairs.encoded_documents(docs).collect()
    expected = collections.Counter((row[0], hashlib.sha256((row[1] or "").encode()).hexdigest()) for row in rows)
    assert collections.Counter((r.doc_id, r.decoded_sha256) for r in found) == expected


def test_encoded_documents_hold_their_token_ids(spark):
    encoder = byte_pairs.Encoder(byte_pairs.rank_file())
    texts = ["", None, " leading  and   wide gaps ", "one two two\n three", "naïve 漢字 's", "  ", "a" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: encoder.encode(text or "") for i, text in enumerate(texts)}
    for row in byte_pairs.encoded_documents(docs).collect():
        assert row.ids == expected[row.doc_id] and row.n_tokens == len(row.ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, row.ids)).encode()).hexdigest()
    assert {row.doc_id: row.ids for row in byte_pairs.encoded(docs, encoder).collect()} == expected


def test_near_vectors(spark):
    chance = np.random.default_rng(1)
    base = chance.normal(size=(12, 16))
    vectors = np.concatenate([base, base[:1].repeat(30, 0) + 0.02 * chance.normal(size=(30, 16)), base[1:3] * 3, base[3:6] + 0.1 * chance.normal(size=(3, 16))]).astype("f4")
    rows = [(i, v.tolist(), int(i == 5)) for i, v in enumerate(vectors)]
    rows += [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, [None] * 16, 0), (104, rows[0][1], None), (105, [], 0)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.array([row[2] for row in rows[: len(vectors)]])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(vectors), dtype=bool)
    low = vector_neighbours.spanned(*np.nonzero(linked), len(vectors))
    expected = {(i, int(linked[i].sum()), int(low[i])) for i in range(len(vectors))} | {(i, 0, i) for i in range(100, 106)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {tuple(r) for r in vector_neighbours.near_vectors(frame, chunk=7).collect()} == expected
    assert vector_neighbours.near_vectors(frame.where("false")).count() == 0


# Credentials made up for the tests.
SECRETS = {
    'api_key: "abc123" x': [(0, "assign", 16)],
    "secret=token:abcdefgh": [],
    "paſsword=abcdefgh": [],
    "AKIA" + "Q" * 16 + " AKIA12": [(0, "access", 20)],
    "token=" + "0a" * 12: [(0, "assign", 30), (6, "hex", 30)],
}


def test_secrets():
    for text, spans in SECRETS.items():
        assert credentials.secret_spans(text, []) == spans
    chance = random.Random(4)
    keys = ["sk_" + "".join(chance.choices("0123456789abcdef", k=24)) for _ in range(300)]
    learned = credentials.Format(keys[:200])
    assert sum(map(learned.accepts, keys[200:])) >= 90
    assert not any(map(learned.accepts, ["antidisestablishmentarianis", "4929348385146306", "2021-01-01T00.00.00_backup"]))


def test_learned_secrets_within_longer_stretches_and_short_ones():
    # All keys are made up for this test.
    chance = random.Random(6)
    for size in (24, 6):
        *keys, key = ["sk_" + "".join(chance.choices("0123456789abcdeg", k=size)) for _ in range(300)]
        learned = credentials.Format(keys + [key])
        for before, after in (("", ""), ("auth=", ""), ("https://a.example/get?sig=", "&x=1"), ("store/", "/file.txt"), ("see ", ".")):
            found = credentials.secret_spans(before + key + after, [learned])
            assert found == [(len(before), "learned", len(before) + len(key))], (before, after)


def test_shards_move_rows_only_into_a_new_one(spark):
    found = sharding.sharded(spark.range(20000).withColumnRenamed("id", "doc_id"), 24).collect()
    counts = collections.Counter(r.shard for r in found)
    assert set(counts) == set(range(24)) and max(counts.values()) < 1.25 * min(counts.values())
    assert all(r.grown_shard in (r.shard, 24) for r in found)
    assert 500 < sum(r.grown_shard == 24 for r in found) < 1100


def test_toxicity_gradients():
    words = toxicity.Words(pa.array(["a bb ccc dd", "x yy zz aa bb", None, "qq"]))
    network = toxicity.Network(window=4, word_rows=64, group_rows=64, width=3, hidden=2)
    network.weights = {name: weight.astype(float) for name, weight in network.weights.items()}
    index, _ = words.windows(4)
    labels = np.arange(len(index)) % 2

    def loss():
        logits = network.logits(network.projected(words, np.arange(len(words.ids)))[1], index)
        return np.mean(np.log1p(np.exp(logits)) - labels * logits)

    for name, (rows, values) in network.gradients(words, index, labels).items():
        full = np.zeros(network.weights[name].shape)
        np.add.at(full, slice(None) if rows is None else rows, values.reshape(full.shape) if rows is None else values)
        flat, place = network.weights[name].reshape(-1), np.abs(full).argmax()
        flat[place] += 1e-4
        more = loss()
        flat[place] -= 2e-4
        assert np.isclose((more - loss()) / 2e-4, full.flat[place], rtol=1e-3, atol=1e-8), name
        flat[place] += 1e-4


def test_toxicity_scores_a_window_from_every_word():
    network = toxicity.Network(seed=3)
    chance = random.Random(4)
    texts = [" ".join(f"w{chance.randrange(300)}" for _ in range(n)) for n in (90, 0, 24, 7, 25, 1500)]
    found = network.text_logits(pa.array(texts))
    for text, logit in zip(texts, found):
        split = text.split()
        alone = [" ".join(split[i : i + network.window]) for i in range(max(1, len(split) - network.window + 1))]
        words = toxicity.Words(pa.array(alone))
        each = network.logits(network.projected(words, np.arange(len(words.ids)))[1], words.windows(network.window)[0])
        assert len(each) == len(alone) and np.isclose(logit, each.max(), atol=1e-4)


def test_scores_of_neighbouring_windows_are_exact_for_strong_weights():
    network = toxicity.Network(window=6, word_rows=64, group_rows=64, width=4, hidden=3, seed=8)
    chance = np.random.default_rng(2)
    gates, number = chance.normal(scale=3, size=(3, 2, 50, 3)), chance.integers(0, 50, 3000)
    network.weights = {name: weight.astype(float) for name, weight in network.weights.items()}
    windows = np.lib.stride_tricks.sliding_window_view(number, network.window)
    assert np.allclose(network.sliding_logits(gates, number), network.logits(gates, windows), atol=1e-9)


@pytest.mark.parametrize("takes", [1, -2])
def test_neighbouring_windows_without_tangents_where_these_are_slow(monkeypatch, takes):
    network = toxicity.Network(window=6, word_rows=64, group_rows=64, width=4, hidden=3, seed=8)
    chance = np.random.default_rng(3)
    gates, number = chance.normal(scale=100, size=(3, 2, 50, 3)).astype(np.float32), chance.integers(0, 50, 4000)
    alone = network.logits(gates, np.lib.stride_tricks.sliding_window_view(number, network.window))
    calls, tangent = [], np.tanh
    monkeypatch.setattr(np, "tanh", lambda *args, **more: calls.append(1) or tangent(*args, **more))
    monkeypatch.setattr(toxicity, "_TANGENT_TAKES", takes)
    with np.errstate(all="raise", under="ignore"):
        found = network.sliding_logits(gates, number)
    assert bool(calls) == (takes == 1)
    assert np.isfinite(found).all() and np.allclose(found, alone, atol=1e-4)


def test_letter_groups_of_short_and_very_long_words_are_summed():
    chance = np.random.default_rng(6)
    table, counts = chance.normal(size=(50, 4)), np.array([3, 300, 1, 256, 257, 2, 40])
    first, members = np.cumsum(counts) - counts, chance.integers(0, 50, counts.sum())
    assert np.allclose(toxicity._summed(table, members, first, counts), np.add.reduceat(table[members], first))


def test_toxicity_on_held_out_documents():
    import pyarrow.parquet as pq

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (pq.read_table(f"{folder}/{name}.parquet").to_pandas() for name in ("documents", "labels"))
    both = docs.merge(labels, on="doc_id").dropna(subset=["toxic"])
    both = both.groupby("toxic").head(400).sample(frac=1, random_state=1)
    network = toxicity.trained(both.text[:600].tolist(), both.toxic[:600].tolist())
    scores = network.scores(pa.array([*both.text[600:], None, "", "!"]))
    assert ((scores[:-3] >= 0.5) == both.toxic[600:]).mean() > 0.85
    assert (scores[-3:] < 0.5).all() and ((scores >= 0) & (scores <= 1)).all()
