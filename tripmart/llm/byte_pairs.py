"""Byte-level byte-pair encoding and decoding by a table of ranks."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.common import pieces, table

# How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space before a space: such texts are cut only at spaces after another character.
_SPACED = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")
_compiled = cache(regex.compile)
# A letter run and one of these after it are two pieces.
_MARKS = tuple(".,;:!?")


class PerfectHash:
    """A minimal perfect hash of fixed keys: n keys fill n slots, and a look-up reads one slot.

    Keys fall into n buckets.  A bucket of several keys stores the first seed that sends all of them to
    free slots; a bucket of one key stores its slot, as a negative number.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.keys: list[bytes] = [b""] * n
        self.values = np.zeros(n, dtype=np.int64)
        self.seeds = [0] * n
        buckets: list[list[int]] = [[] for _ in range(n)]
        for i, key in enumerate(keys):
            buckets[xxhash.xxh3_64_intdigest(key) % n].append(i)
        free = bytearray(b"\1") * n
        order = sorted((b for b in range(n) if buckets[b]), key=lambda b: -len(buckets[b]))
        for b in order:
            members = buckets[b]
            if len(members) == 1:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(keys[i], seed) % n for i in members}
                if len(slots) == len(members) and all(free[slot] for slot in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for i in members:
                self._put(xxhash.xxh3_64_intdigest(keys[i], seed) % n, keys[i], i, free)
        rest = iter(np.flatnonzero(np.frombuffer(bytes(free), dtype=np.uint8)).tolist())
        for b in order:
            if len(buckets[b]) == 1:
                slot = next(rest)
                self.seeds[b] = -slot - 1
                self._put(slot, keys[buckets[b][0]], buckets[b][0], free)
        self.values = self.values.tolist()

    def _put(self, slot: int, key: bytes, value: int, free: bytearray) -> None:
        self.keys[slot], self.values[slot], free[slot] = key, value, 0

    def get(self, key: bytes) -> int:
        """The key's place in the list it was built from, or -1."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % len(self.seeds)
        return self.values[slot] if self.keys[slot] == key else -1


class Encoder:
    """Encodes and decodes texts by a rank file (a base64 token and its rank on each line)."""

    def __init__(self, path: str, split: str = SPLIT, remembered: int = 300_000):
        with open(path, "rb") as lines:
            ranks = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
        self.tokens = {rank: token for rank, token in ranks}
        self.ids = [rank for rank, _ in ranks]
        self.decimals = {rank: b"%d" % rank for rank in self.ids}
        self.whole = PerfectHash([token for _, token in ranks])
        known = {token: rank for rank, token in ranks}
        self.bytes = [known[bytes([byte])] for byte in range(256)]
        # What two neighbouring tokens merge into, for every way to cut a token in two.
        self.pairs = {
            known[token[:cut]] << 32 | known[token[cut:]]: rank
            for rank, token in ranks
            for cut in range(1, len(token))
            if token[:cut] in known and token[cut:] in known
        }
        self.split, self.remembered = split, remembered
        # What stretches encode to: those after a space, without it, and those that start without one.
        self.spaced: dict[str, tuple[int, ...]] = {}
        self.unspaced: dict[str, tuple[int, ...]] = {}
        # What was remembered before these were last emptied.
        self.older: dict[str, tuple[int, ...]] = {}

    def rank(self, token: bytes) -> int:
        """The token's rank, or -1."""
        place = self.whole.get(token)
        return self.ids[place] if place >= 0 else -1

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Merge neighbouring parts, lowest rank first and leftmost among equals.

        The parts are linked by their first bytes; a heap holds the possible merges, and one whose parts
        have changed meanwhile is passed over.  Time grows as n log n, for pieces of any length.
        """
        n, joined, push = len(piece), self.pairs.get, heapq.heappush
        shift = n.bit_length()
        place = (1 << shift) - 1
        part = list(map(self.bytes.__getitem__, piece))
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # The rank that each part would merge into with the next; the heap orders them by rank and place.
        merge = [joined(left << 32 | right) for left, right in zip(part, part[1:])]
        merge.append(None)
        heap = [rank << shift | i for i, rank in enumerate(merge) if rank is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            i, rank = entry & place, entry >> shift
            if merge[i] != rank:
                continue
            j = after[i]
            k = after[i] = after[j]
            part[i], part[j], merge[j], merge[i] = rank, -1, None, None
            if k < n:
                before[k] = i
                new = merge[i] = joined(rank << 32 | part[k])
                if new is not None:
                    push(heap, new << shift | i)
            if i:
                h = before[i]
                new = merge[h] = joined(part[h] << 32 | rank)
                if new is not None:
                    push(heap, new << shift | h)
        return tuple([token for token in part if token >= 0])

    def encode(self, text: str) -> list[int]:
        """The text's token ids.

        No piece holds white space after another character, so a text may be cut before each space that
        follows one, and what a stretch between cuts encodes to is remembered while there is room."""
        stretches = _CUT.split(text) if _SPACED.search(text) else text.split(" ")
        found = list(map(self.spaced.get, stretches))
        found[0] = self._learned(stretches[0])
        if None in found:
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = self._learned(" " + stretches[i])
        return list(chain.from_iterable(found))

    def stretch(self, stretch: str) -> tuple[int, ...]:
        """The token ids of what stands between two cuts."""
        return self._learned(stretch)

    def spaced_stretch(self, stretch: str) -> tuple[int, ...]:
        """The token ids of a stretch with a space before it."""
        ids = self.spaced.get(stretch)
        return self._learned(" " + stretch) if ids is None else ids

    def _learned(self, stretch: str) -> tuple[int, ...]:
        """Encode a stretch, piece by piece, and remember it."""
        memory, key = (self.spaced, stretch[1:]) if stretch[:1] == " " else (self.unspaced, stretch)
        ids = memory.get(key) or self.older.get(stretch)
        if ids is None:
            split = self._pieces(stretch)
            if len(split) == 1:
                raw = stretch.encode()
                rank = self.rank(raw)
                ids = (rank,) if rank >= 0 else self.merged(raw)
            else:
                ids = tuple(chain.from_iterable(map(self._learned, split)))
        if len(memory) >= self.remembered:
            # Words that come again are taken over from the older ones; the others make room.
            self.older = {f" {word}": known for word, known in self.spaced.items()} | self.unspaced
            self.spaced.clear()
            self.unspaced.clear()
        if len(key) < 64:
            memory[key] = ids
        return ids

    def _pieces(self, stretch: str) -> list[str]:
        """Split a stretch as the vocabulary does; common words need no pattern for that."""
        word = stretch[:-1] if stretch[-1:] in _MARKS else stretch
        letters = word[word[:1] == " " :]
        if letters.isalpha() and max(letters) < "\u0250":
            return [word] if word is stretch else [word, stretch[-1]]
        return _compiled(self.split).findall(stretch)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _stretches(texts: pa.Array) -> pa.Array:
    """The stretches of each text, as :meth:`Encoder.encode` cuts them, without the spaces between."""
    spaced = pc.match_substring_regex(texts, r"[\pZ\s\x0b\x1c-\x1f\x85] ")
    cut = pa.array([_CUT.split(text) for text in texts.filter(spaced).to_pylist()], pa.large_list(pa.large_string()))
    plain = pc.split_pattern(texts.filter(pc.invert(spaced)), " ").cast(cut.type)
    place = np.argsort(np.argsort(spaced.to_numpy(zero_copy_only=False), kind="stable"))
    return pa.concat_arrays([plain, cut]).take(pa.array(place))


def _ids(texts: pa.Array, encoder: Encoder) -> pa.ListArray:
    """The token ids of each text.  Each different stretch is encoded once; texts are put together from the results."""
    cut = _stretches(texts.cast(pa.large_string()).fill_null(""))
    bounds = cut.offsets.to_numpy() - cut.offsets[0].as_py()
    words = cut.flatten().dictionary_encode()
    known, which = words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64)
    # A text's first stretch has no space before it.
    opening, where = np.unique(which[bounds[:-1]], return_inverse=True)
    which[bounds[:-1]] = len(known) + where
    ids = [*map(encoder.spaced_stretch, known), *(encoder.stretch(known[i]) for i in opening)]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    parts = pa.LargeListArray.from_arrays(starts, np.fromiter(chain.from_iterable(ids), np.int32, starts[-1]))
    ends = np.concatenate([[0], np.cumsum(lengths[which])])
    return pa.ListArray.from_arrays(ends[bounds].astype(np.int32), parts.take(pa.array(which)).flatten())


def _encode(batches: Iterable[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), _ids(piece.column("text"), encoder)], ["doc_id", "ids"])


def _digest(batches: Iterable[pa.RecordBatch], encoder: Encoder) -> Iterator[pa.RecordBatch]:
    """Add the number of ids, and the digests of the ids as written and of the bytes that they decode to."""
    every = range(max(encoder.ids) + 1)
    decimals, tokens = (pa.array(map(table.get, every), pa.large_binary()) for table in (encoder.decimals, encoder.tokens))
    for batch in _encode(batches, encoder):
        ids = batch.column("ids")
        offsets = ids.offsets.cast(pa.int64())
        written, decoded = (
            pc.binary_join(pa.LargeListArray.from_arrays(offsets, table.take(ids.values)), pa.scalar(gap, pa.large_binary()))
            for table, gap in ((decimals, b" "), (tokens, b""))
        )
        digests = [pa.array([hashlib.sha256(text.as_buffer()).hexdigest() for text in texts], pa.string()) for texts in (written, decoded)]
        columns = [batch.column("doc_id"), ids, pc.list_value_length(ids).cast(pa.int64()), *digests]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoded(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text, for every row of ``docs``.

    Null and empty texts have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encode(batches, shared.value), "doc_id long, ids array<int>")


def rank_file(folder: str | None = None) -> str:
    """Path of the 50k byte-level rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode every row of ``docs`` and decode the ids again: the token ids, their number, the SHA-256 of the ids
    as decimals joined by a space, and the SHA-256 of the bytes they decode to.

    Both steps run in the same Python worker, so the vocabulary is held once."""
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(rank_file(tokenizer_folder)))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _digest(batches, shared.value),
        "doc_id long, ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of the ``documents`` table."""
    return encoded_documents(table(spark, folder, "documents")).drop("ids")
