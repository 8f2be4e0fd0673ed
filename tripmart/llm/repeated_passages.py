"""Removing passages that repeat an earlier document's, byte for byte, at any place.

A passage counts when a string of ``length`` bytes also starts in a document with a smaller id.  Sorting all
suffixes of a corpus would ship every byte ``length`` times.  Instead the work is blockwise:

1. A cover sample: in every string of ``length`` bytes the position whose short string has the smallest
   hash.  Equal strings have it at the same offset, wherever they stand, which is what a difference cover
   provides, with a third of its positions.
2. Positions whose short string occurs in one document only drop out, with all suffixes around them.
3. The remaining suffixes go into buckets by the short string, and each bucket is sorted one range of short
   strings at a time: by the first eight bytes, and where those tie, by a precomputed rank (a hash) of the
   string's whole length.  Neighbours of equal rank are then compared byte by byte.
4. A short string that very many runs share, such as a line found in many documents among different
   neighbours, would fill one bucket.  Its strings go into buckets by the hash of their whole length instead,
   each once from a block, with the smallest id there.

Texts are shuffled once, and every step works on blocks and buckets whose number follows the session's
shuffle partitions, so their size doesn't grow with the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import RollingHash, shuffle_width, table, text_buffer

_LAST = np.iinfo(np.int64).max
_SLICE = 1 << 21
_MESSAGE = "block int, bucket int, payload binary"


def sample_runs(data: np.ndarray, bounds: np.ndarray, length: int, short: int) -> tuple[np.ndarray, ...]:
    """Runs of strings (of ``length`` bytes, within one text) that share their sampled position.

    Returns each run's first start, its number of strings, the hash of its short string and the hash of all
    its bytes.  Long buffers are taken in slices, which only cuts some runs in two.
    """
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
    for at in range(0, len(data) - length + 1, _SLICE):
        part = data[at : at + _SLICE + length - 1]
        rolling = RollingHash(part)
        hashes = rolling.every(short)
        keys = (hashes & np.uint64(~0xFFFFFF & 0xFFFFFFFFFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        wide, reach = length - short + 1, 1
        while reach * 2 <= wide:
            keys, reach = np.minimum(keys[:-reach], keys[reach:]), reach * 2
        if reach < wide:
            keys = np.minimum(keys[: len(keys) - (wide - reach)], keys[wide - reach :])
        sampled = (keys & np.uint64(0xFFFFFF)).astype(np.int64)
        crossing = np.zeros(len(sampled) + 1, dtype=np.int64)
        inner = bounds[1:-1] - at
        inner = inner[(inner > 0) & (inner < len(part))]
        np.add.at(crossing, np.minimum(np.maximum(inner - length + 1, 0), len(sampled)), 1)
        np.add.at(crossing, np.minimum(inner, len(sampled)), -1)
        within = np.cumsum(crossing[:-1]) == 0
        changes = np.ones(len(sampled), dtype=bool)
        changes[1:] = (sampled[1:] != sampled[:-1]) | (within[1:] != within[:-1])
        first = np.flatnonzero(changes)
        many = np.diff(np.append(first, len(sampled)))
        real = within[first]
        first, many = first[real], many[real]
        parts.append((first + at, many, hashes[sampled[first]], rolling(first, first + many + length - 1)))
    return tuple(np.concatenate(column) for column in zip(*parts))


class _Block:
    """The documents of one block with their sampled runs."""

    def __init__(self, docs: pa.Table, length: int, short: int):
        texts = docs.column("text").combine_chunks()
        self.data, self.bounds = text_buffer(texts)
        self.ids = np.asarray(docs.column("doc_id").combine_chunks().fill_null(_LAST))
        self.first, self.many, self.short, self.whole = sample_runs(self.data, self.bounds, length, short)
        self.owner = self.ids[np.searchsorted(self.bounds, self.first, side="right") - 1] if len(self.first) else self.first
        # The smallest id in this block that has each run.
        names, place = np.unique(self.whole, return_inverse=True)
        least = np.full(len(names), _LAST)
        np.minimum.at(least, place, self.owner)
        self.least = least[place]

    def places(self, strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the given strings (sorted by hash) start in the texts, and the number of each one found."""
        names = strings["name"]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        few = np.uint64((1 << 20) - 1)
        seen = np.zeros(1 << 20, dtype=bool)
        seen[names & few] = True
        for at in range(0, len(self.data) - length + 1 if len(names) else 0, _SLICE):
            hashes = RollingHash(self.data[at : at + _SLICE + length - 1]).every(length)
            here = np.flatnonzero(seen[hashes & few])
            which = np.minimum(np.searchsorted(names, hashes[here]), len(names) - 1)
            ends = self.bounds[np.searchsorted(self.bounds, here + at, side="right")]
            real = (names[which] == hashes[here]) & (here + at + length <= ends)
            here, which = here[real], which[real]
            heads = _eights(self.data[(here + at)[:, None] + np.arange(8)].ravel())[::8]
            real = heads == strings["head"][which]
            found.append((here[real] + at, which[real]))
        return tuple(np.concatenate(column) for column in zip(*found))


def _messages(block: int, buckets: np.ndarray, payloads) -> pa.Table:
    return pa.table({
        "block": pa.array(np.full(len(buckets), block), pa.int32()), "bucket": pa.array(buckets, pa.int32()), "payload": pa.array(payloads, pa.binary())
    })


def _cut(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted ``keys``, and the bounds of each."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.append(first, len(keys))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place, as a number that sorts like them."""
    found = np.zeros(max(len(data) - 7, 0), dtype=np.uint64)
    for step in range(8):
        found = found << np.uint64(8) | data[step : step + len(found)]
    return found


def _strings(many: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs whose bytes lie end to end: each string's run, its place in the run, and its first byte."""
    size = many + length - 1
    run = np.repeat(np.arange(len(many)), many)
    inside = np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)
    return run, inside, np.repeat(np.cumsum(size) - size, many) + inside


def _packed(*parts: np.ndarray) -> bytes:
    """Arrays in one payload, each after its number of bytes."""
    return b"".join(part.nbytes.to_bytes(4, "little") + part.tobytes() for part in parts)


def _unpacked(payload: pa.Scalar, *kinds) -> list[np.ndarray]:
    raw, at, parts = payload.as_buffer(), 0, []
    for kind in kinds:
        size = int.from_bytes(raw[at : at + 4], "little")
        parts.append(np.frombuffer(raw[at + 4 : at + 4 + size], kind))
        at += 4 + size
    return parts


_RUN = np.dtype([("whole", "<u8"), ("owner", "<i8"), ("short", "<u4"), ("many", "<u2")])
_SPAN = np.dtype([("whole", "<u8"), ("start", "<u2"), ("stop", "<u2")])
# A string by the hash of its bytes and the first eight of them, the smallest id that has it, and whether others in
# the block have it too.
_STRING = np.dtype([("name", "<u8"), ("head", "<u8"), ("owner", "<i8"), ("several", "?")])


def covered_spans(docs: DataFrame, length: int, short: int, frequent: int = 1000, at_once: int = 1 << 18) -> tuple[DataFrame, DataFrame]:
    """``docs`` by block, and for each block which strings of its runs repeat an earlier document.

    Short strings with more than ``frequent`` different runs have their strings compared one by one.  About
    ``at_once`` strings are expanded and sorted together."""
    width = shuffle_width(docs.sparkSession)
    blocks, buckets = 4 * width, width
    docs = docs.select("doc_id", "text", F.expr(f"cast(pmod(xxhash64(doc_id), {blocks}) as int)").alias("block"))

    def filed(hashes: np.ndarray) -> np.ndarray:
        """Bucket and 32 more bits of a short string's hash, in one number."""
        return hashes % np.uint64(buckets) << np.uint64(32) | hashes // np.uint64(buckets) & np.uint64(0xFFFFFFFF)

    def offer(group: pa.Table) -> pa.Table:
        block = _Block(group, length, short)
        keys, runs = np.unique(filed(block.short[block.owner == block.least]), return_counts=True)
        found, cuts = _cut((keys >> np.uint64(32)).astype(np.int64))
        low, more = keys.astype(np.uint32), (runs - 1).astype(np.uint32)
        payloads = [_packed(low[a:b], low[a:b][more[a:b] > 0], more[a:b][more[a:b] > 0]) for a, b in zip(cuts, cuts[1:])]
        return _messages(group["block"][0].as_py(), found, payloads)

    def match(group: pa.Table) -> pa.Table:
        offers, again, more = zip(*(_unpacked(payload, np.uint32, np.uint32, np.uint32) for payload in group["payload"]))
        values, counts = np.unique(np.concatenate(offers), return_counts=True)
        shared, runs = values[counts > 1], counts.copy()
        np.add.at(runs, np.searchsorted(values, np.concatenate(again)), np.concatenate(more))
        many = values[runs > frequent]
        answers = [_packed(*(np.intersect1d(offer, some, assume_unique=True) for some in (shared, many))) for offer in offers]
        return pa.table({"block": group["block"], "bucket": group["bucket"], "payload": pa.array(answers, pa.binary())})

    def send(group: pa.Table, answers: pa.Table) -> pa.Table:
        if not group.num_rows:
            return _messages(0, np.zeros(0, int), [])
        block = _Block(group, length, short)
        keys = filed(block.short)
        shared, common = zip(*(
            [part.astype(np.uint64) | np.uint64(bucket) << np.uint64(32) for part in _unpacked(payload, np.uint32, np.uint32)]
            for bucket, payload in zip(answers["bucket"].to_pylist(), answers["payload"])
        )) if answers.num_rows else ((), ())
        # Short strings that several ids of this very block have count as shared too.
        order = np.lexsort((block.owner, keys))
        again = (keys[order][1:] == keys[order][:-1]) & (block.owner[order][1:] != block.owner[order][:-1])
        wanted = np.isin(keys, np.concatenate([*shared, keys[order][1:][again]]))
        chosen = np.flatnonzero(wanted & (block.owner == block.least))
        chosen = chosen[np.unique(block.whole[chosen], return_index=True)[1]]
        alone = np.isin(keys[chosen], np.concatenate([np.zeros(0, np.uint64), *common]))
        strings = single(block, chosen[alone])
        chosen = chosen[~alone]
        chosen = chosen[np.argsort(keys[chosen], kind="stable")]
        to_runs, to_strings = (keys[chosen] >> np.uint64(32)).astype(np.int64), (strings["name"] % np.uint64(buckets)).astype(np.int64)
        found = np.union1d(to_runs, to_strings)
        cuts = [np.searchsorted(to, np.append(found, buckets)) for to in (to_runs, to_strings)]
        payloads = []
        for a, b, c, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:]):
            runs = chosen[a:b]
            head = np.empty(len(runs), _RUN)
            head["whole"], head["owner"], head["many"] = block.whole[runs], block.owner[runs], block.many[runs]
            head["short"] = keys[runs].astype(np.uint32)
            payloads.append(_packed(head, strings[c:d], content(block, runs)))
        return _messages(group["block"][0].as_py(), found, payloads)

    def content(block: _Block, runs: np.ndarray) -> np.ndarray:
        """The bytes of the given runs end to end."""
        size = block.many[runs] + length - 1
        return block.data[np.repeat(block.first[runs] - (np.cumsum(size) - size), size) + np.arange(size.sum())]

    def single(block: _Block, runs: np.ndarray) -> np.ndarray:
        """The different strings of the given runs, by bucket."""
        run, _, start = _strings(block.many[runs], length)
        data = content(block, runs)
        names, heads, owner = RollingHash(data)(start, start + length), _eights(data)[start], block.owner[runs][run]
        order = np.lexsort((owner, heads, names, names % np.uint64(buckets)))
        new = np.append(True, (names[order][1:] != names[order][:-1]) | (heads[order][1:] != heads[order][:-1]))[: len(order)]
        first = np.flatnonzero(new)
        strings = np.empty(len(first), _STRING)
        strings["name"], strings["head"], strings["owner"] = names[order][first], heads[order][first], owner[order][first]
        strings["several"] = owner[order][np.append(first[1:], len(order)) - 1] > strings["owner"] if len(first) else False
        return strings

    def sort(group: pa.Table) -> pa.Table:
        heads, strings, texts = zip(*(_unpacked(payload, _RUN, _STRING, np.uint8) for payload in group["payload"]))
        repeated = earlier(strings)
        source = np.repeat(np.arange(len(heads)), [len(head) for head in heads])
        runs, data = np.concatenate(heads), np.concatenate(texts)
        size = runs["many"].astype(np.int64) + length - 1
        begin = np.cumsum(size) - size
        order = np.argsort(runs["short"], kind="stable")
        # Cut into ranges of about as many strings each, and never between runs of the same short string.
        short, before = runs["short"][order], np.cumsum(runs["many"][order], dtype=np.int64)
        opens = np.flatnonzero(np.append(True, short[1:] != short[:-1])) if len(runs) else np.zeros(0, int)
        opens = opens[np.unique(before[opens] // at_once, return_index=True)[1]] if len(runs) else opens
        found = [(np.zeros(0, _SPAN), np.zeros(0, np.int64))]
        for some in np.split(order, opens[1:]) if len(runs) else []:
            total = np.cumsum(size[some])
            bytes_ = data[np.repeat(begin[some] - (total - size[some]), size[some]) + np.arange(total[-1])]
            run, spans = later(runs[some], bytes_)
            found.append((spans, source[some][run]))
        spans, to = map(np.concatenate, zip(*found))
        return answered(group, [spans[to == i] for i in range(group.num_rows)], repeated)

    def later(runs: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which strings of the given runs, whose bytes lie end to end, repeat one of a smaller id: runs and spans."""
        run, inside, start = _strings(runs["many"].astype(np.int64), length)
        ranks, eights = RollingHash(data)(start, start + length), _eights(data)
        order = np.lexsort((ranks, eights[start]))
        place, owner = start[order], runs["owner"][run[order]]
        same = ranks[order][1:] == ranks[order][:-1]
        for step in [*range(0, length - 8, 8), length - 8]:
            same[same] = eights[place[1:][same] + step] == eights[place[:-1][same] + step]
        new = np.append(True, ~same)
        least = np.minimum.reduceat(owner, np.flatnonzero(new))
        repeats = np.zeros(len(start), dtype=bool)
        repeats[order] = owner > least[np.cumsum(new) - 1]
        edge = np.append(True, (run[1:] != run[:-1]) | (repeats[1:] != repeats[:-1]))
        opens = np.flatnonzero(edge)
        closes = np.append(opens[1:], len(run)) - 1
        opens, closes = opens[repeats[opens]], closes[repeats[opens]]
        spans = np.empty(len(opens), _SPAN)
        spans["whole"], spans["start"], spans["stop"] = runs["whole"][run[opens]], inside[opens], inside[closes] + length
        return run[opens], spans

    def answered(group: pa.Table, spans: list[np.ndarray], repeated: list[np.ndarray]) -> pa.Table:
        return pa.table({"block": group["block"], "bucket": group["bucket"], "payload": pa.array(map(_packed, spans, repeated), pa.binary())})

    def earlier(offers: tuple[np.ndarray, ...]) -> list[np.ndarray]:
        """Of each block's strings those that any of its documents repeats, with the smallest id of all."""
        strings = np.concatenate(offers)
        names, place = np.unique(strings[["name", "head"]], return_inverse=True)
        least = np.full(len(names), _LAST)
        np.minimum.at(least, place, strings["owner"])
        repeated = strings["several"] | (strings["owner"] > least[place])
        strings["owner"] = least[place]
        ends = np.cumsum([len(offer) for offer in offers])
        return [strings[end - len(offer) : end][repeated[end - len(offer) : end]] for offer, end in zip(offers, ends)]

    offers = docs.groupBy("block").applyInArrow(offer, _MESSAGE)
    answers = offers.groupBy("bucket").applyInArrow(match, _MESSAGE)
    runs = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(send, _MESSAGE)
    return docs, runs.groupBy("bucket").applyInArrow(sort, _MESSAGE)


def without_repeated_passages(docs: DataFrame, length: int = 50, short: int = 20, frequent: int = 1000) -> DataFrame:
    """For every row of ``docs(doc_id, text)``: the ``kept`` bytes, and the removed ``spans`` as byte offsets.

    A byte goes when it is covered by a string of ``length`` bytes that also starts in a document with a
    smaller ``doc_id``.  Strings are judged on the input, not on what is left, and never cross documents.
    Repeats within one document, or between rows with the same id, stay; a null id comes after all others;
    null texts are empty, and texts shorter than ``length`` stay whole.
    """
    docs, spans = covered_spans(docs, length, short, frequent)

    def cut(group: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(group, length, short) if group.num_rows else None
        kept, removed = [], []
        if block is not None:
            cover = np.zeros(len(block.data) + 1, dtype=np.int64)
            later = block.owner > block.least
            np.add.at(cover, block.first[later], 1)
            np.add.at(cover, block.first[later] + block.many[later] + length - 1, -1)
            found = [(np.zeros(0, _SPAN), np.zeros(0, _STRING)), *(_unpacked(payload, _SPAN, _STRING) for payload in answers["payload"])]
            parts, strings = map(np.concatenate, zip(*found))
            order = np.argsort(block.whole, kind="stable")
            low, high = (np.searchsorted(block.whole[order], parts["whole"], side=side) for side in ("left", "right"))
            part = np.repeat(np.arange(len(parts)), high - low)
            run = order[np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low) + np.arange(len(part))]
            np.add.at(cover, block.first[run] + parts["start"][part], 1)
            np.add.at(cover, block.first[run] + parts["stop"][part], -1)
            strings = strings[np.argsort(strings["name"])]
            start, which = block.places(strings, length)
            start = start[block.ids[np.searchsorted(block.bounds, start, side="right") - 1] > strings["owner"][which]]
            np.add.at(cover, start, 1)
            np.add.at(cover, start + length, -1)
            gone = np.cumsum(cover[:-1]) > 0
            for a, b in zip(block.bounds, block.bounds[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b].view(np.int8), [0]])))
                kept.append(block.data[a:b][~gone[a:b]].tobytes())
                removed.append(edges.reshape(-1, 2).tolist())
        return pa.table({
            "doc_id": group["doc_id"], "kept": pa.array(kept, pa.binary()), "spans": pa.array(removed, pa.list_(pa.list_(pa.int32()))),
        })

    return docs.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(cut, "doc_id long, kept binary, spans array<array<int>>")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages cost every document of the ``documents`` table."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return without_repeated_passages(table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
