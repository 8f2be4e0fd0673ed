"""Finding secrets: fixed patterns, and automata that learn what credentials look like from them."""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import pieces, stored, table

KINDS = ("assign", "access", "hex", "learned")
_VALUE = "A-Za-z0-9+/_.=-"
_ASSIGN = re.compile(rf"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([{_VALUE}]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PARTS = re.compile("[=/.]")

# Letters by the sets that key formats draw from, with the number of letters in each; other letters stand alone.
_SETS = {"0123456789": 10, "abcdef": 6, "ghijklmnopqrstuvwxyz": 20, "ABCDEF": 6, "GHIJKLMNOPQRSTUVWXYZ": 20}
_SYMBOLS = {letter: (group[0], math.log2(size)) for group, size in _SETS.items() for letter in group}


def known_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, credential)`` for each match of the fixed patterns, by place within each kind.

    - ``assign``: a name such as password or api_key, a colon or equals sign, and 6 or more characters;
    - ``access``: AKIA and capitals or digits, 20 or more characters in all;
    - ``hex``: 24 or more hexadecimal digits in lower case.
    """
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    return found + [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]


class Format:
    """A probabilistic automaton for one kind of credential.

    It starts as the prefix tree of the examples, with how often each state was visited, left by each symbol
    and ended in.  States are merged, in breadth-first order, when neither their frequencies nor those of
    the states behind them differ by more than chance allows (Hoeffding's bound).  Merging generalises: long
    random stretches become loops, while fixed beginnings keep states of their own.
    """

    def __init__(self, examples: list[str], doubt: float = 0.05, lowest: float = 0.02):
        self.bound = math.sqrt(0.5 * math.log(2 / doubt))
        self.visits, self.ends, self.next = [0], [0], [{}]
        for example in examples:
            state = 0
            self.visits[0] += 1
            for letter in example:
                symbol = _SYMBOLS.get(letter, (letter, 0))[0]
                if symbol not in self.next[state]:
                    self.next[state][symbol] = [len(self.next), 0]
                    self.visits.append(0)
                    self.ends.append(0)
                    self.next.append({})
                arc = self.next[state][symbol]
                arc[1] += 1
                state = arc[0]
                self.visits[state] += 1
            self.ends[state] += 1
        self._merge()
        self.shortest, self.longest = min(map(len, examples)), max(map(len, examples))
        ranked = sorted(map(self.likelihood, examples))
        self.least = ranked[int(lowest * len(ranked))]

    def _merge(self) -> None:
        settled, index = [0], 0
        while index < len(settled):
            for symbol in sorted(self.next[settled[index]]):
                arc = self.next[settled[index]][symbol]
                if arc[0] in settled:
                    continue
                home = next((state for state in settled if self._alike(state, arc[0])), None)
                if home is None:
                    settled.append(arc[0])
                else:
                    new, arc[0] = arc[0], home
                    self._fold(home, new)
            index += 1

    def _differs(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _alike(self, one: int, other: int) -> bool:
        stack = [(one, other)]
        while stack:
            a, b = stack.pop()
            n, m = self.visits[a], self.visits[b]
            if self._differs(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.next[a].keys() | self.next[b].keys():
                left, right = self.next[a].get(symbol), self.next[b].get(symbol)
                if self._differs(left[1] if left else 0, n, right[1] if right else 0, m):
                    return False
                if left and right:
                    stack.append((left[0], right[0]))
        return True

    def _fold(self, home: int, new: int) -> None:
        """Add the tree below ``new`` to the automaton at ``home``."""
        stack = [(home, new)]
        while stack:
            a, b = stack.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for symbol, (state, count) in self.next[b].items():
                if symbol in self.next[a]:
                    self.next[a][symbol][1] += count
                    stack.append((self.next[a][symbol][0], state))
                else:
                    self.next[a][symbol] = [state, count]

    def running(self, text: str) -> Iterator[float]:
        """Log-likelihood in bits up to each character; an unseen step costs 12 bits and starts over."""
        state, bits = 0, 0.0
        for letter in text:
            symbol, within = _SYMBOLS.get(letter, (letter, 0.0))
            arc = self.next[state].get(symbol)
            bits -= within + (12.0 if arc is None else math.log2(self.visits[state] / arc[1]))
            state = 0 if arc is None else arc[0]
            yield bits

    def likelihood(self, text: str) -> float:
        """Log-likelihood in bits per character."""
        return (list(self.running(text)) or [0.0])[-1] / max(1, len(text))

    def accepts(self, text: str) -> bool:
        """Whether ``text`` is as long and as likely as the examples are."""
        return self.shortest <= len(text) <= self.longest and self.likelihood(text) >= self.least

    def reach(self, text: str, start: int, ends: set[int]) -> int:
        """The last of ``ends`` up to which ``text``, which begins at ``start``, is accepted, or 0."""
        last = 0
        for length, bits in enumerate(self.running(text[: self.longest]), 1):
            if length >= self.shortest and start + length in ends and bits / length >= self.least:
                last = start + length
        return last


def learned_formats(docs: DataFrame, per_kind: int = 400, longest: int = 256) -> list[Format]:
    """One automaton for each kind of credential that the fixed patterns find in ``docs``.

    All texts are searched; at most ``per_kind`` different credentials of a kind, of at most ``longest``
    characters and chosen by a hash, reach the driver.  A kind with fewer than 20 teaches nothing."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted({(kind, value) for text in batch.column("text").to_pylist() for kind, _, _, value in known_secrets(text or "") if len(value) <= longest})
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.string()) for i in (0, 1)], ["kind", "value"])

    labelled = stored(docs.select("text").mapInArrow(label, "kind string, value string").distinct(), "labelled_credentials")
    formats = []
    for kind in KINDS[:3]:
        rows = labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(per_kind).collect()
        if len(rows) >= 20:
            formats.append(Format([row.value for row in rows]))
    return formats


def secret_spans(text: str, formats: list[Format]) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of all secrets, by start and then kind as in ``KINDS``.

    Stretches of credential characters with a digit that touch no known secret are scored against every learned
    format: whole, and from and up to each ``=``, ``/`` and ``.`` in them, as in ``sig=<key>``.  The formats set
    the length; of overlapping finds the first and longest counts."""
    found = [(start, KINDS.index(kind), end) for kind, start, end, _ in known_secrets(text)]
    if formats:
        # Known finds as stretches that don't touch, so that the next one is found by its end.
        taken: list[list[int]] = []
        for start, _, end in sorted(found):
            if taken and start <= taken[-1][1]:
                taken[-1][1] = max(taken[-1][1], end)
            else:
                taken.append([start, end])
        stops = [end for _, end in taken]
        shortest, longest = min(format_.shortest for format_ in formats), max(format_.longest for format_ in formats)
        for match in re.finditer(rf"[{_VALUE}]{{{shortest},}}", text):
            value = match[0].rstrip(".=-")
            if not any(letter.isdigit() for letter in value):
                continue
            cuts, done = [cut.start() for cut in _PARTS.finditer(value)], 0
            ends = {*cuts, len(value)}
            for start in (0, *(cut + 1 for cut in cuts)):
                if start < done or len(value) - start < shortest:
                    continue
                following = bisect_right(stops, match.start() + start)
                known = (taken[following][0] if following < len(taken) else len(text)) - match.start()
                part = value[start : max(start, min(known, start + longest))]
                end = max(format_.reach(part, start, ends) for format_ in formats)
                if any(letter.isdigit() for letter in value[start:end]):
                    found.append((match.start() + start, 3, match.start() + end))
                    done = end
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def with_secrets(docs: DataFrame, formats: list[Format]) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` in characters, end exclusive, for every row
    of ``docs(doc_id, text)``.  Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            spans = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in secret_spans(text or "", shared.value)]
                for text in piece.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(spans, kind)], ["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document of the ``documents`` table: counts by kind, and their places as text."""
    docs = table(spark, folder, "documents")
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return with_secrets(docs, learned_formats(docs)).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(F.expr(written.format("filter(secrets, s -> s.kind <> 'learned')")), 256).alias("base_sha256"),
        F.expr(written.format("secrets")).alias("spans"),
    )
