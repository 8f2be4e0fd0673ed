"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network reads words; each word enters as a learned vector of its own plus the mean of learned
vectors of its letter groups, so that unseen forms of a known stem still count.  It scores the windows
that start at every word of a text, and a text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import pieces, stored, table, text_buffer, word_bounds, word_hashes

# Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
_BREAKS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_LOWER = np.array([byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)], dtype=np.uint8)
_GROUPS = (3, 5)

# NumPy's tangents are fast with AVX-512 only; elsewhere they take twice as long as exponentials.
_TANGENT_TAKES = 1 if "'current': 'AVX512" in str(np.lib.introspect.opt_func_info("^tanh$", "float32")) else -2


def _tangent(x: np.ndarray, plus: int = 0) -> np.ndarray:
    """Turn ``x``, which comes multiplied by ``_TANGENT_TAKES``, into its hyperbolic tangent plus 0 or 1."""
    if _TANGENT_TAKES == 1:
        np.tanh(x, out=x)
        if plus:
            x += 1
        return x
    # tanh(x) is 2 / (1 + exp(-2x)) - 1, also where the exponential is beyond the largest number.
    with np.errstate(over="ignore"):
        np.exp(x, out=x)
    x += 1
    np.divide(2, x, out=x)
    if not plus:
        x -= 1
    return x


def _summed(table: np.ndarray, members: np.ndarray, first: np.ndarray, counts: np.ndarray, most: int = 256) -> np.ndarray:
    """For each word, the sum of the ``counts`` rows of ``table`` that ``members`` names from ``first`` on.

    Adds the first rows of all words, then the second ones, and so on; what a word has beyond ``most`` is added at once."""
    order = np.argsort(-counts, kind="stable")
    start, falling = first[order], -counts[order]
    total = table.take(members[start], axis=0)
    for place in range(1, min(most, counts.max(initial=0))):
        some = np.searchsorted(falling, -place)
        total[:some] += table.take(members[start[:some] + place], axis=0)
    for word in range(np.searchsorted(falling, -most)):
        total[word] += table.take(members[start[word] + most : start[word] - falling[word]], axis=0).sum(axis=0)
    sums = np.empty_like(total)
    sums[order] = total
    return sums


@dataclass
class Network:
    """The network's size and its weights; all arrays are float32."""

    window: int = 24
    word_rows: int = 1 << 14
    group_rows: int = 1 << 15
    width: int = 16
    hidden: int = 12
    seed: int = 11
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    scale: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self):
        draw = np.random.default_rng(self.seed).normal
        h, d = self.hidden, self.width
        shapes = {
            "words": ((self.word_rows, d), 0.1), "groups": ((self.group_rows, d), 0.3),
            # By gate (reset, update, fresh) and direction (forward, backward).
            "inputs": ((3, 2, d, h), d**-0.5), "bias": ((3, 2, 1, h), 0.0), "state": ((3, 2, h, h), h**-0.5),
            "attend": ((2, h), 0.3), "out": ((2, h), 0.3), "offset": ((1,), 0.0),
        }
        self.weights = self.weights or {k: (draw(size=s) * by).astype(np.float32) for k, (s, by) in shapes.items()}

    def projected(self, words: Words, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the distinct words ``rows``, and what they add to the gates, by direction."""
        if len(rows) > 1 << 14:
            parts = [self.projected(words, rows[i : i + (1 << 14)]) for i in range(0, len(rows), 1 << 14)]
            return np.concatenate([part[0] for part in parts]), np.concatenate([part[1] for part in parts], axis=2)
        w = self.weights
        vectors = w["words"].take(words.ids[rows] % self.word_rows, axis=0)
        members, first, counts = words.groups_of(rows, self.group_rows)
        vectors += _summed(w["groups"], members, first, counts) / counts[:, None]
        return vectors, vectors @ w["inputs"] + w["bias"]

    def logits(self, gates: np.ndarray, index: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores of windows; ``index`` has a row of distinct-word numbers for each, -1 past the end.

        ``keep`` receives what :meth:`gradients` needs."""
        w, h, (n, steps) = self.weights, self.hidden, index.shape
        padded = (index < 0).any()
        places = np.where(index < 0, 0, index).T.copy()
        state = np.zeros((2, n, h), dtype=gates.dtype)
        states = np.empty((steps, 2, n, h), dtype=gates.dtype)
        given = np.empty((3, 2, n, h), dtype=gates.dtype)
        for t in range(steps):
            for gate in range(3):
                np.take(gates[gate, 0], places[t], axis=0, out=given[gate, 0], mode="clip")
                np.take(gates[gate, 1], places[steps - 1 - t], axis=0, out=given[gate, 1], mode="clip")
            passed = state @ w["state"]
            both = given[:2] + passed[:2]
            both *= 0.5
            np.tanh(both, out=both)
            both += 1
            both *= 0.5
            reset, update = both
            if padded:
                update[np.stack([index[:, t], index[:, steps - 1 - t]]) < 0] = 1
            fresh = reset * passed[2]
            fresh += given[2]
            np.tanh(fresh, out=fresh)
            if keep is not None:
                keep.append((state, reset, update, fresh, passed[2]))
            state = state - fresh
            state *= update
            state += fresh
            states[t, 0] = state[0]
            states[steps - 1 - t, 1] = state[1]
        heed = (states @ w["attend"][:, :, None]).sum(axis=1)[..., 0]
        if padded:
            heed[index.T < 0] = -1e9
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = np.einsum("tn,tdnh->dnh", heed, states)
        if keep is not None:
            keep.append((states, heed, pooled))
        return (pooled @ w["out"][:, :, None]).sum(axis=0)[:, 0] + w["offset"][0]

    def gradients(self, words: Words, index: np.ndarray, labels: np.ndarray) -> dict[str, tuple]:
        """Gradients of the mean log loss: for each weight ``(rows or None, values)``."""
        w, h, (n, steps) = self.weights, self.hidden, index.shape
        rows, local = np.unique(index, return_inverse=True)
        local = local.reshape(index.shape) - (rows[0] < 0)
        rows = rows[rows >= 0]
        vectors, gates = self.projected(words, rows)
        keep: list = []
        error = 1 / (1 + np.exp(-self.logits(gates, local, keep))) - labels
        error = (error / n).astype(gates.dtype)
        states, heed, pooled = keep.pop()
        to_pooled = error[:, None] * w["out"][:, None]
        to_heed = heed * (np.einsum("dnh,tdnh->tn", to_pooled, states) - (to_pooled * pooled).sum(axis=(0, 2)))
        to_states = heed[:, None, :, None] * to_pooled + to_heed[:, None, :, None] * w["attend"][:, None]
        out = {"out": (None, error @ pooled), "offset": (None, error.sum(keepdims=True)), "attend": (None, np.einsum("tn,tdnh->dh", to_heed, states))}
        to_state = np.zeros((2, n, h), dtype=gates.dtype)
        to_given = np.empty((2, steps, n, 3, h), dtype=gates.dtype)
        to_weights = np.zeros_like(w["state"])
        for t in reversed(range(steps)):
            before, reset, update, fresh, passed = keep[t]
            to_state = to_state + np.stack([to_states[t, 0], to_states[steps - 1 - t, 1]])
            to_fresh = to_state * (1 - update) * (1 - fresh**2)
            to_update = to_state * (before - fresh) * update * (1 - update)
            to_reset = to_fresh * passed * reset * (1 - reset)
            through = np.stack([to_reset, to_update, to_fresh * reset])
            to_state = to_state * update + (through @ w["state"].swapaxes(2, 3)).sum(axis=0)
            to_weights += before.swapaxes(1, 2) @ through
            for gate, values in enumerate((to_reset, to_update, to_fresh)):
                to_given[:, t, :, gate] = values
        to_gates = np.zeros((2, len(rows), 3 * h), dtype=gates.dtype)
        for direction, at in enumerate((local.T.ravel(), local.T[::-1].ravel())):
            order = np.argsort(at, kind="stable")[(at < 0).sum() :]
            used, first = np.unique(at[order], return_index=True)
            to_gates[direction, used] = np.add.reduceat(to_given[direction].reshape(-1, 3 * h)[order], first, axis=0)
        to_gates = to_gates.reshape(2, len(rows), 3, h).transpose(2, 0, 1, 3)
        to_vectors = (to_gates @ w["inputs"].swapaxes(2, 3)).sum(axis=(0, 1))
        members, _, counts = words.groups_of(rows, self.group_rows)
        out |= {
            "state": (None, to_weights), "bias": (None, to_gates.sum(axis=2, keepdims=True)),
            "inputs": (None, vectors.T @ to_gates), "words": (words.ids[rows] % self.word_rows, to_vectors),
            "groups": (members, np.repeat(to_vectors / counts[:, None], counts, axis=0)),
        }
        return out

    def sliding_logits(self, gates: np.ndarray, number: np.ndarray, block: int = 2048) -> np.ndarray:
        """The same scores as :meth:`logits`, but for rounding, for the windows that start at every place of the sequence
        ``number`` of distinct words, as far as they fit.

        At each step the windows of a block read neighbouring words, so their inputs are slices of one array.  Backward,
        the block runs from its last window to its first, so both directions read the same slice.
        Of the states only what the pooling takes from them is kept: their heed and their worth."""
        w, h, steps = self.weights, self.hidden, self.window
        # With halved inputs the tangent gives the reset and update gates, as twice the gate less one.
        inputs = gates * np.array([0.5, 0.5, 1], dtype=gates.dtype)[:, None, None, None] * gates.dtype.type(_TANGENT_TAKES)
        halves = w["state"].transpose(1, 0, 3, 2).reshape(2, 3 * h, h) * gates.dtype.type(0.5 * _TANGENT_TAKES)
        mix = np.concatenate([halves, w["attend"][:, None], w["out"][:, None]], axis=1)
        # The state after a window's first word depends on that word alone.
        begun = _tangent(inputs[2].copy())
        begun *= 1 - _tangent(inputs[1].copy(), 1) * gates.dtype.type(0.5)
        table = inputs.transpose(1, 2, 0, 3).reshape(2, -1, 3 * h)
        found = np.empty(max(0, len(number) - steps + 1), dtype=gates.dtype)
        for at in range(0, len(found), block):
            n = min(block, len(found) - at)
            here = number[at : at + n + steps - 1]
            given = np.empty((2, 3 * h, len(here)), dtype=gates.dtype)
            state = np.empty((2, h, n), dtype=gates.dtype)
            for direction, places in enumerate((here, here[::-1])):
                given[direction] = table[direction].take(places, axis=0).T
                state[direction] = begun[direction].take(places[:n], axis=0).T
            passed = np.empty((2, 3 * h + 2, n), dtype=gates.dtype)
            both, fresh, pooled = passed[:, : 2 * h], passed[:, 2 * h : 3 * h], passed[:, 3 * h :]
            pools = np.empty((steps, 2, 2, n), dtype=gates.dtype)
            for t in range(1, steps):
                np.matmul(mix, state, out=passed)
                pools[t - 1] = pooled
                both += given[:, : 2 * h, t : t + n]
                _tangent(both, 1)
                fresh *= both[:, :h]
                fresh += given[:, 2 * h :, t : t + n]
                _tangent(fresh)
                state -= fresh
                state *= both[:, h:]
                state *= 0.5
                state += fresh
            np.matmul(mix[:, 3 * h :], state, out=pools[-1])
            heed, worth = (pools[:, 0] + pools[::-1, 1, :, ::-1]).swapaxes(0, 1)
            heed = np.exp(heed - heed.max(axis=0))
            found[at : at + n] = (heed * worth).sum(axis=0) / heed.sum(axis=0)
        return found + w["offset"][0]

    def window_logits(self, words: Words) -> np.ndarray:
        """Scores of all windows of all texts, in the order of :meth:`Words.window_bounds`."""
        _, gates = self.projected(words, np.arange(len(words.ids)))
        counts, bounds = np.diff(words.texts), words.window_bounds(self.window)
        whole = counts >= self.window
        logits = np.empty(bounds[-1], dtype=gates.dtype)
        short = bounds[:-1][~whole]
        for i in range(0, len(short), 1024):
            logits[short[i : i + 1024]] = self.logits(gates, words.windows(self.window, short[i : i + 1024])[0])
        if whole.any():
            sliding = self.sliding_logits(gates, words.number[np.repeat(whole, counts)])
            # Windows that begin in one text and end in the next don't count.
            left = np.arange(counts[whole].sum()) - np.repeat(np.cumsum(counts[whole]), counts[whole])
            logits[np.repeat(whole, np.diff(bounds))] = sliding[np.flatnonzero(left <= -self.window)]
        return logits

    def text_logits(self, column: pa.Array) -> np.ndarray:
        """The highest window score of each text; a text without words has one empty window."""
        words = Words(column)
        return np.maximum.reduceat(self.window_logits(words), words.window_bounds(self.window)[:-1])

    def scores(self, column: pa.Array) -> np.ndarray:
        """Each text's score between 0 and 1."""
        by, plus = self.scale
        return 1 / (1 + np.exp(-np.clip(by * self.text_logits(column).astype(float) + plus, -50, 50)))


class Words:
    """The words of a column of texts: the distinct ones, and where each stands."""

    def __init__(self, column: pa.Array):
        data, self.bounds = text_buffer(column)
        self.data = _LOWER[data]
        first, end = word_bounds(self.data, self.bounds, _BREAKS)
        _, seen, self.number = np.unique(word_hashes(self.data, first, end), return_index=True, return_inverse=True)
        self.first, self.end = first[seen], end[seen]
        self.ids = (_ >> np.uint64(3)).astype(np.int64)
        # One more, empty, word stands in where a text has none.
        self.ids = np.append(self.ids, 0)
        self.first, self.end = np.append(self.first, 0), np.append(self.end, 0)
        self.texts = np.searchsorted(first, self.bounds)

    def groups_of(self, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Table rows of the letter groups of the given distinct words, with the first and the number
        of each word's.  A group may start one place before its word, which marks the beginning."""
        length = self.end[rows] - self.first[rows] + 1
        start = np.cumsum(length) - length
        place = np.arange(length.sum()) - np.repeat(start, length)
        at = np.repeat(self.first[rows], length) + place - 1
        end = np.repeat(self.end[rows], length)
        begins = place == 0
        letters = []
        for step in range(max(_GROUPS)):
            here = at + step
            letters.append(np.where(here < end, self.data.take(np.minimum(here, len(self.data) - 1), mode="clip") if len(self.data) else 0, 1))
        found = []
        for n in _GROUPS:
            code = np.full(len(at), n, dtype=np.int64)
            for step in range(n):
                code = (code * 1000003 + (np.where(begins, 2, letters[0]) if step == 0 else letters[step])) & 0xFFFFFFFFFFFF
            found.append((code ^ (code >> 17)) * 40503 % 2305843009213693951 % size)
        return np.stack(found, axis=1).ravel(), start * len(_GROUPS), length * len(_GROUPS)

    def window_bounds(self, width: int) -> np.ndarray:
        """Where each text's windows begin among all windows, and their number.  A window starts at every word
        from which ``width`` words are left; a text with fewer words has one window."""
        return np.append(0, np.cumsum(np.maximum(0, np.diff(self.texts) - width) + 1))

    def windows(self, width: int, some: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The windows numbered ``some``, or all: rows of word numbers, and each window's text."""
        bounds, counts = self.window_bounds(width), np.diff(self.texts)
        some = np.arange(bounds[-1]) if some is None else some
        text = np.searchsorted(bounds, some, side="right") - 1
        inside = (some - bounds[text])[:, None] + np.arange(width)
        missing = inside >= counts[text][:, None]
        at = np.where(missing, 0, inside + self.texts[:-1][text][:, None])
        index = np.where(missing, -1, self.number[at] if len(self.number) else -1)
        index[counts[text] == 0, 0] = len(self.ids) - 1
        return index, text


def trained(texts: list[str], toxic: list[int], steps: int = 600, batch: int = 128, rate: float = 0.01, seed: int = 5) -> Network:
    """Fit a network to labelled texts.

    Labels belong to texts, not windows.  The first steps take any window of a text; later ones take
    the window of each text that scores highest by then, which finds the toxic passages.  A fifth of
    the texts is kept back to turn the highest window score into a probability.  With labels of one
    kind only, every text gets that label's smoothed share.
    """
    network, chance = Network(seed=seed), np.random.default_rng(seed)
    labels = np.asarray(toxic, dtype=np.float32)
    if len(set(toxic)) < 2:
        network.scale = (0.0, float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))))
        return network
    words = Words(pa.array(texts, pa.large_string()))
    bounds = words.window_bounds(network.window)
    first, many = bounds[:-1], np.diff(bounds)
    kept_back = np.arange(len(texts)) % 5 == 4 if len(texts) >= 50 else np.zeros(len(texts), bool)
    kinds = [np.flatnonzero((labels == kind) & ~kept_back) for kind in (0, 1)]
    kinds = [kind if len(kind) else np.flatnonzero(labels == k) for k, kind in enumerate(kinds)]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    best = None
    for step in range(steps):
        if step in (steps // 4, steps // 2, 3 * steps // 4):
            logits = network.window_logits(words)
            highest = np.flatnonzero(logits == np.repeat(np.maximum.reduceat(logits, first), many))
            best = highest[np.searchsorted(highest, first)]
        chosen = np.concatenate([chance.choice(kind, batch // 2) for kind in kinds])
        windows = first[chosen] + (chance.random(batch) * many[chosen]).astype(int)
        if best is not None:
            clean = np.arange(batch) < batch // 4
            windows = np.where(clean, windows, best[chosen])
        _descend(network, moments, network.gradients(words, words.windows(network.window, windows)[0], labels[chosen]), step + 1, rate * min(1, 2 * (1 - step / steps)))
    logits = network.text_logits(pa.array(texts, pa.large_string()))
    held = kept_back if len(set(labels[kept_back])) > 1 else np.ones(len(texts), bool)
    network.scale = _calibrated(logits[held].astype(float), labels[held].astype(float))
    return network


def _descend(network: Network, moments: dict, gradients: dict, step: int, rate: float) -> None:
    """One Adam step; looked-up tables change only in the rows that were used."""
    for name, (rows, values) in gradients.items():
        weight, (mean, square) = network.weights[name], moments[name]
        if rows is None:
            rows, values = slice(None), values.reshape(weight.shape)
        else:
            order = np.argsort(rows, kind="stable")
            rows, first = np.unique(rows[order], return_index=True)
            values = np.add.reduceat(values[order], first, axis=0)
        mean[rows] = 0.9 * mean[rows] + 0.1 * values
        square[rows] = 0.99 * square[rows] + 0.01 * values**2
        weight[rows] -= rate * (mean[rows] / (1 - 0.9**step)) / (np.sqrt(square[rows] / (1 - 0.99**step)) + 1e-6)


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities.

    The labels are drawn in by one pseudo-count each, so separable texts still get finite values."""
    x = np.stack([(logits - logits.mean()) / (logits.std() + 1e-6), np.ones_like(logits)], axis=1)
    aims = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    by = np.zeros(2)
    for _ in range(2000):
        by -= x.T @ (1 / (1 + np.exp(-x @ by)) - aims) * (2 / len(x))
    slope = max(by[0], 0.05) / (logits.std() + 1e-6)
    return float(slope), float(by[1] - slope * logits.mean())


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, per_kind: int = 800, most_bytes: int = 1_800_000) -> Network:
    """Fit a network to at most ``per_kind`` toxic and as many clean labelled texts, chosen by a hash.

    This bounds what reaches the driver, as does ``most_bytes``, the size of all texts of a kind together: a text
    that would exceed it is passed over.  Texts of any length can be chosen.  Null texts, and labels that are null
    or held out, teach nothing.  Scoring has no such bounds.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out()).select(F.col("doc_id").alias("_id"), "toxic").distinct()
    sizes = docs.where("text is not null").select("doc_id", F.octet_length("text").alias("size"))
    labelled = stored(sizes.join(known, F.col("doc_id") == F.col("_id")).select("doc_id", "toxic", "size"), "labelled_texts")
    chosen: dict[int, int] = {}
    for kind in (0, 1):
        left = most_bytes
        for doc_id, size in labelled.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id", "size").limit(per_kind).select("doc_id", "size").collect():
            if size <= left and doc_id not in chosen:
                chosen[doc_id], left = kind, left - size
    texts = docs.where(F.col("doc_id").isin(list(chosen))).groupBy("doc_id").agg(F.min("text").alias("text"))
    rows = [(row.text, chosen[row.doc_id]) for row in texts.orderBy("doc_id").collect()]
    np.random.default_rng(3).shuffle(rows)
    return trained([row[0] for row in rows], [row[1] for row in rows])


def scored(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs(doc_id, text)``, from its whole text.

    Null and empty texts get the score of a text without words.  Equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1 << 20):
            found = pa.array(shared.value.scores(piece.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), found], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of the ``documents`` table, learning from the table ``labels``."""
    docs = table(spark, folder, "documents")
    return scored(docs, train(docs, table(spark, folder, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, network: Network) -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, 1 << 20):
            yield piece.filter(pa.array(shared.value.scores(piece.column("text")) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
