"""Toxicity scores by a bidirectional gated recurrent network over characters and words.

A word enters as the sum of three vectors: one for the word itself, the mean of those of its character triples,
and a direction scaled by how much likelier the word is in toxic training texts. Two recurrent layers read a window
of words in both directions, attention pools their states, and a text scores as its highest window. Windows overlap by
half, so a passage of up to half a window's words lies whole in one of them, wherever it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propensio.llm.spans import letters_table, span_hashes, word_spans

#: Words in a window, and from one window's start to the next's.
WINDOW, STEP = 64, 32
INPUTS, HIDDEN = 8, 8
#: The tables of word and triple vectors have two to the power of this many rows.
ROW_BITS = 12
#: The network is fitted on at most this many labelled texts of either class, of at most this many characters.
TRAIN_TEXTS, TRAIN_CHARS = 1000, 20_000
#: A word's likelihood counts if this many training texts hold it.
LEAST_TEXTS = 8
#: Texts added to either count, so that a few near copies don't make a word look telling.
SMOOTHING = 1
#: Share of a weight that each step takes away.
DECAY = 3e-4
PASSES, BATCH, RATE = 10, 32, 0.01
#: Windows read together, and bytes of text scored together (or one text), which bounds memory.
BLOCK, BLOCK_BYTES = 2048, 1 << 22

_LETTERS = letters_table(digits=False)
_MIX = np.uint64(0x9E3779B97F4A7C15)

Weights = dict[str, np.ndarray]


class Odds(NamedTuple):
    """How much likelier words are in toxic texts, by their hashes in ascending order."""

    hashes: np.ndarray
    values: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.float32)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.values[at], 0).astype(np.float32)


def _sums(rows: np.ndarray, into: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that go to each of ``size`` places."""
    return np.stack([np.bincount(into, c, size) for c in rows.T], axis=1).astype(rows.dtype)


class Words:
    """The words of some texts: runs of letters in lower case, and what is distinct among them."""

    def __init__(self, texts: list[bytes | None]):
        plain = b" ".join(t or b"" for t in texts).translate(_LETTERS)
        self.letters = np.frombuffer(b" " + plain + b"  ", np.uint8)
        self.starts, self.ends = word_spans(self.letters)
        self.hashes = span_hashes(self.letters, self.starts, self.ends)
        stops = np.cumsum([len(t or b"") + 1 for t in texts])
        self.text = np.searchsorted(stops, self.starts - 1, side="right")
        self.distinct, self.first, self.number = np.unique(self.hashes, return_index=True, return_inverse=True)

    def window_blocks(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All overlapping windows of distinct words' numbers, -1 past a text's end, and the text of each, some at a time."""
        texts, firsts, lengths = np.unique(self.text, return_index=True, return_counts=True)
        counts = np.maximum(0, -(-(lengths - WINDOW) // STEP)) + 1
        owner = np.repeat(np.arange(len(texts)), counts)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        for at in range(0, max(1, len(owner)), BLOCK):
            own = owner[at : at + BLOCK]
            places = (step[at : at + BLOCK] * STEP)[:, None] + np.arange(WINDOW)
            inside = places < lengths[own][:, None]
            yield np.where(inside, self.number[np.where(inside, places + firsts[own][:, None], 0)], -1), texts[own]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The blocks of windows as one."""
        ids, owner = zip(*self.window_blocks())
        return np.concatenate(ids), np.concatenate(owner)


class Inputs:
    """Row numbers in the input tables for the distinct words with the given numbers."""

    def __init__(self, words: Words, numbers: np.ndarray, odds: Odds):
        first = words.first[numbers]
        self.lengths = words.ends[first] - words.starts[first]
        self.starts = np.cumsum(self.lengths) - self.lengths
        places = np.arange(self.lengths.sum()) + np.repeat(words.starts[first] - self.starts, self.lengths)
        # each letter with its neighbours, the blanks around a word included
        before, own, after = (words.letters[places + d].astype(np.uint32) for d in (-1, 0, 1))
        triples = (before << 16 | own << 8 | after).astype(np.uint64) * _MIX
        self.triples = (triples >> np.uint64(64 - ROW_BITS)).astype(np.int64)
        self.words = (words.distinct[numbers] >> np.uint64(64 - ROW_BITS)).astype(np.int64)
        self.odds = odds.of(words.distinct[numbers])

    def vectors(self, p: Weights) -> np.ndarray:
        spelled = np.add.reduceat(p["triple"].take(self.triples, 0), self.starts) / self.lengths[:, None].astype("f4")
        return p["word"][self.words] + spelled + self.odds[:, None] * p["odds"]

    def gradients(self, d: np.ndarray) -> Weights:
        triple = _sums(np.repeat(d / self.lengths[:, None], self.lengths, 0), self.triples, 1 << ROW_BITS)
        return {"word": _sums(d, self.words, 1 << ROW_BITS), "triple": triple, "odds": self.odds @ d}


def first_weights(seed: int = 5) -> Weights:
    r = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (r.standard_normal(shape) * scale).astype(np.float32)

    p = {"word": normal(1 << ROW_BITS, INPUTS, scale=0.02), "triple": normal(1 << ROW_BITS, INPUTS, scale=0.02), "odds": normal(INPUTS, scale=0.3)}
    for way in "fb":
        p |= {f"in_{way}": normal(INPUTS, 3 * HIDDEN, scale=0.3), f"again_{way}": normal(HIDDEN, 3 * HIDDEN, scale=0.3), f"bias_{way}": np.zeros(3 * HIDDEN, np.float32)}
    return p | {"attend": normal(2 * HIDDEN, scale=0.3), "out": normal(2 * HIDDEN, scale=0.3), "base": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def gate_tables(p: Weights, vectors: np.ndarray) -> dict[str, list[np.ndarray]]:
    """What each word adds to the three gates of either direction.

    The last row is for a missing word and keeps the state as it is.
    """
    out = {}
    for way in "fb":
        found = np.vstack((vectors @ p[f"in_{way}"] + p[f"bias_{way}"], np.zeros(3 * HIDDEN, vectors.dtype)))
        found[-1, :HIDDEN] = 50
        out[way] = [np.ascontiguousarray(t) for t in np.split(found, 3, axis=1)]
    return out


def _read(p: Weights, way: str, tables: list[np.ndarray], ids: np.ndarray, keep: list | None) -> np.ndarray:
    """States (time, window, hidden) of one direction; ``keep`` collects what the gradients need."""
    again = [np.ascontiguousarray(u) for u in np.split(p[f"again_{way}"], 3, axis=1)]
    columns = np.where(ids.T < 0, len(tables[0]) - 1, ids.T)
    states = np.zeros((*columns.shape, HIDDEN), tables[0].dtype)
    h = np.zeros((len(ids), HIDDEN), tables[0].dtype)
    for t in range(len(columns)) if way == "f" else range(len(columns) - 1, -1, -1):
        # separate arrays for the gates keep every operation on one contiguous block
        stay, reset, fresh = (table.take(columns[t], 0) for table in tables)
        stay, reset, u = _sigmoid(stay + h @ again[0]), _sigmoid(reset + h @ again[1]), h @ again[2]
        new = np.tanh(fresh + reset * u)
        if keep is not None:
            keep.append((t, h, stay, reset, new, u))
        h = np.add(new, stay * (h - new), out=states[t])
    return states


def forward(p: Weights, tables: dict[str, list[np.ndarray]], ids: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Log-odds of toxicity of windows: rows of word numbers, -1 where a window has fewer words."""
    saved = {"f": [], "b": []} if keep is not None else {"f": None, "b": None}
    states = [_read(p, way, tables[way], ids, saved[way]) for way in "fb"]
    attend, out = np.split(p["attend"], 2), np.split(p["out"], 2)
    weight = np.where(ids.T >= 0, states[0] @ attend[0] + states[1] @ attend[1], -np.inf)
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    if keep is not None:
        both = np.concatenate(states, axis=2)
        keep.update(saved, states=both, weight=weight, pooled=np.einsum("tn,tnh->nh", weight, both))
    return (weight * (states[0] @ out[0] + states[1] @ out[1])).sum(0) + p["base"][0]


def gradients(p: Weights, inputs: Inputs, vectors: np.ndarray, ids: np.ndarray, keep: dict, d: np.ndarray) -> Weights:
    """Gradients of the weights, given those of the windows' log-odds."""
    states, weight, pooled = keep["states"], keep["weight"], keep["pooled"]
    out = {"out": d @ pooled, "base": np.array([d.sum()])}
    d_pooled = d[:, None] * p["out"]
    d_weight = weight * (np.einsum("nh,tnh->tn", d_pooled, states) - (d_pooled * pooled).sum(1))
    out["attend"] = np.einsum("tn,tnh->h", d_weight, states)
    d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * p["attend"]
    d_vectors = np.zeros_like(vectors)
    places = np.where(ids.T < 0, len(vectors), ids.T).ravel()
    for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
        again, d_gates = np.zeros_like(p[f"again_{way}"]), np.zeros((*ids.T.shape, 3 * HIDDEN), vectors.dtype)
        carried = np.zeros((len(ids), HIDDEN), vectors.dtype)
        for t, h, stay, reset, new, u in reversed(keep[way]):
            d_h = d_states[t, :, part] + carried
            d_new = d_h * (1 - stay) * (1 - new * new)
            d_stay = d_h * (h - new) * stay * (1 - stay)
            d_reset = d_new * u * reset * (1 - reset)
            d_u = np.hstack((d_stay, d_reset, d_new * reset))
            again += h.T @ d_u
            carried = d_h * stay + d_u @ p[f"again_{way}"].T
            d_gates[t] = np.hstack((d_stay, d_reset, d_new))
        d_table = _sums(d_gates.reshape(-1, 3 * HIDDEN), places, len(vectors) + 1)[:-1]
        out |= {f"again_{way}": again, f"bias_{way}": d_table.sum(0), f"in_{way}": vectors.T @ d_table}
        d_vectors += d_table @ p[f"in_{way}"].T
    return out | inputs.gradients(d_vectors)


def word_odds(words: Words, toxic: np.ndarray) -> Odds:
    """Logarithm of the ratio of the shares of toxic and other texts that hold a word, smoothed."""
    pairs = np.unique(words.number * len(toxic) + words.text)
    word, label = pairs // len(toxic), toxic[pairs % len(toxic)]
    held = [np.bincount(word[label == y], minlength=len(words.distinct)) for y in (0, 1)]
    shares = [(held[y] + SMOOTHING) / ((toxic == y).sum() + 2 * SMOOTHING) for y in (0, 1)]
    often = held[0] + held[1] >= LEAST_TEXTS
    return Odds(words.distinct[often], np.log(shares[1] / shares[0])[often].astype(np.float32))


def fit(texts: list[bytes], toxic: list[int]) -> tuple[Weights, Odds] | None:
    """Weights and word odds from labelled texts; None unless texts with words occur in both classes.

    Each pass learns from the window that scores highest in each text, whose label is the text's.
    """
    words = Words(texts)
    ids, owner = words.windows()
    used, first = np.unique(owner, return_index=True)
    label = np.array(toxic, np.float32)
    if len(set(label[used])) < 2:
        return None
    odds = word_odds(words, np.array(toxic))
    everything, p, r = Inputs(words, np.arange(len(words.distinct)), odds), first_weights(), np.random.default_rng(6)
    mean, square, step = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}, 0
    label = label[used]
    for _ in range(PASSES):
        tables = gate_tables(p, everything.vectors(p))
        found = np.concatenate([forward(p, tables, ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)])
        best = np.array([a + found[a:b].argmax() for a, b in zip(first, [*first[1:], len(ids)])])
        order = r.permutation(len(used))
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            some, local = np.unique(ids[best[own]], return_inverse=True)
            local = local.reshape(len(own), WINDOW) - (some[0] < 0)
            inputs, keep = Inputs(words, some[some >= 0], odds), {}
            vectors = inputs.vectors(p)
            wrong = _sigmoid(forward(p, gate_tables(p, vectors), local, keep)) - label[own]
            wrong /= len(own)
            step += 1
            for k, g in gradients(p, inputs, vectors, local, keep, wrong.astype(np.float32)).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                p[k] -= DECAY * p[k] + RATE * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return {k: v.astype(np.float32) for k, v in p.items()}, odds


def scores(model: tuple[Weights, Odds] | None, texts: list[bytes | None]) -> np.ndarray:
    """Score of each text: the sigmoid of its highest window, 0 without words or without a model."""
    best = np.full(len(texts), -np.inf)
    words = Words(texts) if model else None
    if words and len(words.starts):
        p, odds = model
        tables = gate_tables(p, Inputs(words, np.arange(len(words.distinct)), odds).vectors(p))
        for ids, owner in words.window_blocks():
            np.maximum.at(best, owner, forward(p, tables, ids))
    return _sigmoid(best)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept for testing: a fifth of them, by the CRC-32 of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame) -> tuple[Weights, Odds] | None:
    """Fit on labelled texts that are not held out, each text once, chosen by a hash of their ids."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").where(~held_out())
    either = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_TEXTS) for y in (0, 1)]
    # bounded by TRAIN_TEXTS
    chosen = F.broadcast(either[0].union(either[1]))
    rows = docs.select("doc_id", "text").where(F.length("text") <= TRAIN_CHARS).join(chosen, "doc_id").collect()
    texts = {r.text: r.toxic for r in sorted(rows, key=lambda r: r.doc_id)}
    return fit([t.encode() for t in texts], list(texts.values())) if texts else None


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every whole text; predicted is 1 from a score of 0.5.

    The labels serve to fit the network only, and of a document nothing but its text is scored. Texts without
    words, null ones too, score 0, as all do when the labels lack a class. Each row is scored by itself.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out, waiting, n = [], [], 0
            for text in batch:
                waiting.append(text)
                n += len(text or b"")
                if n >= BLOCK_BYTES:
                    out.append(scores(model.value, waiting))
                    waiting, n = [], 0
            out.append(scores(model.value, waiting))
            yield pd.Series(np.concatenate(out), dtype="float64")

    own = docs.select("doc_id", held_out().alias("held_out"), scored(F.col("text").cast("binary")).alias("score"))
    return own.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, all columns unchanged."""
    toxic = score(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)
