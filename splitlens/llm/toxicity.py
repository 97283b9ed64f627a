"""Toxicity of whole texts: a bidirectional gated recurrent network with attention pooling.

Each word enters the network as two numbers: how much more often the word itself, and the most
telling character sequence in it, surely stand in toxic texts than in others. So spellings that were never
seen still count. The network reads overlapping windows of words in both directions, weighs the
words by attention, and a text is as toxic as its worst window. It is trained in NumPy on a bounded
sample and applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.words import LOWER, NOT_ALPHANUMERIC, hash_spans, small_batches, utf8, word_bounds

#: Words between the starts of two windows; a window is twice as long.
STEP = 16
HIDDEN = 8
#: Labelled texts per class that word and character evidence is counted on, and that the network is trained on.
MOST_COUNTED, MOST_TRAINED = 4000, 1500
#: Longer texts, in bytes, are scored but not learned from. So the sample has at most 2 * MOST_COUNTED * LONGEST bytes.
LONGEST = 1 << 15
EPOCHS = 6
#: Standard errors taken off the log-odds of a word or character sequence.
SURE = 2.5

_BITS = 18
_SPACE_FREE = np.where(NOT_ALPHANUMERIC, 0, LOWER).astype(np.uint64)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block of a column: where its words start, their hashes, and a hash for every byte that
    starts a sequence of five characters within a word or from the character before it (else 0)."""
    data, offsets = utf8(texts)
    for start, stop, first, last in word_bounds(data, offsets, NOT_ALPHANUMERIC):
        block = _SPACE_FREE[data[start:stop]]
        words = (hash_spans(LOWER[data[start:stop]], first, last) >> np.uint64(64 - _BITS)).astype(np.int64)
        padded = np.r_[np.uint64(0), block, np.zeros(4, np.uint64)]
        grams = padded[1:-4] << np.uint64(8) | padded[2:-3] << np.uint64(16) | padded[3:-2] << np.uint64(24) | padded[4:-1] << np.uint64(32)
        before = padded[:-5].copy()
        before[first] = 0  # at the start of a text it belongs to another one
        grams |= before
        grams = (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS)
        inside = np.zeros(stop - start + 1, np.int8)
        long = last - first > 3
        np.add.at(inside, first[long], 1)
        np.add.at(inside, last[long] - 3, -1)
        yield first + start, words, np.where(np.cumsum(inside[:-1]) > 0, grams, 0).astype(np.int64), first, offsets


@dataclass
class Evidence:
    """Log-odds of toxic texts for hashed words and character sequences."""

    words: np.ndarray
    characters: np.ndarray

    def inputs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Network inputs in steps of STEP words, and the text of each step; every text has two steps or more."""
        parts, starts, offsets = [np.empty((0, 2), np.float32)], [np.empty(0, np.int64)], utf8(texts)[1]
        for places, words, grams, first, _ in _features(texts):
            if len(first):
                parts.append(np.stack([self.words[words], np.maximum.reduceat(self.characters[grams], first)], 1))
                starts.append(places)
        bounds = np.searchsorted(np.concatenate(starts), offsets)
        lengths = np.diff(bounds)
        steps = np.maximum(2, -(-lengths // STEP))
        begin = np.cumsum(steps) - steps
        out = np.zeros((steps.sum() * STEP, 2), np.float32)
        out[np.repeat(begin * STEP - bounds[:-1], lengths) + np.arange(lengths.sum())] = np.concatenate(parts)
        return out.reshape(-1, STEP, 2), np.repeat(np.arange(len(texts)), steps)


def count_evidence(texts: pa.Array, toxic: np.ndarray) -> Evidence:
    """Log-odds from the number of texts of either class that each word and character sequence stands in.

    Only what is left after SURE standard errors counts, so that chance finds in rare words do not.
    """
    counts = np.zeros((2, 2, 1 << _BITS))
    for row, label in enumerate(toxic.astype(int)):
        seen: tuple[list, list] = ([], [])
        for _, words, grams, _, _ in _features(texts.slice(row, 1)):
            seen[0].append(words)
            seen[1].append(grams)
        for kind, found in enumerate(seen):
            if found:
                counts[kind, label, np.unique(np.concatenate(found))] += 1
    counts += 0.5
    odds = np.log(counts[:, 1] / counts[:, 0]) - np.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
    odds = np.maximum(0, odds - SURE * np.sqrt((1 / counts).sum(1))).astype(np.float32)
    odds[1, 0] = 0  # stands for no sequence
    return Evidence(*odds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Two gated recurrent layers, one for each direction, attention over their states, and an output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 5) -> Network:
        random = np.random.default_rng(seed)
        shapes = {f"{kind}{d}": shape for d in "fb" for kind, shape in (("W", (2, 3 * HIDDEN)), ("U", (HIDDEN, 3 * HIDDEN)), ("c", (3 * HIDDEN,)))}
        shapes |= {"attention": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
        return cls({k: (random.standard_normal(s) * (0.0 if k in ("cf", "cb", "bias") else 0.4)).astype(np.float32) for k, s in shapes.items()})

    def _read(self, x: np.ndarray, direction: str, keep: list | None) -> np.ndarray:
        """Hidden state after each word; x has words first, then windows."""
        w, u, c = (self.weights[k + direction] for k in "WUc")
        states = np.empty((len(x), x.shape[1], HIDDEN), np.float32)
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        entered = x @ w + c
        for t in range(len(x)) if direction == "f" else range(len(x) - 1, -1, -1):
            carried = h @ u
            gates = _sigmoid(entered[t, :, : 2 * HIDDEN] + carried[:, : 2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(entered[t, :, 2 * HIDDEN :] + r * carried[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, new, carried[:, 2 * HIDDEN :]))
            h = new + z * (h - new)
            states[t] = h
        return states

    def logits(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Toxicity of each window before the sigmoid; x has words first, then windows."""
        steps: dict[str, list | None] = {d: None if keep is None else [] for d in "fb"}
        states = np.concatenate([self._read(x, d, steps[d]) for d in "fb"], 2)
        scores = states @ self.weights["attention"]
        shares = np.exp(scores - scores.max(0))
        shares /= shares.sum(0)
        pooled = np.einsum("tn,tnh->nh", shares, states)
        if keep is not None:
            keep.update(steps=steps, states=states, shares=shares, pooled=pooled)
        return pooled @ self.weights["out"] + self.weights["bias"]

    def gradients(self, x: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over windows, by backpropagation through time."""
        kept: dict = {}
        error = ((_sigmoid(self.logits(x, kept)) - toxic) / len(toxic)).astype(np.float32)
        states, shares = kept["states"], kept["shares"]
        to_pooled = error[:, None] * self.weights["out"]
        found = {"out": kept["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        to_share = np.einsum("nh,tnh->tn", to_pooled, states)
        to_score = shares * (to_share - (shares * to_share).sum(0))
        found["attention"] = np.einsum("tn,tnh->h", to_score, states)
        to_states = shares[:, :, None] * to_pooled + to_score[:, :, None] * self.weights["attention"]
        for at, d in enumerate("fb"):
            u = self.weights["U" + d]
            grad = {k: np.zeros_like(self.weights[k + d]) for k in "WUc"}
            later = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, h, z, r, new, carried in reversed(kept["steps"][d]):
                dh = later + to_states[t, :, at * HIDDEN : (at + 1) * HIDDEN]
                d_new = dh * (1 - z) * (1 - new * new)
                entered = np.concatenate([dh * (h - new) * z * (1 - z), d_new * carried * r * (1 - r), d_new], 1)
                through = np.concatenate([entered[:, : 2 * HIDDEN], d_new * r], 1)
                grad["W"] += x[t].T @ entered
                grad["U"] += h.T @ through
                grad["c"] += entered.sum(0)
                later = dh * z + through @ u.T
            found |= {k + d: g for k, g in grad.items()}
        return found


@dataclass
class ToxicityModel:
    evidence: Evidence
    network: Network

    def score(self, texts: pa.Array) -> np.ndarray:
        """The score of each text's most toxic window, from 0 to 1."""
        steps, text = self.evidence.inputs(texts)
        first = np.flatnonzero(text[1:] == text[:-1])
        best = np.full(len(texts), -np.inf)
        for some in np.array_split(first, len(first) // 2048 + 1):
            if len(some):
                np.maximum.at(best, text[some], self.network.logits(_windows(steps, some)))
        return _sigmoid(best)


def _windows(steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.concatenate([steps[first], steps[first + 1]], 1).transpose(1, 0, 2))


def train(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """Fit on labelled texts. A label holds for a text, so its most telling window is learned from.

    Without texts of both classes there is nothing to learn, and every text scores low.
    """
    evidence, network = count_evidence(texts, toxic), Network.new()
    if toxic.all() or not toxic.any():
        network.weights = {k: np.zeros_like(w) for k, w in network.weights.items()}
        network.weights["bias"] -= 3
        return ToxicityModel(evidence, network)
    chosen = np.sort(np.concatenate([np.flatnonzero(toxic == c)[:MOST_TRAINED] for c in (True, False)]))
    steps, text = evidence.inputs(texts.take(pa.array(chosen)))
    labels = toxic[chosen]
    first = np.flatnonzero(text[1:] == text[:-1])
    owner = text[first]
    worst = steps[first].max((1, 2)) + steps[first + 1].max((1, 2))
    random = np.random.default_rng(3)
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    count = 0
    for epoch in range(EPOCHS):
        if epoch:
            worst = np.concatenate([network.logits(_windows(steps, some)) for some in np.array_split(first, len(first) // 4096 + 1) if len(some)])
        order = np.lexsort((-worst, owner))
        top = order[np.flatnonzero(np.r_[True, owner[order][1:] != owner[order][:-1]])]
        clean = np.flatnonzero(~labels[owner])
        picked = np.concatenate([top, random.choice(clean, len(top) // 2)])
        for _ in range(3):
            random.shuffle(picked)
            for some in np.array_split(picked, len(picked) // 64 + 1):
                if not len(some):
                    continue
                count += 1
                for k, g in network.gradients(_windows(steps, first[some]), labels[owner[some]]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    network.weights[k] -= 0.01 * (mean[k] / (1 - 0.9**count)) / (np.sqrt(square[k] / (1 - 0.99**count)) + 1e-7)
    return ToxicityModel(evidence, network)


def train_toxicity(documents: DataFrame, labels: DataFrame, *, id_column: str = "doc_id") -> ToxicityModel:
    """Fit on up to MOST_COUNTED texts of each class, chosen by a hash of their ids.

    `labels` has the id and `toxic`, 1 or 0; rows without a label or text, or with one over LONGEST, are left out.
    """
    order = F.xxhash64(id_column)
    classes = [labels.where(F.col("toxic") == c).select(id_column, "toxic").orderBy(order, id_column).limit(MOST_COUNTED) for c in (0, 1)]
    sample = documents.select(id_column, F.col("text").cast("string").alias("text")).join(F.broadcast(classes[0].unionByName(classes[1])), id_column)
    rows = sample.where(F.octet_length("text") <= LONGEST).select("text", "toxic", order.alias("place")).toArrow().sort_by("place").combine_chunks()
    texts = rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string())
    return train(texts, np.array(rows["toxic"].to_pylist(), int) == 1)


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", threshold: float = 0.7) -> DataFrame:
    """Score of every text from 0 to 1, and 1 where it reaches the threshold.

    A null text counts as empty and is scored as such. Only `text` is looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 1 << 21):
            yield pa.record_batch([batch.column(0), shared.value.score(batch.column(1)).astype(float)], ["id", "score"])

    texts = documents.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    scored = texts.mapInArrow(score, f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
