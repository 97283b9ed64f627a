"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit, a binary classifier on byte trigrams tells the
languages with a 1 from those with a 0. A text's language is the codeword that its bits violate
least, weighted by how sure each bit is, so a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.words import LOWER, small_batches, utf8

#: Trigrams are hashed into this many counters.
BUCKETS = 1 << 13
#: Texts whose trigrams are counted together; each takes BUCKETS counters.
TEXTS_AT_ONCE = 512
#: Up to this many languages have a bit for every way to divide them in two.
EXHAUSTIVE = 6
#: A prediction is ambiguous if the second language's share of the score is above this.
AMBIGUOUS = 0.2
UNDETERMINED = "und"

_SYMBOL = np.where([b < 128 and not chr(b).isalpha() for b in range(256)], 32, LOWER).astype(np.uint32)
_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
#: Trigrams up to which evidence adds up; more do not make a bit surer.
_ENOUGH = 200


def codewords(n: int) -> np.ndarray:
    """n codewords of +1 and -1 that differ from each other in many places; no bit is constant."""
    if n <= EXHAUSTIVE:
        bits = [b for b in product((1, -1), repeat=n) if b[:1] == (1,) and -1 in b]
        return np.array(bits, np.int8).reshape(len(bits), n).T
    random, best, most = np.random.default_rng(n), None, -1
    for _ in range(200):
        code = random.choice(np.array([1, -1], np.int8), (n, int(10 * np.log2(n))))
        code = code[:, abs(code.sum(0, dtype=int)) < n]
        apart = (code.shape[1] - code.astype(int) @ code.T)[np.triu_indices(n, 1)].min()
        if apart > most:
            best, most = code, apart
    return best


def _trigrams(texts: pa.Array) -> np.ndarray:
    """Trigram counts of each text, one row per text. Anything but letters counts as a space."""
    data, offsets = utf8(texts)
    symbols = _SYMBOL[data]
    grams = ((symbols[:-2] | symbols[1:-1] << 8 | symbols[2:] << 16) * np.uint32(2654435761)) >> np.uint32(32 - 13) if len(data) > 2 else symbols[:0]
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, (start, stop) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if stop - start > 2:
            counts[row] = np.bincount(grams[start : stop - 2], minlength=BUCKETS)
    return counts


@dataclass
class LanguageModel:
    """Languages, their codewords, and for each bit the log-odds of every trigram and a weight."""

    languages: list[str]
    code: np.ndarray
    odds: np.ndarray
    weights: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the best language, its score, and whether another one is nearly as good."""
        total = counts.sum(1, keepdims=True)
        bits = counts @ self.odds * np.minimum(1, _ENOUGH / np.maximum(total, 1))
        loss = np.logaddexp(0, -bits[:, None, :] * self.code) @ self.weights
        likely = np.exp(loss.min(1, keepdims=True) - loss)
        likely /= likely.sum(1, keepdims=True)
        best = likely.argmax(1)
        score = likely[np.arange(len(best)), best]
        return best, score, 1 - score > AMBIGUOUS


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows with a text and a `lang`.

    Tasks add up trigram counts per language; only these sums, BUCKETS per language, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in small_batches(batches, 1, 1 << 20):
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                counts, names = _trigrams(part.column(1)), np.array(part.column(0).to_pylist(), object)
                for name in set(names):
                    sums[name] = sums.get(name, 0) + counts[names == name].sum(0, dtype=np.float64)
        for name, total in sums.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch([pa.array([name] * len(seen), pa.string()), seen, total[seen]], ["lang", "bucket", "n"])

    rows = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang is not null and text is not null")
    counted = rows.mapInArrow(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    sums = np.zeros((len(languages), BUCKETS))
    sums[[languages.index(x) for x in counted["lang"]] if len(counted) else [], counted["bucket"].to_numpy(int)] = counted["n"]
    shares = (sums + 0.5) / (sums + 0.5).sum(1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code == 1).astype(float), (code == -1).astype(float)
    odds = np.log((ones / np.maximum(ones.sum(0), 1)).T @ shares) - np.log((zeros / np.maximum(zeros.sum(0), 1)).T @ shares)
    margins = shares @ odds.T * code  # how clearly each bit tells its languages, on average
    weights = np.maximum(margins.min(0), 1e-3) if len(languages) > 1 else np.zeros(code.shape[1])
    return LanguageModel(languages, code, odds.T.astype(np.float32), weights / max(weights.mean(), 1e-9) if len(weights) else weights)


def identify_languages(documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id") -> DataFrame:
    """Language of every text, with a score from 0 to 1 and whether it is ambiguous.

    A text that is null or has no letter is `und` with score 0, and so is every text if the model
    knows no language. Only `text` is looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in small_batches(batches, 1, 1 << 20):
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = part.column(1)
                data, offsets = utf8(texts)
                letters = np.diff(np.r_[0, np.cumsum(_ASCII_LETTER[data])][offsets]) > 0
                for row in np.flatnonzero(~letters):
                    letters[row] = any(c.isalpha() for c in texts[int(row)].as_py() or "")
                if known.languages:
                    best, score, unsure = known.predict(_trigrams(texts))
                else:
                    letters[:] = False
                    best, score, unsure = np.zeros(len(part), int), np.zeros(len(part)), np.zeros(len(part), bool)
                columns = [pa.array(names[np.where(letters, best, -1)], pa.string()), np.where(letters, score, 0.0), unsure & letters]
                yield pa.record_batch([part.column(0), columns[0], columns[1].astype(float), pa.array(columns[2])], ["id", "lang_pred", "score", "ambiguous"])

    texts = documents.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(identify, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_column)
