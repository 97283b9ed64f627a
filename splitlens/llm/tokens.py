"""Sub-word tokens of whole texts, with a whole-token shortcut.

Most words are single vocabulary entries. Which ones is proven once, offline, by encoding every
vocabulary string alone. Texts are cut into pre-tokens; those in the proven table count directly,
and only the distinct rest is merged. Both steps run on NumPy arrays over many texts at once.

This serves byte-level BPE tokenizers that drop white space, mark word ends with a suffix, put
letters in lower case and split into letter runs, single digits and runs of other characters.
Words with anything that these rules do not settle by bytes alone (apostrophes, special strings,
characters beyond accented Latin letters) are encoded by the tokenizer library itself.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from splitlens.llm.words import LOWER, SPACE, blocks, hash_spans, utf8

_BLOCK = 1 << 21
#: Longer pre-tokens go to the library instead of the padded merge matrix.
_WIDEST = 48
_NONE = np.int32(2**31 - 1)
_LETTER, _DIGIT, _OTHER, _HARD = 1, 2, 3, 4
_KIND = np.array(
    [0 if SPACE[b] else _HARD if b > 127 or b == 39 or b < 32 else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _OTHER for b in range(256)],
    np.uint8,
)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Merges:
    """Applies a BPE merge list to many words at once."""

    def __init__(self, model: dict) -> None:
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = np.int64(max(vocabulary.values()) + 1)
        self.inner, self.final = (np.array([vocabulary[c + end] for c in _byte_characters()], np.int32) for end in ("", suffix))
        keys = np.array([vocabulary[a] * int(self.size) + vocabulary[b] for a, b in pairs], np.int64)
        made = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        bits = int(np.ceil(np.log2(len(keys)))) + 5
        self.shift = np.uint64(64 - bits)
        self.first = np.full(1 << bits, -1, np.int32)
        self.next = np.full(len(keys), -1, np.int32)
        for i, slot in enumerate(self._slot(keys).tolist()):
            self.next[i], self.first[slot] = self.first[slot], i
        self.depth = int(np.bincount(self._slot(keys)).max())
        self.keys, self.made = keys, made

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Position of each pair in the merge list; _NONE where the pair does not merge."""
        keys = left.astype(np.int64) * self.size + right
        at = self.first[self._slot(keys)]
        for _ in range(self.depth - 1):
            other = (at >= 0) & (self.keys[at] != keys)
            if not other.any():
                break
            at[other] = self.next[at[other]]
        return np.where((at >= 0) & (self.keys[at] == keys), at, _NONE)

    def encode(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given as rows of padded bytes, and how many each has."""
        n, width = words.shape
        ids = self.inner[words]
        ids[np.arange(n), lengths - 1] = self.final[words[np.arange(n), lengths - 1]]
        lengths = lengths.copy()
        ranks = np.full((n, width), _NONE, np.int32)
        if width > 1:
            ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
            ranks[np.arange(width) >= lengths[:, None] - 1] = _NONE
        live = np.arange(n)
        columns = np.arange(width)
        work, work_ranks = ids, ranks
        while len(live):
            at = work_ranks.argmin(1)
            rows = np.arange(len(live))
            best = work_ranks[rows, at]
            going = best != _NONE
            if not going.all():
                ids[live[~going]] = work[~going]
                live, work, work_ranks, at, best = live[going], work[going], work_ranks[going], at[going], best[going]
                rows = np.arange(len(live))
                if not len(live):
                    break
            move = np.minimum(columns + (columns > at[:, None]), width - 1)
            work, work_ranks = np.take_along_axis(work, move, 1), np.take_along_axis(work_ranks, move, 1)
            work[rows, at] = self.made[best]
            lengths[live] -= 1
            work_ranks[:, -1] = _NONE
            for left in (at - 1, at):
                fits = (left >= 0) & (left + 1 < lengths[live])
                r, c = rows[fits], left[fits]
                work_ranks[r, c] = self.rank(work[r, c], work[r, c + 1])
                r = rows[(left >= 0) & ~fits]
                work_ranks[r, left[r]] = _NONE
        return ids, lengths


class WordTokenizer:
    """Encodes many texts at once; ids equal the tokenizer library's, without added special tokens."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError("the word shortcut needs a BPE tokenizer with an end-of-word suffix")
        self.merges = Merges(model)
        self.known, self.known_ids = self._whole_tokens(model)

    def _whole_tokens(self, model: dict) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints, in order, of the strings that alone encode as one token, and that token."""
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        suffix = model["end_of_word_suffix"]
        words = {}
        for token, i in model["vocab"].items():
            if token.endswith(suffix) and len(token) > len(suffix):
                raw = bytes(byte_of[c] for c in token.removesuffix(suffix))
                if raw.decode("utf-8", "ignore").encode() == raw:
                    words[raw] = i
        proven = {}
        for some in batched(words.items(), 1000):
            encoded = self.tokenizer.encode_batch_fast([w.decode() for w, _ in some], add_special_tokens=False)
            proven |= {w: i for (w, i), e in zip(some, encoded, strict=True) if e.ids == [i]}
        ends = np.cumsum([len(w) for w in proven])
        hashes = hash_spans(np.frombuffer(b"".join(proven), np.uint8), np.r_[0, ends[:-1]], ends)
        order = np.argsort(hashes)
        return hashes[order], np.fromiter(proven.values(), np.uint32)[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of the texts in order: token ids, and the byte position where each one's pre-token starts."""
        for start, stop in blocks(data, SPACE, _BLOCK):
            rows = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, stop, "right")] - start
            ids, sizes, first = self._block(data[start:stop], rows)
            yield ids, np.repeat(first + start, sizes)

    def counts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of tokens of each text."""
        total = np.zeros(len(offsets), np.int64)
        for start, stop in blocks(data, SPACE, _BLOCK):
            lo, hi = np.searchsorted(offsets, start), np.searchsorted(offsets, stop, "right")
            units, _, _, sizes, first = self._units(data[start:stop], offsets[lo:hi] - start)
            sums = np.r_[0, np.cumsum(sizes[units])]
            total[lo:hi] += sums[np.searchsorted(first, offsets[lo:hi] - start)]
            total[hi:] += sums[-1]
        return np.diff(total)

    def _block(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        units, ids, begin, sizes, first = self._units(data, rows)
        each = sizes[units]
        skip = np.repeat(begin[units] - (np.cumsum(each) - each), each)
        return ids[skip + np.arange(len(skip))], each, first

    def _units(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct unit behind every pre-token, the units' ids, where they begin and how many
        they are, and where each pre-token starts."""
        data, first, last, hard = _pre_tokens(data, rows)
        distinct, sample, units = np.unique(hash_spans(data, first, last), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
        whole = self.known[at] == distinct
        sizes = np.ones(len(distinct), np.int64)
        parts, where = [self.known_ids[at[whole]]], [np.flatnonzero(whole)]
        starts, lengths = first[sample], (last - first)[sample]
        simple = ~whole & ~hard[sample] & (lengths <= _WIDEST)
        for low, high in ((0, 8), (8, 12), (12, 16), (16, 24), (24, _WIDEST)):
            some = np.flatnonzero(simple & (lengths > low) & (lengths <= high))
            for chosen in np.array_split(some, len(some) // 50_000 + 1):
                grid = np.minimum(starts[chosen][:, None] + np.arange(high), len(data) - 1)
                ids, sizes[chosen] = self.merges.encode(data[grid], lengths[chosen])
                parts.append(ids[np.arange(high) < sizes[chosen][:, None]].astype(np.uint32))
                where.append(chosen)
        rest = np.flatnonzero(~whole & ~simple)
        texts = [data[a : a + n].tobytes().decode("utf-8", "replace") for a, n in zip(starts[rest], lengths[rest], strict=True)]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes[rest] = [len(e) for e in encoded]
        parts.append(np.array([i for e in encoded for i in e], np.uint32))
        where.append(rest)
        order = np.concatenate(where)
        begin = np.empty(len(distinct), np.int64)
        begin[order] = np.cumsum(sizes[order]) - sizes[order]
        return units, np.concatenate(parts), begin, sizes, first


def _pre_tokens(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, the start and end of each pre-token, and whether the library must encode it."""
    n = len(data)
    kind = _KIND[data]
    low = LOWER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)  # À to ÿ without the signs × and ÷
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    kind[lead] = kind[lead + 1] = _LETTER
    upper = lead[data[lead + 1] < 0x9F] + 1
    low[upper] += 32
    hard = kind == _HARD
    hard[:-1] |= (data[:-1] == 60) & (data[1:] == 124)  # "<|" opens special strings
    edge = np.zeros(n + 1, bool)
    edge[rows] = edge[0] = edge[n] = True
    word = kind > 0
    begins = word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:-1]
    if hard.any():
        a, b = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.r_[0, np.cumsum(hard)]
        bad = sums[b] > sums[a]
        change = np.zeros(n + 1, np.int8)
        change[a[bad]] += 1
        change[b[bad]] -= 1
        hard = np.cumsum(change[:-1], dtype=np.int8) > 0
        low = np.where(hard, data, low)
    cut = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    cut &= ~hard[1:] & word[1:] & word[:-1]
    begins[1:] |= cut
    ends[:-1] |= cut
    first = np.flatnonzero(begins)
    return low, first, np.flatnonzero(ends) + 1, hard[first]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, however many batches it handles.

    It gets no threads of its own, as Spark already runs a task on every core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)


def read_definition(tokenizer_path: str | Path) -> str:
    """A tokenizer file's content, read where the job starts, so that executors need no copy of the file."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def token_counts(
    documents: DataFrame, tokenizer_path: str | Path, *, id_column: str = "doc_id", limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than `limit` tokens.

    A null text counts as empty: no bytes, no tokens. Repeated rows are counted each. Columns
    other than the id and `text` are not read. The tokenizer definition is broadcast; its size
    does not depend on the data.
    """
    spark: SparkSession = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            yield pa.record_batch([batch.column(0), batch.column(1), tokenizer.counts(*utf8(batch.column(2)))], ["id", "n_bytes", "n_tokens"])

    sized = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.col("text").cast("string")
    )
    kind = sized.schema["id"].dataType.simpleString()
    counted = sized.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
