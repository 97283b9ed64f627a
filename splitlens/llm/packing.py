"""Packing of tokenised documents into fixed-length sequences by exact complements.

Which lengths go together depends only on how many pieces have each length. That histogram has at
most one row per length, so the plan is made once on it, at a cost that does not grow with the
corpus. Every piece then finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from splitlens.llm.storage import checkpoint
from splitlens.llm.tokens import WordTokenizer, read_definition, word_tokenizer
from splitlens.llm.words import utf8

#: About how many pieces of one length are ranked together in one task.
RANKED_TOGETHER = 50_000


def token_pieces(
    documents: DataFrame, tokenizer_path: str | Path, *, id_column: str = "doc_id", capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Each document's tokens and one closing separator, cut into pieces of at most `capacity`.

    A null or empty text is the separator alone. `ids_crc32` is the checksum of the piece's ids as
    little-endian 32-bit integers.
    """
    definition = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, ids in enumerate(_by_row(tokenizer, *utf8(batch.column(1)))):
                ids = np.append(ids, np.uint32(separator)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(len(part))
                    sums.append(zlib.crc32(part))
            yield pa.record_batch(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    texts = documents.select(F.col(id_column).alias("id"), F.col("text").cast("string"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_column)


def _by_row(tokenizer: WordTokenizer, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Token ids of each text. A text may span several of the blocks that the tokenizer works on."""
    row, parts = 0, []
    for ids, at in tokenizer.encode(data, offsets):
        done = 0
        while row < len(offsets) - 1 and len(at) and offsets[row + 1] <= at[-1]:
            upto = int(np.searchsorted(at, offsets[row + 1]))
            yield np.concatenate([*parts, ids[done:upto]])
            row, parts, done = row + 1, [], upto
        parts.append(ids[done:])
    for _ in range(row, len(offsets) - 1):
        yield np.concatenate([np.empty(0, np.uint32), *parts])
        parts = []


class _Stock:
    """Pieces left per length, with an index of which sums two lengths in stock can make."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.astype(np.int64)
        self.capacity = len(counts) - 1
        have = (self.left > 0).astype(np.int64)
        self.pairs = np.convolve(have, have)[: len(counts)]

    def take(self, lengths: list[int], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
        for length in {*lengths}:
            if not self.left[length]:
                others = np.flatnonzero(self.left[: self.capacity + 1 - length]) + length
                self.pairs[others] -= 2
                if 2 * length <= self.capacity:
                    self.pairs[2 * length] -= 1

    def times(self, lengths: list[int]) -> int:
        """How often this combination can be served from the stock."""
        return min(int(self.left[x]) // lengths.count(x) for x in {*lengths})

    def _pair(self, gap: int, with_: list[int]) -> list[int] | None:
        """The most uneven pair that fills the gap next to the lengths already chosen."""
        if gap < 2 or self.pairs[gap] <= 0:
            return None
        long = np.arange(gap - 1, (gap - 1) // 2, -1)
        for a in long[(self.left[long] > 0) & (self.left[gap - long] > 0)].tolist():
            if self.times([*with_, a, gap - a]):
                return [*with_, a, gap - a]
        return None

    def complement(self, length: int) -> list[int] | None:
        """A combination of one to three further pieces that fills a sequence exactly."""
        gap = self.capacity - length
        if gap == 0:
            return [length]
        if self.left[gap] and self.times([length, gap]):
            return [length, gap]
        if found := self._pair(gap, [length]):
            return found
        third = np.arange(gap - 2, 0, -1)
        for a in third[(self.left[third] > 0) & (self.pairs[gap - third] > 0)].tolist():
            if found := self._pair(gap - a, [length, a]):
                return found
        return None

    def best_fit(self, length: int) -> list[int]:
        """The length with the longest pieces that still fit, one after the other."""
        chosen, gap = [length], self.capacity - length
        while gap and len(fits := np.flatnonzero(self.left[1 : gap + 1]) + 1):
            fits = next((int(a) for a in fits[::-1] if self.times([*chosen, int(a)])), None)
            if fits is None:
                break
            chosen.append(fits)
            gap -= fits
        return chosen


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences use each; counts[n] pieces have length n.

    From the longest down, each length first uses up combinations that fill a sequence exactly.
    What has no exact complement is packed best-fit decreasing. Every step exhausts a length, or
    leaves fewer pieces of it than one combination takes, so the plan stays small at any corpus size.
    """
    stock, plan = _Stock(counts), []
    for choose in (stock.complement, stock.best_fit):
        for length in range(len(counts) - 1, 0, -1):
            while stock.left[length] and (chosen := choose(length)):
                times = stock.times(chosen)
                plan.append((chosen, times))
                stock.take(chosen, times)
    return plan


def pack_documents(
    documents: DataFrame, tokenizer_path: str | Path, *, id_column: str = "doc_id", capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Place every piece of every document in a sequence of at most `capacity` tokens.

    Returns one row per piece: its document, number, start and length in the document's ids, their
    checksum, and the sequence and offset where it stands. Sequences have no gaps. An empty table
    gives an empty result; repeated documents are packed each. Other columns are not read.
    """
    pieces = checkpoint(token_pieces(documents, tokenizer_path, id_column=id_column, capacity=capacity, separator=separator))
    histogram = pieces.groupBy("length").count().collect()  # at most `capacity` rows
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram:
        counts[length] = n
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(counts)))

    salts = 1 + int(counts.max()) // RANKED_TOGETHER
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64(id_column, "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = salted.groupBy("length", "salt").count().select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "salt").orderBy(id_column, "piece", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(within) - 1).join(bases, ["length", "salt"])

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, first, offset = slots.value
        key = length.to_numpy(np.int64) << 40 | rank.to_numpy(np.int64)
        at = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": first[at] + key - keys[at], "offset": offset[at]})

    placed = ranked.withColumn("place", place("length", F.col("base") + F.col("rank")))
    return placed.select(id_column, "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def _slots(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of ranks of one length: length and first rank as one key, first sequence, offset."""
    used: dict[int, int] = {}
    rows, sequence = [(0, 0, 0)], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append((length << 40 | rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    keys, first, offsets = np.array(sorted(rows), np.int64).T
    return keys, first, offsets
