"""Byte strings that already stand in an earlier document, cut out by merging suffix arrays of shards.

Documents are ordered by id and dealt into shards of two megabytes. The suffix array of each shard shows
what stands in an earlier document of the same shard. Shards then meet without all windows being moved:

1. Of the phrases in each window, the one with the smallest fingerprint is its anchor. Neighbouring
   windows with one anchor form a run, about one for every fifteen bytes.
2. Each shard sends sorted fingerprints of its distinct runs. Lists of one range of fingerprints are
   merged, and the merged list tells each shard which of its runs stand in an earlier one as a whole,
   and which share no more than their anchor.
3. Only of the latter are single windows sent and merged in the same way.

However many documents hold a passage, a shard names it once. Fingerprints have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.storage import checkpoint
from splitlens.llm.suffixes import LONGEST, stand_earlier
from splitlens.llm.words import mix, rolling, small_batches, utf8

WINDOW, ANCHOR = 50, 20
#: Fingerprints that one merge handles, and the least number of merges.
_MERGED, _LEAST_PARTS = 1 << 20, 256
#: Windows are merged in so many turns, so that only a share of them is on disk at a time.
_TURNS = 2
_VALUES = np.random.default_rng(50).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
_CODEC = "zstd"
_BLOCK = 1 << 15


def _make_shards(longest: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From rows ordered by id: one row for each shard. Later shards have higher numbers."""
        number = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, 1, longest):
            data, offsets = utf8(batch.column(1))
            one = np.array([0, len(batch)], np.int32)
            packed = pa.compress(data.tobytes(), _CODEC, asbytes=True)
            lists = [pa.ListArray.from_arrays(one, batch.column(0)), pa.ListArray.from_arrays(one, pa.array(offsets[1:]))]
            yield pa.record_batch([pa.array([number]), *lists, pa.array([packed], pa.binary())], ["shard", "ids", "ends", "data"])
            number += 1

    return make


def _read_shard(ends: pa.Scalar, packed: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.r_[0, np.asarray(ends.values)]
    return np.frombuffer(pa.decompress(packed.as_buffer(), int(offsets[-1]), _CODEC), np.uint8), offsets


class Runs:
    """The runs of a shard: fingerprints of anchor and text, first window and number of windows."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, size: int) -> None:
        phrase, n = min(ANCHOR, size), max(len(data) - size + 1, 0)
        place = np.uint64((1 << len(data).bit_length()) - 1)
        self._windows = np.empty(n, np.uint64)
        edges, anchors, last = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], -1
        for start in range(0, n, _BLOCK):  # short enough for the processor's cache
            stop = min(start + _BLOCK, n)
            values = _VALUES[data[start : stop + size - 1]]
            self._windows[start:stop] = rolling(values, size)
            phrases = rolling(values, phrase)
            lowest = (phrases & ~place) | np.arange(start, start + len(phrases), dtype=np.uint64)
            span, covered = size - phrase + 1, 1
            while covered < span:  # the smallest of 2, 4, 8, ... neighbours, then of the whole window
                step = min(covered, span - covered)
                lowest = np.minimum(lowest[:-step], lowest[step:])
                covered += step
            places = (lowest & place).astype(np.int64)
            new = np.r_[places[0] != last, places[1:] != places[:-1]]
            texts = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, stop)]
            new[texts - start] = True
            new = np.flatnonzero(new)
            edges.append(new + start)
            anchors.append(phrases[places[new] - start])
            last = places[-1]
        first = np.concatenate(edges)
        ends = offsets[np.searchsorted(offsets, first, "right")] - size + 1  # of the windows within the text
        whole = first < ends
        self.first, self.anchor = first[whole], mix(np.concatenate(anchors)[whole])
        self.count = np.minimum(np.r_[first[1:], n][whole], ends[whole]) - self.first
        ends = mix(self.windows(self.first + self.count - 1) + self.count.astype(np.uint64))
        self.text = mix(self.windows(self.first) + ends)

    def windows(self, places: np.ndarray) -> np.ndarray:
        """Fingerprints of the windows that start at the places."""
        return mix(self._windows[places])

    def places(self, chosen: np.ndarray) -> np.ndarray:
        """Where the windows of the chosen runs start."""
        first, count = self.first[chosen], self.count[chosen]
        return np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())


def _send(shard: pa.Scalar, keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """Keys of one shard, in order of their first column, one row for each range of them."""
    part = keys[:, 0] >> np.uint64(64 - bits)
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, int)
    blobs = [keys[i:j].tobytes() for i, j in zip(starts, np.r_[starts[1:], len(part)], strict=False)]
    return pa.record_batch([pa.array(part[starts].astype(np.int64)), pa.array([shard.as_py()] * len(starts), pa.int64()), pa.array(blobs, pa.binary())], ["part", "shard", "keys"])


def _send_runs(size: int, bits: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ends, packed in zip(*batch.columns, strict=True):
                runs = Runs(*_read_shard(ends, packed), size)
                _, one = np.unique(runs.text, return_index=True)
                one = one[np.argsort(runs.anchor[one])]
                yield _send(shard, np.stack([runs.anchor[one], runs.text[one]], 1), bits)

    return send


def _lists(table: pa.Table, width: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows of a merge in order of their shards, all keys, and where each row's keys start."""
    table = table.sort_by("shard")
    blobs = table["keys"].to_pylist()
    starts = np.cumsum([0, *(len(b) // (8 * width) for b in blobs)])
    return table, np.frombuffer(b"".join(blobs), np.uint64).reshape(-1, width), starts


def _answer(table: pa.Table, starts: np.ndarray, keys: np.ndarray, *flags: np.ndarray) -> pa.Table:
    parts = [[keys[i:j][flag[i:j]].tobytes() for i, j in zip(starts, starts[1:], strict=False)] for flag in flags]
    return pa.table([table["shard"], *(pa.array(p, pa.binary()) for p in parts)], ["shard", *("earlier", "open")[: len(flags)]])


def _stand_in_earlier_shard(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    order = np.argsort(keys, kind="stable")
    merged = keys[order]
    groups = np.flatnonzero(np.r_[True, merged[1:] != merged[:-1]][: len(keys)])
    first = np.empty(len(keys), np.int64)
    first[order] = np.repeat(order[groups], np.diff(np.r_[groups, len(keys)]))
    return first < np.repeat(starts[:-1], np.diff(starts))


def _merge_runs(table: pa.Table) -> pa.Table:
    """Runs that stand in an earlier shard, and others whose anchor has different runs."""
    table, keys, starts = _lists(table, 2)
    anchor, text = keys.T
    earlier = _stand_in_earlier_shard(text, starts)
    anchors, count = np.unique(anchor[~earlier], return_counts=True)
    forked = count[np.minimum(np.searchsorted(anchors, anchor), len(anchors) - 1)] > 1
    return _answer(table, starts, text, earlier, ~earlier & forked)


def _merge_windows(table: pa.Table) -> pa.Table:
    table, keys, starts = _lists(table, 1)
    return _answer(table, starts, keys[:, 0], _stand_in_earlier_shard(keys[:, 0], starts))


def _in(keys: np.ndarray, answers: pa.Scalar) -> np.ndarray:
    """Which keys are among the answers to a shard, by binary search."""
    found = np.sort(np.frombuffer(b"".join(answers.as_py() or ()), np.uint64))
    return found[np.minimum(np.searchsorted(found, keys), len(found) - 1)] == keys if len(found) else np.zeros(len(keys), bool)


def _send_windows(size: int, bits: int, turn: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ends, packed, open_ in zip(*batch.columns, strict=True):
                runs = Runs(*_read_shard(ends, packed), size)
                keys = runs.windows(runs.places(_in(runs.text, open_)))
                yield _send(shard, np.unique(keys[keys % np.uint64(_TURNS) == turn])[:, None], bits)

    return send


def _spans(gone: list[np.ndarray], offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches covered by windows at the given places start and end; none reaches over two texts."""
    marked = np.zeros(offsets[-1], bool)
    for places in gone:
        marked[places] = True
    places = np.flatnonzero(marked)
    if not len(places):
        return places, places
    apart = np.flatnonzero(np.diff(places) >= size) + 1
    here = places[apart]
    apart = apart[(here - places[apart - 1] > size) | (offsets[np.searchsorted(offsets, here)] == here)]
    return places[np.r_[0, apart]], places[np.r_[apart - 1, len(places) - 1]] + size


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, ends, packed, earlier, open_, known in zip(*batch.columns, strict=True):
                data, offsets = _read_shard(ends, packed)
                runs = Runs(data, offsets, size)
                some = runs.places(_in(runs.text, open_))
                gone = [runs.places(_in(runs.text, earlier)), some[_in(runs.windows(some), known)]]
                if len(offsets) > 2:
                    gone.append(stand_earlier(data, offsets, size))
                begins, ends = _spans(gone, offsets, size)
                text = np.searchsorted(offsets, begins, "right") - 1
                n_spans = np.bincount(text, minlength=len(ids.values))
                n_removed = np.bincount(text, ends - begins, len(ids.values)).astype(np.int64)
                change = np.zeros(len(data) + 1, np.int8)
                change[begins] += 1
                change[ends] -= 1
                left = data[np.cumsum(change[:-1], dtype=np.int8) == 0]
                bounds = (offsets - np.r_[0, np.cumsum(n_removed)]).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), len(ids.values), [None, pa.py_buffer(bounds), pa.py_buffer(left)])
                yield pa.record_batch([ids.values, np.diff(offsets), n_removed, n_spans, kept], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def cut_earlier_bytes(documents: DataFrame, *, id_column: str = "doc_id", size: int = WINDOW) -> DataFrame:
    """Take out every byte that lies in a `size`-byte string which also starts in an earlier document.

    Earlier means a smaller id; a missing id comes first, and rows of one id count as documents in the
    order of their texts. The first document with a string keeps it, also where it repeats it itself.
    Strings are judged on the input and never reach over two documents. Returns n_bytes, n_removed,
    n_spans (removed stretches) and `kept`, the bytes left over, which may end within a character. A
    null text has no bytes.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    ordered = texts.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    shards = checkpoint(ordered.mapInArrow(_make_shards(LONGEST), f"shard long, ids array<{kind}>, ends array<long>, data binary"))
    total = shards.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    bits = max(_LEAST_PARTS, total // (10 * _MERGED)).bit_length()

    sent = shards.select("shard", "ends", "data").mapInArrow(_send_runs(size, bits), "part long, shard long, keys binary")
    merged = sent.groupBy("part").applyInArrow(_merge_runs, "shard long, earlier binary, open binary")
    answers = checkpoint(merged.groupBy("shard").agg(F.collect_list("earlier").alias("earlier"), F.collect_list("open").alias("open")))

    found = []
    for turn in range(_TURNS):
        asked = shards.join(answers, "shard").select("shard", "ends", "data", "open")
        sent = asked.mapInArrow(_send_windows(size, bits, turn), "part long, shard long, keys binary")
        found.append(checkpoint(sent.groupBy("part").applyInArrow(_merge_windows, "shard long, earlier binary")))
    known = found[0]
    for more in found[1:]:
        known = known.unionByName(more)
    known = known.groupBy("shard").agg(F.collect_list("earlier").alias("known"))
    rows = shards.join(answers, "shard", "left").join(known, "shard", "left").select("ids", "ends", "data", "earlier", "open", "known")
    cut = rows.mapInArrow(_cut(size), f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.withColumnRenamed("id", id_column)
