"""Words and word n-grams of Arrow string columns as NumPy arrays.

Texts are handled as the UTF-8 bytes that Arrow already holds, a block at a time, so memory
stays bounded for any text length and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: True for the ASCII white space bytes that separate words.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: True for every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, np.int64).astype(np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; kept between calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, _BLOCK + 1024), base, np.uint64)
        steps[0] = 1
        have = _POWERS[base] = np.cumprod(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts and ends; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(data: np.ndarray, separator: np.ndarray, size: int = _BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of about `size` bytes that end at a separator, so no word is cut."""
    start = 0
    while start < len(data):
        stop = start + size
        while stop < len(data) and not (found := separator[data[stop : stop + 4096]]).any():
            stop += 4096
        stop = stop + int(found.argmax()) if stop < len(data) else len(data)
        yield start, stop
        start = stop


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block: its range, and the starts and ends of its words within it."""
    for start, stop in blocks(data, separator):
        word = ~separator[data[start:stop]]
        edge = np.zeros(stop - start + 1, bool)
        rows = offsets[np.searchsorted(offsets, start) : np.searchsorted(offsets, stop, "right")]
        edge[rows - start] = True
        edge[0] = edge[-1] = True
        first = word.copy()
        first[1:] &= ~word[:-1] | edge[1:-1]
        last = word
        last[:-1] &= ~word[1:] | edge[1:-1]
        yield start, stop, np.flatnonzero(first), np.flatnonzero(last) + 1


def count_words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE) -> np.ndarray:
    """Number of words of each row."""
    total = np.zeros(len(offsets), np.int64)
    for start, _, first, _ in word_bounds(data, offsets, separator):
        lo, hi = np.searchsorted(offsets, start, "right"), np.searchsorted(offsets, start + _last(first), "right")
        total[lo:hi] += np.searchsorted(first, offsets[lo:hi] - start)
        total[hi:] += len(first)
    return np.diff(total)


def _last(first: np.ndarray) -> int:
    return int(first[-1]) if len(first) else 0


def hash_spans(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """64-bit fingerprint of each byte range first[i]:last[i]."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[last] - sums[first]) * powers(_INVERSE, len(data) + 1)[first])


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, lower: bool = False, separator: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit fingerprints of all words in order, and where each row starts and ends in them."""
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for start, stop, first, last in word_bounds(data, offsets, separator):
        block = data[start:stop]
        hashes.append(hash_spans(LOWER[block] if lower else block, first, last))
        starts.append(first + start)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Like `windows`, but similar runs may have similar values."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    n = len(hashes)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers(_BASE, n), out=sums[1:])
    return (sums[size:] - sums[:-size]) * powers(_INVERSE, n)[: n - size + 1]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of `size` consecutive words; empty when there are fewer."""
    return mix(rolling(hashes, size))


def small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about `size` bytes at most, or in one row more."""
    for batch in batches:
        ends = utf8(batch.column(column))[1][1:]
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
