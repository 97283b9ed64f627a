"""Suffix arrays of bytes in NumPy: order, common prefixes, and windows that stand in an earlier text."""

from __future__ import annotations

import numpy as np

#: Bits of a place; with a group and a rank of as many bits it makes one sortable number.
_BITS = 21
LONGEST = (1 << _BITS) - 1
_FIRST = 5  # bytes that fit beside a place


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, ordered by their first `depth` bytes."""
    return _ordered(data, depth)[0]


def _ordered(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffix array; then places of the suffixes that share their first `depth` bytes with another
    one, in its order, and where the group of each starts in it.

    Larsson and Sadakane's refinement: suffixes with equal first h bytes form a group, and the group of
    the suffix h bytes further on orders them by 2h bytes. Only groups that are still open take part.
    """
    n = len(data)
    if n > LONGEST:
        raise ValueError(f"a suffix array takes at most {LONGEST} bytes")
    padded = np.r_[data, np.zeros(8, np.uint8)]
    keys = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    size = min(_FIRST, depth)
    keys >>= np.uint64(64 - 8 * size)
    keys <<= np.uint64(_BITS)
    keys |= np.arange(n, dtype=np.uint64)
    at = np.arange(n, dtype=np.int32)
    order, open_ = np.empty(n, np.int32), np.ones(n, bool)
    rank = np.zeros(n + depth, np.uint32)  # 0 is the empty suffix
    while True:
        keys.sort()
        places = (keys & np.uint64(LONGEST)).astype(np.int32)
        new = np.ones(len(keys) + 1, bool)
        np.greater(keys[1:] ^ keys[:-1], np.uint64(LONGEST), out=new[1:-1])
        group = np.maximum.accumulate(at * new[:-1])
        order[at] = places
        rank[places] = group + 1
        alone = new[1:] & new[:-1]
        open_[places[alone]] = False
        at = at[~alone]
        if size >= depth or not len(at):
            return order, places[~alone], group[~alone]
        step = min(size, depth - size)
        places = np.flatnonzero(open_)  # in the order of the text, so that memory is read in one go
        keys = rank[:n][open_].astype(np.uint64)
        keys <<= np.uint64(_BITS)
        keys |= rank[step : n + step][open_]
        keys <<= np.uint64(_BITS)
        keys |= places.astype(np.uint64)
        size += step


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place, the length of the prefix that its suffix shares with the one before it in the order.

    Kasai's rule: if the predecessor moves on by one byte together with the place, the prefix is one
    byte shorter. So only places where it does not are compared, eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.r_[data, np.zeros(16, np.uint8)]
    eight = np.ndarray((n + 9,), "<u8", padded, strides=(1,))
    compared = np.ones(n, bool)
    compared[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] == n) | (padded[before[:-1]] != data[:-1])
    start = np.flatnonzero(compared)
    length = np.zeros(len(start), np.int64)
    live = np.flatnonzero(before[start] < n)
    while len(live):
        a, b = start[live] + length[live], before[start[live]] + length[live]
        differ = eight[a] ^ eight[b]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) >> 3).astype(np.int64)
        length[live] += np.minimum(same, n - np.maximum(a, b))
        live = live[(same == 8) & (np.maximum(a, b) + 8 < n)]
    of = np.cumsum(compared) - 1
    return np.maximum(length[of] - (np.arange(n) - start[of]), 0)


def stand_earlier(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Places whose window of `size` bytes also starts in an earlier text. Text i lies between
    offsets i and i + 1, and only windows within one text count."""
    _, places, group = _ordered(data, size)
    text = np.searchsorted(offsets, places, "right") - 1
    whole = places + size <= offsets[text + 1]
    places, group, text = places[whole], group[whole], text[whole]
    if not len(places):
        return places
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    first = np.repeat(np.minimum.reduceat(text, starts), np.diff(np.r_[starts, len(places)]))
    return places[text > first]
