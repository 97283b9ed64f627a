"""Suffix arrays against sorting, and the cut of earlier bytes against a search through all texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from splitlens.llm import byte_repeats, suffixes


@pytest.mark.parametrize("letters", [b"ab", b"abcdefgh \x00\xff", b"a"])
def test_suffix_array_and_common_prefixes(letters):
    pick = random.Random(len(letters))
    for n in (0, 1, 2, 7, 60, 700):
        text = bytes(pick.choices(letters, k=n)) + b"abcabc" * (n // 20)
        data = np.frombuffer(text, np.uint8)
        order = suffixes.suffix_array(data, len(data) + 1).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(data, np.array(order, int))
        for a, b in zip(order, order[1:], strict=False):
            assert shared[b] == next((k for k in range(len(text) - max(a, b)) if text[a + k] != text[b + k]), len(text) - max(a, b))


@pytest.mark.parametrize("size", [3, 5, 12, 50])
def test_one_sort_to_the_window_size_finds_earlier_windows(size):
    """Random texts, some of them empty or shorter than a window."""
    pick = random.Random(size)
    texts = [bytes(pick.choices(b"ab\x00", k=pick.randint(0, 90))) for _ in range(40)]
    texts += [pick.choice(texts) + pick.choice(texts) for _ in range(20)]
    offsets = np.cumsum([0, *map(len, texts)])
    seen: set[bytes] = set()
    expected = []
    for start, text in zip(offsets.tolist(), texts, strict=False):
        own = [text[i : i + size] for i in range(len(text) - size + 1)]
        expected += [start + i for i, window in enumerate(own) if window in seen]
        seen |= set(own)
    found = suffixes.stand_earlier(np.frombuffer(b"".join(texts), np.uint8), offsets, size)
    assert expected and sorted(found.tolist()) == expected


def test_runs_do_not_depend_on_the_blocks_they_are_read_in(monkeypatch):
    pick = random.Random(3)
    lengths = [0, 49, 50, 51, 0, 700, 3000, 1, 64, 0]
    data, offsets = np.frombuffer(bytes(pick.choices(b"abcdef ", k=sum(lengths))), np.uint8), np.cumsum([0, *lengths])
    whole = byte_repeats.Runs(data, offsets, 50)
    assert whole.count.sum() == sum(max(n - 49, 0) for n in lengths)
    monkeypatch.setattr(byte_repeats, "_BLOCK", 64)
    parts = byte_repeats.Runs(data, offsets, 50)
    for name in ("first", "count", "anchor", "text"):
        assert np.array_equal(getattr(whole, name), getattr(parts, name)), name


def _expected(texts: list[str | None], size: int) -> list[tuple]:
    """Texts in the order of their documents."""
    seen: set[bytes] = set()
    rows = []
    for text in texts:
        data = (text or "").encode()
        own = [data[i : i + size] for i in range(len(data) - size + 1)]
        gone = {i + k for i, w in enumerate(own) if w in seen for k in range(size)}
        rows.append((len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(b for i, b in enumerate(data) if i not in gone)))
        seen |= set(own)
    return rows


@pytest.mark.parametrize("shard", [suffixes.LONGEST, 3000])
def test_cut_equals_a_search_through_all_texts(spark, monkeypatch, shard):
    """Made-up texts: copies, near copies, a passage that most share, one inside a text, and odd texts."""
    monkeypatch.setattr(byte_repeats, "LONGEST", shard)
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(300)]
    body = lambda n: " ".join(pick.choices(words, k=n))
    passage, base, line = body(30), body(150), "x" * 49
    texts = [None, "", line, f"{line}y", f"{line}yz", "é" * 100, "a" * 400, "a" * 60, f"{passage} {passage}", base, base, base.replace(" ", "  ", 1)]
    texts += [f"{body(pick.randint(0, 60))} {passage[pick.randint(0, 40) :]}{body(pick.randint(0, 60))}" for _ in range(80)]
    texts += [base[:200] + body(3) + base[200:], body(4000), passage]
    pick.shuffle(texts)
    table = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, kept binary").repartition(6)
    found = sorted(tuple(r) for r in byte_repeats.cut_earlier_bytes(table).collect())
    assert [(i, *row[:3], bytes(row[3])) for i, *row in found] == [(i, *row) for i, row in enumerate(_expected(texts, 50))]


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "0123456789" * 6
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in byte_repeats.cut_earlier_bytes(table).collect())
    assert found == [(0, 0), (0, 0), (1, 60), (1, 60)]
    assert byte_repeats.cut_earlier_bytes(table.limit(0)).count() == 0
