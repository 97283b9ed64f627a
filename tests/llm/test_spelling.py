"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from splitlens.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    first = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[first + (len(a) == len(b)) :] == b[first + 1 :]


def _expected(texts: list[str | None]) -> list[tuple]:
    lower = {i: i + 32 for i in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[a-zA-Z\u00c0-\u00ff]+", (t or "").translate(lower)) if len(w) >= 7)
    words = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [x for x in words if _one_edit(w, x)] for w in words}
    form = {w: min(xs, key=lambda x: (-words[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in form.items() if words[x] >= 10 * words[w]}
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return sorted(rows)


def _edit(word: str, pick: random.Random) -> str:
    at = pick.randint(0, len(word) - 1)
    return pick.choice([word[:at] + word[at + 1 :], word[:at] + pick.choice("aeéz") + word[at:], word[:at] + pick.choice("aeéz") + word[at + 1 :]])


@pytest.mark.parametrize("few", [50, 2])
def test_variants_equal_comparing_all_words(spark, monkeypatch, few):
    """Made-up words of few letters, some of them a single letter repeated; with `few` at 2 most grams are lengthened."""
    monkeypatch.setattr(spelling, "FEW", few)
    pick = random.Random(5)
    words = ["".join(pick.choices("abcé", k=pick.randint(7, 15))) for _ in range(150)] + ["a" * n for n in range(6, 25)] + ["ab" * 5, "ab" * 5 + "a", "ba" * 5]
    said = []
    for word in words:
        said += [word] * pick.choice([1, 2, 3, 40, 400])
        for _ in range(6):
            once = _edit(word, pick)
            said += [once] * pick.choice([1, 2, 5, 25]) + [_edit(once, pick)] * 2
    pick.shuffle(said)
    texts = [" ".join(w.capitalize() if i % 7 == 0 else w for i, w in enumerate(said[k::50])) for k in range(50)] + [None, "", "12,short"]
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(4)
    found = sorted(tuple(r) for r in spelling.spelling_variants(table).collect())
    assert found == _expected(texts)
    assert any(form and root != form for _, form, root, *_ in found)


def test_every_near_word_shares_a_key():
    """Any words, any dictionary: nothing is lost before the edit distance is looked at."""
    pick = random.Random(9)
    for _ in range(5000):
        word = "".join(pick.choices("ab" if pick.random() < 0.5 else "abcdefgh", k=pick.randint(7, 14)))
        other = _edit(word, pick)
        if len(other) < 7 or other == word:
            continue
        grams = {w[i : i + k] for w in (word, other) for k in (3, 4, 5) for i in range(len(w))}
        lengthened = {g: pick.randint(1, 9) for g in grams if pick.random() < 0.5}
        length = min(len(word), len(other))
        assert set(spelling.index_keys(word, length, lengthened)) & set(spelling.index_keys(other, length, lengthened)), (word, other)


def test_texts_without_words_give_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
