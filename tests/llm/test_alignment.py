"""Token alignment against walking over all tokens of all texts with both libraries."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from splitlens.llm import alignment


def _texts() -> list[str | None]:
    """Made-up texts; some hold control strings, or characters that one tokenizer does not give back."""
    pick = random.Random(3)
    parts = ["the ", "Alignment ", "tokens", " ", "  ", "\n", "é", "中文", "😀", "<0x41>", "<|endoftext|>", "</s>", "don't ", "1234 ", "x" * 30, "ünder ", "of "]
    texts = [None, "", " ", "a", "the the of", "▁", "a▁b c", "nul\x00 byte", "y" * 3000, " " * 2000 + "end", "the Alignment of tokens", "the Alignment of tokens"]
    return texts + ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(120)]


def _expected(texts: list[str | None], left_path: str, right_path: str) -> list[tuple]:
    left, right = Tokenizer.from_file(left_path), sentencepiece.SentencePieceProcessor(model_file=right_path)
    left.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    rows, counts = [], Counter()
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in left.id_to_token(i))) for i in left.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i in right.encode(text or "") for p in [right.id_to_piece(i)]]
        whole = f" {text}".encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        spans = []
        for tokens in (a, b):
            at, own = 0, []
            for i, x in tokens:
                own.append((i, at, at + len(x)))
                at += len(x)
            spans.append(own)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in own if low < e <= high) for own in spans) for low, high in zip([0, *ends], ends)]
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    highest: dict = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    return [
        (n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for n_a, n_b, groups, links in rows
    ]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.mark.parametrize("most_sent", [1_000_000, 60, 0])
def test_alignment_equals_walking_over_all_tokens(spark, paths, monkeypatch, most_sent):
    """Whether the counts of id pairs are sent to the tasks, joined, or some of each."""
    monkeypatch.setattr(alignment, "MOST_SENT", most_sent)
    texts = _texts()
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, n_a int").repartition(5)
    found = sorted(tuple(r) for r in alignment.align_tokenizers(table, *paths).collect())
    assert found == [(i, *row) for i, row in enumerate(_expected(texts, *paths))]
    assert sum(r[1] == 0 for r in found) >= 4


def test_repeated_rows_count_each_and_empty_tables_have_no_rows(spark, paths):
    table = spark.createDataFrame([(None, "the cat"), (1, "the cat"), (1, "the cat")], "doc_id long, text string")
    rows = alignment.align_tokenizers(table, *paths).collect()
    assert len(rows) == 3 and all(r.count_sum == 3 * r.n_links == 3 * r.n_best for r in rows)
    assert alignment.align_tokenizers(table.limit(0), *paths).count() == 0


def test_long_texts_are_tokenised_in_parts_that_change_nothing(paths, monkeypatch):
    whole = alignment.Aligner(open(paths[0]).read(), open(paths[1], "rb").read())
    texts = [t for t in _texts() if t] + [" ".join(["some", "Words", "in", "a", "row,", "and", "more"] * 50)]
    expected = [whole.tokens(t) for t in texts]
    monkeypatch.setattr(alignment, "_PART", 20)
    assert len(list(alignment._parts(" " + texts[-1]))) > 20
    assert [whole.tokens(t) for t in texts] == expected
