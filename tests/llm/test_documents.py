"""Operators on documents against plain-Python statements of what they return, on made-up texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from splitlens.llm import contamination, languages, licenses, near_duplicates, packing, quality, repeats, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    """Invented texts: odd ones, and bodies that share passages, copies and near copies."""
    pick = random.Random(7)
    words = ["".join(pick.choice("abcdeéß") for _ in range(pick.randint(1, 7))) for _ in range(400)]
    body = lambda n: [pick.choice(words) for _ in range(n)]
    passage, base = body(50), body(200)
    texts = [None, "", " \n\t ", "one", "Two words", "a " * 300, "ü" * 5000, "12 !! ..", "x\x0by  z\n\nx\x0by  z"]
    texts += [" ".join(base), " ".join(base).upper(), " ".join([*base[:100], "changed", *base[101:]]), " ".join(base)]
    texts += [" ".join(body(30) + passage + body(20)) for _ in range(3)] + [" ".join(body(20_000))]
    return texts + ["\n".join(" ".join(body(12)) for _ in range(pick.randint(1, 20))) for _ in range(30)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with columns whose names the operators also use for their own."""
    rows = [(i, t, "en" if i % 2 else None, "web", i, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id long, n_words long").repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _by_id(table) -> dict:
    return {row["doc_id"]: row for row in table.collect()}


def test_token_counts_equal_the_library(documents, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    found = _by_id(tokens.token_counts(documents, tokenizer_path, limit=100))
    for i, text in enumerate(TEXTS):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 100)


def test_tokens_of_awkward_characters_equal_the_library(tokenizer_path):
    own, library = tokens.word_tokenizer(tokens.read_definition(tokenizer_path)), Tokenizer.from_file(tokenizer_path)
    pick = random.Random(1)
    for _ in range(2000):
        text = "".join(pick.choice("aZé É'sÿß<|.1́×中\t\nΣİ") for _ in range(pick.randint(1, 40))) + pick.choice(["", "<|endoftext|>"])
        data = np.frombuffer(text.encode(), np.uint8)
        ids = [i for part, _ in own.encode(data, np.array([0, len(data)])) for i in part.tolist()]
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_packing_places_every_piece_once_and_without_gaps(documents, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    rows = packing.pack_documents(documents, tokenizer_path, capacity=256).collect()
    expected = {}
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[start : start + 256], "<u4")
            expected[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    ends: Counter = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.02 * sum(ends.values()) / 256 + 1


def test_sequence_plan_uses_each_piece_once_at_any_scale():
    counts = np.random.default_rng(2).integers(0, 10**9, 513)
    counts[0] = 0
    used = np.zeros_like(counts)
    for lengths, times in packing.plan_sequences(counts):
        assert sum(lengths) <= 512
        np.add.at(used, lengths, times)
    assert (used == counts).all()


def test_quality_counts_and_limits(documents):
    found = _by_id(quality.quality_rules(documents))
    for i, text in enumerate(TEXTS):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert row.kept != row.base_failed  # too few documents here to call one an outlier


def test_quality_rejects_outliers_and_keeps_the_rest(spark):
    pick = random.Random(3)
    clean = [" ".join("w" * pick.randint(3, 8) for _ in range(pick.randint(40, 400))) + f" {i}" for i in range(400)]
    junk = [" ".join(pick.choice(["#$", "&&", "abc"]) for _ in range(100)) + f" {i}" for i in range(20)]
    table = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(clean + junk)], "doc_id long, text string, lang string, source string")
    kept = {i for i, row in _by_id(quality.quality_rules(table)).items() if row.kept or row.base_failed}
    assert set(range(400)) <= kept
    assert not kept & {i for i in range(400, 420)}


def test_small_sources_are_judged_by_their_language_and_rare_languages_by_all(spark):
    """Made-up texts: one language has very long words, and junk stands in small sources."""
    pick = random.Random(4)
    text = lambda low, high: " ".join("w" * pick.randint(low, high) for _ in range(pick.randint(40, 200)))
    junk = lambda: " ".join(pick.choice(["#$", "&&", "abc"]) for _ in range(100))
    rows = [(text(3, 8), "en", f"site{i % 8}") for i in range(1200)] + [(text(50, 70), "th", f"site{i % 2}") for i in range(210)]
    rows += [(junk(), "en", "forum") for _ in range(5)] + [(junk(), "xx", "forum") for _ in range(5)]
    table = spark.createDataFrame([(i, f"{t} {i}", *group) for i, (t, *group) in enumerate(rows)], "doc_id long, text string, lang string, source string")
    kept = {i for i, row in _by_id(quality.quality_rules(table)).items() if row.kept or row.base_failed}
    assert kept == set(range(1410))


@pytest.mark.parametrize("size", [100, 199, 201])
def test_no_number_of_documents_changes_the_quality_rule(spark, size):
    """Made-up texts: clean ones and five of junk, in a table of one source."""
    pick = random.Random(12)
    clean = [" ".join("w" * pick.randint(3, 8) for _ in range(pick.randint(40, 400))) + f" {i}" for i in range(size - 5)]
    junk = [" ".join(pick.choice(["#$", "&&", "abc"]) for _ in range(100)) + f" {i}" for i in range(5)]
    table = spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(clean + junk)], "doc_id long, text string, lang string, source string")
    found = _by_id(quality.quality_rules(table))
    assert {i for i, row in found.items() if row.kept or row.base_failed} == set(range(size - 5))
    assert all(found[i].n_symbols == len(re.findall(r"[#*$%&|<>]", t)) for i, t in enumerate(clean + junk))


def test_near_duplicates_equal_comparing_all_pairs(documents):
    sets = []
    for text in TEXTS:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(TEXTS)))
    for i, j in combinations(range(len(TEXTS)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((component[i], component[j]))
            component = [low if c == high else c for c in component]
    found = _by_id(near_duplicates.near_duplicates(documents))
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(TEXTS))] == [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component, strict=True))]
    assert any(c != i for i, c in enumerate(component))


def test_repeated_windows_go_wherever_they_stand(documents):
    counts = Counter(tuple(w[k : k + 35]) for w in (WORD.findall(t or "") for t in TEXTS) for k in range(len(w) - 34))
    found = _by_id(repeats.remove_repeats(documents))
    removed = 0
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        covered = {k + j for k in range(len(words) - 34) if counts[tuple(words[k : k + 35])] > 1 for j in range(35)}
        assert found[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in covered)
        assert (found[i].n_words, found[i].n_removed, found[i].source) == (len(words), len(covered), "web")
        removed += len(covered)
    assert removed > 400


def test_license_phrases_are_counted_where_their_words_follow_each_other(spark):
    texts = ["All rights\n-- RESERVED. all rights reserved", "CC-BY 4.0; cc by", "éall rights reserved", "GNU General Public License v3", None, "no notice"]
    found = _by_id(licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(r.n_base, r.first_word, r.last_word, r.base_labels) for _, r in sorted(found.items())] == [
        (2, 0, 3, "reserved"), (2, 0, 4, "cc-by"), (0, None, None, ""), (1, 1, 1, "gpl"), (0, None, None, ""), (0, None, None, ""),
    ]
    assert found[3].labels == "gnu-gpl-3.0,gpl" and found[5].score == 0 < found[3].score <= 1


def test_a_longer_notice_hides_the_shorter_ones_inside():
    words = "licensed under the terms of the apache license version 2 0".split()
    assert "apache-2.0" in {rule.label for _, _, rule in licenses.detect(words)}
    assert {rule.label for _, _, rule in licenses.detect("spdx license identifier mpl 2 0".split())} == {"mpl-2.0"}


def test_languages_are_told_apart_on_unseen_texts(spark):
    pick = random.Random(4)
    syllables = {"aa": "ka ti mo re su", "bb": "sch ung ver lich ein", "cc": "eau oux que ille é"}
    say = lambda lang, n: " ".join("".join(pick.choices(syllables[lang].split(), k=3)) for _ in range(n))
    rows = [(lang, say(lang, 60)) for lang in syllables for _ in range(20)]
    model = languages.train_languages(spark.createDataFrame([*rows, (None, "x"), ("aa", None)], "lang string, text string"))
    asked = [(lang, say(lang, 8)) for lang in syllables for _ in range(20)] + [("und", None), ("und", "12 ?!"), ("und", "")]
    found = _by_id(languages.identify_languages(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(asked)], "doc_id long, text string"), model))
    assert [found[i].lang_pred for i in range(len(asked))] == [lang for lang, _ in asked]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_codewords_correct_a_wrong_bit():
    for n in (4, 6, 30):
        code = languages.codewords(n).astype(int)
        assert min((a != b).sum() for a, b in combinations(code, 2)) >= 3


def test_toxic_words_and_their_variants_are_found_anywhere_in_a_text(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abdeimnorstu", k=pick.randint(2, 8))) for _ in range(500)]
    bad = lambda: "zorgh" + pick.choice(words)  # an invented insult with changing endings

    def text(n: int, insults: int) -> str:
        said = pick.choices(words, k=n)
        for _ in range(insults):
            said.insert(pick.randint(0, n), bad())
        return " ".join(said)

    rows = [(i, text(pick.randint(5, 300), (i % 4 == 0) * 3), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    asked = [text(2000, 1) for _ in range(20)] + [text(2000, 0) for _ in range(20)] + [None, ""]
    found = _by_id(toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model))
    predicted = [found[i].predicted for i in range(len(asked))]
    assert sum(predicted[:20]) >= 18 and sum(predicted[20:]) <= 1
    assert found[40].score == found[41].score


def test_benchmark_items_are_found_whole_and_paraphrased_and_nowhere_else(spark):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(3000)]
    items = [pick.choices(words, k=n) for n in (20, 40, 90)]
    around = lambda said: " ".join(pick.choices(words, k=pick.randint(0, 300)) + said + pick.choices(words, k=100))
    cut = [w for k, w in enumerate(items[1]) if k % 8]
    docs = [around(items[0]), around(items[1]).upper(), around(cut), around(items[2])] + [around([]) for _ in range(40)] + [None, ""]
    documents = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*((i, " ".join(t)) for i, t in enumerate(items)), (8, None), (9, "too short")], "item_id long, text string")
    found = contamination.benchmark_leaks(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 1), (3, 2)]
    assert contamination.benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    """Made-up items, each in one document."""
    monkeypatch.setattr(contamination, "MOST_CHARACTERS", 500)
    items = [(i, " ".join(f"w{i}x{k}" for k in range(12))) for i in range(20)]
    documents = spark.createDataFrame([(i, f"before {t} after") for i, t in items], "doc_id long, text string")
    found = contamination.benchmark_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]


def test_whole_copies_are_found_whatever_the_latent_space_holds(spark, monkeypatch):
    """Made-up texts of few words. No passage is close enough here, as happens to some with many items."""
    monkeypatch.setattr(contamination, "latent_space", lambda sketch: np.zeros((len(sketch), contamination.LATENT), np.float32))
    pick = random.Random(6)
    body = lambda n: " ".join(f"w{pick.randint(0, 300)}" for _ in range(n))
    items = [(i, body(38)) for i in range(50)]
    documents = spark.createDataFrame([(i, f"{body(pick.randint(0, 90))} {t} {body(50)}") for i, t in items], "doc_id long, text string")
    found = contamination.benchmark_leaks(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(50)]


@pytest.mark.parametrize("latent", [True, False])
def test_copies_with_every_fourth_word_replaced_need_the_latent_search(spark, monkeypatch, latent):
    """Made-up items, of which no four words in a row are left."""
    if not latent:
        monkeypatch.setattr(contamination, "latent_space", lambda sketch: np.zeros((len(sketch), contamination.LATENT), np.float32))
    pick = random.Random(16)
    body = lambda n: [f"w{pick.randint(0, 3000)}" for _ in range(n)]
    items = [body(40) for _ in range(200)]
    altered = [[w if k % 4 else "other" for k, w in enumerate(item)] for item in items]
    texts = [" ".join(body(pick.randint(0, 90)) + item + body(50)) for item in altered] + [" ".join(body(300)) for _ in range(200)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.benchmark_leaks(documents, benchmark).collect()}
    assert all(i == j for i, j in found)
    assert len(found) >= 180 if latent else not found


def test_a_copy_is_found_where_its_common_words_also_stand_elsewhere():
    """Made-up word numbers: before the copy, a longer stretch repeats the item's words in another order."""
    item = np.arange(1, 39)
    text = np.r_[np.tile(item[::-1], 2), np.zeros(10, int), item, np.zeros(60, int)]
    assert contamination.best_stretch(item, text)[0] == 38


def test_short_items_are_found_with_their_answer_only(spark):
    """Made-up questions. The last one is too short to be searched."""
    items = [(0, "Which planet is largest?", "Jupiter"), (1, "Name a noble gas", None), (2, "Why?", None)]
    texts = ["so: which planet is largest? Jupiter.", "which planet is largest? Nobody knows", "please name a noble gas now", "a gas noble name", "why?"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    with pytest.warns(UserWarning, match="1 benchmark items"):
        found = contamination.benchmark_leaks(documents, benchmark).collect()
    assert [r.item_id for r in contamination.unsearched_items(benchmark).collect()] == [2]
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1)]


def test_empty_tables_give_empty_results(documents, tokenizer_path):
    none = documents.limit(0)
    results = [tokens.token_counts(none, tokenizer_path), packing.pack_documents(none, tokenizer_path), quality.quality_rules(none), near_duplicates.near_duplicates(none)]
    results += [repeats.remove_repeats(none), licenses.license_scan(none), languages.identify_languages(none, languages.train_languages(none))]
    assert [r.count() for r in results] == [0] * len(results)


def test_digest_of_a_text_without_repeats_is_that_of_its_words(documents):
    row = _by_id(repeats.remove_repeats(documents))[4]
    assert sha256(row.kept_text.encode()).hexdigest() == sha256(b"Two words").hexdigest()
