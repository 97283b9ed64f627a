"""License phrases against a plain search, and the sentences by which license texts are known."""

from __future__ import annotations

import random
import re

import pytest

from splitlens.llm import licenses
from splitlens.llm.license_texts import SENTENCES

#: Excerpts of license texts as they stand in files, and the labels that they should have.
EXCERPTS = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated "
    'documentation files (the "Software"), to deal\n# in the Software without restriction, including without limitation the '
    "rights\n# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies": {"mit"},
    " * Neither the name of the copyright holder nor the names of its\n *   contributors may be used to endorse or promote "
    "products derived from": {"bsd-3-clause"},
    "you may not use this file except in compliance with the License.": {"apache-2.0"},
    "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License, or": {"lgpl-2.1", "gpl"},
    "The Software shall be used for Good, not Evil.": {"json"},
    "   with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.": {"gfdl"},
    "You must give appropriate credit, provide a link to the license, and indicate if changes were made.": {"creative-commons"},
    "a licence to fish, and the software of the mind": set(),
}


def _plain(text: str | None) -> tuple:
    """The base columns by a search at every word."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
    places = [at for at, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_base_columns_equal_a_search_at_every_word(spark):
    pick = random.Random(11)
    pieces = ["cc", "CC", "by", "by ", "general", "General", "public", "license", "all", "ALL", "rights", "reserved", "é", "K", "x1"]
    texts = ["".join(pick.choice(pieces) + pick.choice([" ", " ", "-", "\n", "", "."]) for _ in range(pick.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "cc " * 5000 + "by"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in licenses.license_scan(rows).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _plain(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))


def test_license_texts_are_known_without_their_names(spark):
    rows = spark.createDataFrame(list(enumerate(EXCERPTS)), "doc_id long, text string")
    found = {r.doc_id: set(filter(None, r.labels.split(","))) for r in licenses.license_scan(rows).collect()}
    for i, expected in enumerate(EXCERPTS.values()):
        assert expected <= found[i] and bool(expected) == bool(found[i]), list(EXCERPTS)[i]


@pytest.mark.parametrize("label, keyword, pattern", SENTENCES)
def test_each_sentence_always_holds_its_keyword(label, keyword, pattern):
    required = re.sub(r"\([^()]*\)", " ", re.sub(r"\w\?", "?", pattern))
    assert re.search(rf"(?<!\w){keyword}(?!\w)", required), label
