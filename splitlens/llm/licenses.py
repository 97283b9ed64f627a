"""License and copyright notices found by ordered signature rules.

Texts are read as lower-case words joined by single spaces, so line breaks and punctuation do not
hide a notice. Each rule is a pattern over that form, gated by a keyword it cannot match without;
most texts hold no keyword and are never searched. Where detections overlap, the rule with the
higher priority wins, and a detection inside the span of another one of at least its priority goes.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.license_texts import SENTENCES
from splitlens.llm.words import LOWER, NOT_ALPHANUMERIC, small_batches, utf8, word_hashes

#: Phrases that are always reported, wherever their words stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: The rarest word of each phrase.
PHRASE_KEYWORDS = {"cc", "license", "reserved"}

#: License id: pattern of its name in words, its keyword, and its versions.
LICENSES = {
    "afl": ("academic free license", "academic", "1.1 1.2 2.0 2.1 3.0"),
    "agpl": ("(?:gnu )?affero general public license", "affero", "1.0 3.0"),
    "apache": ("apache(?: software)? license", "apache", "1.0 1.1 2.0"),
    "artistic": ("artistic license", "artistic", "1.0 2.0"),
    "bsd": ("bsd(?: style)? license", "bsd", ""),
    "bsd-2-clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?", "bsd freebsd", ""),
    "bsd-3-clause": ("(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: license)?", "bsd", ""),
    "bsl": ("boost software license", "boost", "1.0"),
    "busl": ("business source license", "business", "1.1"),
    "cc-by-nc": ("(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)", "cc creative", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc-nd": ("(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s?)", "cc creative", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nc-sa": ("(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)", "cc creative", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-nd": ("(?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv(?:ative)?s?)", "cc creative", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-only": ("creative commons attribution", "creative", "1.0 2.0 2.5 3.0 4.0"),
    "cc-by-sa": ("(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)", "cc creative", "1.0 2.0 2.5 3.0 4.0"),
    "cc0": ("(?:cc0|creative commons zero)", "cc0 creative", "1.0"),
    "cddl": ("common development and distribution license", "development", "1.0 1.1"),
    "cecill": ("cecill(?: free software)?(?: license)?", "cecill", "1.0 1.1 2.0 2.1"),
    "cpal": ("common public attribution license", "attribution", "1.0"),
    "cpl": ("common public license", "license", "1.0"),
    "ecl": ("educational community license", "educational", "1.0 2.0"),
    "efl": ("eiffel forum license", "eiffel", "1.0 2.0"),
    "elastic": ("elastic license", "elastic", "1.0 2.0"),
    "epl": ("eclipse public license", "eclipse", "1.0 2.0"),
    "eupl": ("european union public licen[cs]e", "european", "1.0 1.1 1.2"),
    "gfdl": ("(?:gnu )?free documentation license", "documentation", "1.1 1.2 1.3"),
    "gnu-gpl": ("(?:gnu (?:general public license|gpl)|general public license)", "gnu license", "1.0 2.0 3.0"),
    "isc": ("isc license", "isc", ""),
    "json": ("json license", "json", ""),
    "lgpl": ("(?:gnu )?(?:lesser|library) general public license", "lesser library", "2.0 2.1 3.0"),
    "lppl": ("latex project public license", "latex", "1.0 1.1 1.2 1.3"),
    "mit": ("mit license", "mit", ""),
    "mpl": ("mozilla public license", "mozilla", "1.0 1.1 2.0"),
    "ms-pl": ("microsoft public license", "microsoft", ""),
    "ms-rl": ("microsoft reciprocal license", "microsoft", ""),
    "ncsa": ("university of illinois ncsa open source license", "ncsa", ""),
    "odbl": ("open (?:data commons open )?database license", "database", "1.0"),
    "odc-by": ("open data commons attribution license", "commons", "1.0"),
    "ofl": ("(?:sil )?open font license", "font", "1.0 1.1"),
    "osl": ("open software license", "license", "1.0 1.1 2.0 2.1 3.0"),
    "pddl": ("public domain dedication and license", "dedication", "1.0"),
    "php": ("php license", "php", "3.0 3.01"),
    "postgresql": ("postgresql license", "postgresql", ""),
    "psf": ("python software foundation license", "python", "2.0"),
    "qpl": ("q public license", "license", "1.0"),
    "sleepycat": ("sleepycat license", "sleepycat", ""),
    "sspl": ("server side public license", "server", "1.0"),
    "unlicense": ("(?:the )?unlicense", "unlicense", ""),
    "upl": ("universal permissive license", "universal", "1.0"),
    "w3c": ("w3c software(?: notice and)? license", "w3c", ""),
    "wtfpl": ("do what the fuck you want to public license", "license", "2.0"),
    "zlib": ("zlib(?: libpng)? license", "zlib", ""),
    "zpl": ("zope public license", "zope", "1.1 2.0 2.1"),
}

#: Other notices: label, pattern and keyword.
NOTICES = (
    ("as-is", "provided as is (?:and )?without (?:any )?(?:express or implied )?warrant(?:y|ies)", "warranty warranties"),
    ("confidential", "(?:strictly|proprietary and) confidential", "confidential"),
    ("copyright", "copyright (?:c )?(?:19|20)\\d\\d", "copyright"),
    ("copyright", "(?:19|20)\\d\\d copyright", "copyright"),
    ("copyright", "copyright(?:ed)? by", "copyright copyrighted"),
    ("no-redistribution", "(?:may|must) not be (?:copied|reproduced|redistributed|republished)", "copied reproduced redistributed republished"),
    ("no-redistribution", "no part of this (?:work|publication|book|document) may be", "part"),
    ("patent", "patents? pending", "pending"),
    ("permission", "(?:reprinted|reproduced|used) (?:with|by) (?:kind )?permission", "permission"),
    ("permissive-grant", "permission is hereby granted free of charge", "hereby"),
    ("personal-use", "for (?:personal|private|non ?commercial) use only", "use"),
    ("public-domain", "(?:in|into|to) the public domain", "domain"),
    ("source-notice", "redistribution and use in source and binary forms", "redistribution"),
    ("terms", "subject to (?:the )?terms (?:and conditions|of (?:use|service))", "terms"),
    ("trademark", "registered trade ?marks? of", "registered"),
)


class Rule(NamedTuple):
    label: str
    pattern: re.Pattern[str]
    keywords: frozenset[str]
    priority: int
    weight: float


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules, highest priority first: declared ids, names with a version, grants and license texts, names, other notices."""
    rules = []

    def add(label: str, pattern: str, keywords: str, priority: int, weight: float) -> None:
        rules.append(Rule(label, re.compile(rf"(?<![^ ]){pattern}(?![^ ])"), frozenset(keywords.split()), priority, weight))

    grant = "(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of the )?"
    for name, (pattern, keywords, versions) in LICENSES.items():
        add(name, f"spdx license identifier {name.replace('-', ' ')}", "spdx", 4, 0.99)
        add(name, grant + pattern, keywords, 2, 0.9)
        add(name, pattern, keywords, 1, 0.7)
        for version in versions.split():
            number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") else "")
            add(f"{name}-{version}", f"spdx license identifier {name.replace('-', ' ')} {number}", "spdx", 5, 0.99)
            add(f"{name}-{version}", f"{pattern}(?: license)?(?: version| v)? ?v?{number}", keywords, 3, 0.95)
    for label, keyword, pattern in SENTENCES:
        add(label, pattern, keyword, 2, 0.9)
    for label, pattern, keywords in NOTICES:
        add(label, pattern, keywords, 0, 0.5)
    return tuple(sorted(rules, key=lambda r: -r.priority))


def detect(words: list[str]) -> list[tuple[int, int, Rule]]:
    """Start and end word of every detection that no other one covers."""
    text, present = " ".join(words), frozenset(words)
    ends = [i for i, c in enumerate(text) if c == " "]
    found = [(m.start(), m.end(), r) for r in signature_rules() if not r.keywords.isdisjoint(present) for m in r.pattern.finditer(text)]
    found.sort(key=lambda d: (-d[2].priority, d[0] - d[1], d[0]))
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []
    reach: list[int] = []  # the kept spans by start; none of them overlap by containment
    for start, end, rule in found:
        at = bisect_right(starts, start)
        if at and reach[at - 1] >= end:
            continue
        starts.insert(at, start)
        reach.insert(at, max(end, reach[at - 1] if at else 0))
        for later in range(at + 1, len(reach)):
            if reach[later] >= end:
                break
            reach[later] = end
        kept.append((bisect_right(ends, start), bisect_right(ends, end), rule))
    return sorted(kept, key=lambda d: d[:2])


def phrase_places(words: list[str]) -> list[tuple[int, str]]:
    """The word where each of PHRASES starts, every time it stands in the text, and its label."""
    found = []
    for phrase, label in PHRASES.items():
        first, *rest = phrase.split()
        at = -1
        for _ in range(words.count(first)):
            at = words.index(first, at + 1)
            if words[at + 1 : at + 1 + len(rest)] == rest:
                found.append((at, label))
    return sorted(found)


@lru_cache(maxsize=1)
def _keyword_hashes() -> np.ndarray:
    """Fingerprints of the words without which neither a rule nor a phrase can match."""
    keywords = {k for r in signature_rules() for k in r.keywords} | PHRASE_KEYWORDS
    joined = np.frombuffer(" ".join(sorted(keywords)).encode(), np.uint8)
    return np.sort(word_hashes(joined, np.array([0, len(joined)]), separator=NOT_ALPHANUMERIC)[0])


def license_scan(documents: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """License phrases and notices of every text.

    A null or empty text has no words and no labels. Words are runs of ASCII letters, digits and
    any non-ASCII characters. `first_word` and `last_word` are null where no phrase was found.
    Repeated rows are scanned each; other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keywords = _keyword_hashes()
        for batch in small_batches(batches, 1):
            data, offsets = utf8(batch.column(1))
            hashes, bounds = word_hashes(data, offsets, lower=True, separator=NOT_ALPHANUMERIC)
            at = np.minimum(np.searchsorted(keywords, hashes), len(keywords) - 1)
            hits = np.r_[0, np.cumsum(keywords[at] == hashes)]
            out: dict[str, list] = {name: [] for name in ("n_base", "first_word", "last_word", "base_labels", "labels", "score")}
            for row in range(len(batch)):
                base, notices = [], []
                if hits[bounds[row + 1]] > hits[bounds[row]]:
                    text = data[offsets[row] : offsets[row + 1]]
                    words = np.where(NOT_ALPHANUMERIC[text], 32, LOWER[text]).astype(np.uint8).tobytes().decode().split(" ")
                    words = [w for w in words if w]
                    base, notices = phrase_places(words), detect(words)
                weights = [0.8] * len(base) + [rule.weight for _, _, rule in notices]
                out["n_base"].append(len(base))
                out["first_word"].append(base[0][0] if base else None)
                out["last_word"].append(base[-1][0] if base else None)
                out["base_labels"].append(",".join(sorted({label for _, label in base})))
                out["labels"].append(",".join(sorted({label for _, label in base} | {rule.label for _, _, rule in notices})))
                out["score"].append(float(1 - np.prod([1 - w for w in weights])))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            columns = [pa.array(values, kind) for values, kind in zip(out.values(), types, strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(np.diff(bounds), pa.int64()), *columns], ["id", "n_words", *out])

    texts = documents.select(F.col(id_column).alias("id"), F.col("text").cast("string"))
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return texts.mapInArrow(scan, f"id {texts.schema['id'].dataType.simpleString()}, {fields}").withColumnRenamed("id", id_column)
