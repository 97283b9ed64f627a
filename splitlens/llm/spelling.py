"""Spelling variants: words one edit apart, grouped under the usual form.

Near words are found through an index of variable-length grams:

1. The gram dictionary is pruned by frequency. A gram that many words have is lengthened until few
   have it, so lists stay short however large the vocabulary grows.
2. A word has one gram for each place: the shortest that is rare enough, or almost half the word.
   Where a gram ends depends on its own characters only, so an edit changes just the grams over it.
3. That bounds for every word which grams an edit can affect. What it leaves alone is one of three sets
   of grams. The lists of a set's grams are merged into one by indexing words by the whole set, and words
   in one list are verified by edit distance.

Only words of one length, or of two that follow each other, are indexed together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.storage import checkpoint

#: Code points of the shortest gram.
SHORTEST = 3
#: Places at which a gram may stand before it is lengthened: at least so many, or this share of all places.
#: So the lengthened grams, which every task gets, are at most MOST_LENGTHENED of each length.
FEW, MOST_LENGTHENED = 50, 50_000
#: A word's usual form is at least so many times as frequent.
TIMES = 10
_COUNTED = 500_000


def _count_words(shortest: int):
    letters = re.compile(f"[a-zA-Z\u00c0-\u00ff]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    total.update(letters.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(total) > _COUNTED:
                    yield _counts(total)
                    total.clear()
        yield _counts(total)

    return count


def _counts(total: Counter) -> pa.RecordBatch:
    return pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])


def word_counts(documents: DataFrame, *, shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of at least `shortest` code points that stand at least `least` times in the texts, and how often.

    A word is a run of Latin letters without or with accents (up to U+00FF), A-Z in lower case. Null texts have none.
    """
    counted = documents.select(F.col("text").cast("string")).mapInArrow(_count_words(shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def decompose(word: str, widest: int, lengthened: dict[str, int]) -> Iterator[tuple[int, str]]:
    """The variable grams of a word with their places: each the shortest that is rare, or `widest` code points."""
    for at in range(len(word) - SHORTEST + 1):
        size = SHORTEST
        while size < widest and at + size < len(word) and word[at : at + size] in lengthened:
            size += 1
        yield at, word[at : at + size]


def index_keys(word: str, length: int, lengthened: dict[str, int]) -> Iterator[str]:
    """Three sets of grams. Any word that is one edit away has one of them too.

    `length` is that of the shorter word of a pair. With grams of under half that length, an edit is
    bound to leave alone all grams of the front part, all of the back part, or those at both ends.
    """
    widest = (length - 1) // 2
    rest = length - widest
    front, back, ends = [], [], []
    for at, gram in decompose(word, widest, lengthened):
        stop, left = at + len(gram), len(word) - at
        if stop <= rest:
            front.append(gram)
        if left <= rest:
            back.append(gram)
        if stop <= widest or left <= widest:
            ends.append(gram)
    for part, grams in (("<", front), (">", back), ("-", ends)):
        yield f"{length}{part}{' '.join(grams)}"


def _lengthened_grams(words: DataFrame) -> dict[str, int]:
    """The grams that stand at too many places, and at how many."""
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    most = max(FEW, places // MOST_LENGTHENED)
    found: dict[str, int] = {}
    size, level = SHORTEST, {""}
    while level:
        longer = words.sparkSession.sparkContext.broadcast(level)

        def count(batches: Iterator[pa.RecordBatch], size=size, longer=longer) -> Iterator[pa.RecordBatch]:
            total: Counter = Counter()
            start = size - 1 if size > SHORTEST else 0
            for batch in batches:
                for word in batch.column(0).to_pylist():
                    total.update(g for at in range(len(word) - size + 1) if (g := word[at : at + size])[:start] in longer.value)
                if len(total) > _COUNTED:
                    yield _counts(total)
                    total.clear()
            yield _counts(total)

        counted = words.select("word").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
        level = dict(counted.where(F.col("n") > most).toArrow().to_pandas().itertuples(index=False, name=None))
        found |= level
        size += 1
    return found


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced code point: word, n, near, near_n.

    `words` has distinct words of at least seven code points and their counts n. Each pair stands in both orders.
    """
    lengthened = words.sparkSession.sparkContext.broadcast(_lengthened_grams(words))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 5000):
                some = batch.slice(start, 5000)
                rows = [
                    (key, k, length == len(word))
                    for k, word in enumerate(some.column(0).to_pylist())
                    for length in (len(word), len(word) - 1)
                    for key in index_keys(word, length, lengthened.value)
                ]
                keys, at, own = zip(*rows, strict=True) if rows else ((), (), ())
                at = pa.array(at, pa.int64())
                yield pa.record_batch([pa.array(keys, pa.string()), pa.array(own, pa.bool_()), some.column(0).take(at), some.column(1).take(at)], ["key", "own", "word", "n"])

    rows = words.select("word", "n").mapInArrow(index, "key string, own boolean, word string, n long")
    rows = checkpoint(rows.select(F.xxhash64("key").alias("key"), "own", "word", "n"))
    other = rows.select("key", F.col("own").alias("same"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    once = ~F.col("same") | (F.col("word") < F.col("near"))  # of two words of one length, the first one looks
    verified = F.levenshtein("word", "near", 1) == 1
    pairs = rows.where("own").join(other, (rows["key"] == other["key"]) & once & verified)
    pairs = checkpoint(pairs.select("word", "n", "near", "near_n").distinct())
    return pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))


def spelling_variants(documents: DataFrame, *, shortest: int = 7, least: int = 2, times: int = TIMES) -> DataFrame:
    """Every word with its usual form, if it has one, and the form at the end of that chain.

    Words are those of `word_counts`. A word's form is the most frequent word one edit away, the first
    in code-point order among equals, if that is `times` as frequent. `root` follows forms to the last;
    a word without a form is its own root. Words have at least seven code points, as short ones are
    near to too many others. Texts without such words, or no texts, give no rows.
    """
    if shortest < 7:
        raise ValueError("words of under seven code points have too few grams")
    words = checkpoint(word_counts(documents, shortest=shortest, least=least))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")
    )
    found = checkpoint(found)
    roots = _follow(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the steps taken.

    Counts grow along a chain at least tenfold, so a few rounds are enough.
    """
    moved = True
    while moved:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = checkpoint(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = not forms.where("moved").isEmpty()
    return forms.select("word", "root")
