"""Benchmark items inside documents, found by latent semantic retrieval and confirmed word by word.

1. Documents are read once as streams of benchmark words; every other word only keeps its place.
2. Streams are cut into overlapping passages with TF-IDF weights on pairs of neighbouring words,
   as single words of an item may all be common. A randomised singular value decomposition over
   all passages gives a small latent space: each task adds up its share of the sketch, and only the
   sum, one row per pair of words in the benchmark, reaches the driver.
3. Passages that are close to a piece of an item by cosine in that space are candidates. The more
   items share the space, the more copies fall out of it, so passages that have a few words in a row
   from an item are candidates as well: no whole copy is missed, however large the benchmark.
4. A candidate counts if the longest common subsequence with the item covers most of the item, or
   half of it together with its answer. So reordered, cut and padded copies are found too.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.storage import checkpoint
from splitlens.llm.words import NOT_ALPHANUMERIC, small_batches, utf8, windows, word_hashes

#: Words between the starts of two passages; a passage is twice as long.
STEP = 32
#: Latent dimensions, and random directions tried beyond them.
LATENT, SPARE = 64, 8
#: Least cosine of a candidate, and least share of an item's weight that its passage must hold.
CLOSE, HEAVY = 0.2, 0.3
#: Least share of an item's words in order: alone, and where the answer is there as well.
COPIED, PARAPHRASED, ANSWERED = 0.7, 0.5, 0.7
#: Items of fewer words are too short to recognise altered: all their words and the answer must follow each other.
SHORTEST_ITEM = 8
#: Words in a row that make a passage a candidate. Of runs that more than so many items share, only an item's rarest count.
RUN, MOST_SHARING = 4, 50
#: Items are sent to every task and their word pairs to the driver, so larger benchmarks are searched in parts.
MOST_CHARACTERS = 2_000_000


@dataclass
class Benchmark:
    """The items as word numbers; 0 is any word that no item has. Pairs are numbered likewise."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    ids: list
    items: list[np.ndarray]
    answers: list[np.ndarray]
    exact: list[bool]

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(self.kind)

    @property
    def kind(self) -> type:
        return np.uint16 if len(self.vocabulary) < 65535 else np.uint32

    def number_pairs(self, words: np.ndarray) -> np.ndarray:
        """For each word of a stream, the number of the pair that it forms with the next one."""
        out = np.zeros(len(words), np.int32)
        both = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        keys = _pair_keys(words[both], words[both + 1])
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        out[both] = np.where(self.pairs[at] == keys, at + 1, 0)
        return out


def _index_runs(items: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted fingerprints of runs of RUN words, and the item of each."""
    prints = [np.unique(windows(item.astype(np.uint64), RUN)) for item in items]
    runs, owner = np.concatenate(prints), np.repeat(np.arange(len(items)), [len(p) for p in prints])
    _, at, count = np.unique(runs, return_inverse=True, return_counts=True)
    least = np.full(len(items), len(items))
    np.minimum.at(least, owner, count[at])
    used = (count[at] <= MOST_SHARING) | (count[at] == least[owner])
    order = np.argsort(runs[used], kind="stable")
    return runs[used][order], owner[used][order]


def _runs_found(words: np.ndarray, runs: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
    """Steps in which a run of an item starts, with the item."""
    stream = words.ravel()
    known = np.convolve(stream > 0, np.ones(RUN, int), "valid") == RUN
    place = np.flatnonzero(known)
    prints = windows(stream.astype(np.uint64), RUN)[place]
    first, last = np.searchsorted(runs, prints), np.searchsorted(runs, prints, "right")
    count = last - first
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    return set(zip(np.repeat(place // STEP, count).tolist(), owner[at].tolist(), strict=True))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right.astype(np.int64)


def _words(column: pa.Array) -> list[np.ndarray]:
    hashes, bounds = word_hashes(*utf8(column), lower=True, separator=NOT_ALPHANUMERIC)
    return np.split(hashes, bounds[1:-1])


def read_benchmark(benchmark: DataFrame) -> Benchmark | None:
    """Items with enough words. Without an `answer` column, the last quarter of an item is its answer.

    A short item is taken together with its answer.
    """
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    read = benchmark.select("item_id", F.col("text").cast("string").alias("text"), answer.alias("answer")).where("text is not null")
    rows = read.toArrow().combine_chunks()
    if not len(rows):
        return None
    items = _words(rows["text"].combine_chunks())
    answers = _words(rows["answer"].combine_chunks())
    exact = [len(words) < SHORTEST_ITEM for words in items]
    items = [np.concatenate([t, a]) if short else t for t, a, short in zip(items, answers, exact, strict=True)]
    answers = [a if len(a) else t[-max(3, len(t) // 4) :] for a, t in zip(answers, items, strict=True)]
    long = [i for i, words in enumerate(items) if len(words) >= RUN]
    if len(long) < len(items):
        warnings.warn(f"{len(items) - len(long)} benchmark items are not searched: with their answers they have under {RUN} words", stacklevel=2)
    if not long:
        return None
    vocabulary = np.unique(np.concatenate([items[i] for i in long] + [answers[i] for i in long]))
    found = Benchmark(vocabulary, np.empty(0, np.int64), [rows["item_id"][i].as_py() for i in long], [], [], [exact[i] for i in long])
    found.items = [found.number(items[i]) for i in long]
    found.pairs = np.unique(np.concatenate([_pair_keys(t[:-1], t[1:]) for t in found.items]))
    found.answers = [found.number(answers[i]) for i in long]
    return found


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit of an integer per word of the item."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text.tolist():
        if word and (mask := masks.get(word)):
            hit = row & mask
            row = ((row + hit) | (row - hit)) & full
    return len(item) - row.bit_count()


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """The benchmark's items that `benchmark_leaks` cannot look for, as they have too few words with their answers."""
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    text = F.concat_ws(" ", F.col("text").cast("string"), answer)
    words = F.filter(F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), lambda w: w != "")
    return benchmark.where(F.size(words) < RUN)


def holds(item: np.ndarray, text: np.ndarray) -> bool:
    """Whether all words of the item follow each other in the text."""
    return len(text) >= len(item) and bool((sliding_window_view(text, len(item)) == item).all(1).any())


def best_stretch(item: np.ndarray, text: np.ndarray) -> tuple[int, np.ndarray]:
    """The stretch of the text, half as long again as the item, that has most of it in order, and how many words.

    Stretches start every quarter of the item, so any whole copy lies within one. Those with too few
    words of the item in any order are passed over.
    """
    size = len(item) + len(item) // 2
    if len(text) <= size:
        return common_subsequence(item, text), text
    sums = np.r_[0, np.cumsum(np.isin(text, item) & (text > 0))]
    starts = np.r_[np.arange(0, len(text) - size, max(1, len(item) // 4)), (sums[size:] - sums[:-size]).argmax(), len(text) - size]
    shared = sums[starts + size] - sums[starts]
    best, at = 0, 0
    for start in starts[np.argsort(-shared, kind="stable")][: int((shared > PARAPHRASED * len(item)).sum())].tolist():
        if best < sums[start + size] - sums[start] and (found := common_subsequence(item, text[start : start + size])) > best:
            best, at = found, start
    return best, text[at : at + size]


def _streams(batch: pa.RecordBatch, known: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and pair numbers of a batch in steps of STEP words, and the document of each step."""
    column = batch.column(1)
    lengths = np.array([len(x.as_buffer()) for x in column], np.int64) // (np.dtype(known.kind).itemsize * STEP)
    words = np.frombuffer(b"".join(column.to_pylist()), known.kind)
    pairs = known.number_pairs(words).reshape(-1, STEP)
    pairs[np.cumsum(lengths) - 1, -1] = 0  # the next word is another document's
    return words.reshape(-1, STEP), pairs, np.repeat(np.arange(len(batch)), lengths)


def small_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, a few hundred at a time."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            yield batch.slice(at, 500)


def _number_words(benchmark):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            hashes, bounds = word_hashes(*utf8(batch.column(1)), lower=True, separator=NOT_ALPHANUMERIC)
            numbers = benchmark.value.number(hashes)
            streams = []
            for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
                padded = np.zeros(-(-(stop - start) // STEP) * STEP, numbers.dtype)
                padded[: stop - start] = numbers[start:stop]
                streams.append(padded.tobytes())
            yield pa.record_batch([batch.column(0), pa.array(streams, pa.binary())], ["id", "stream"])

    return number


def _count(benchmark):
    """Steps that each pair stands in; pair 0 counts all steps."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(benchmark.value.pairs) + 1
        total = np.zeros(size, np.int64)
        for batch in small_streams(batches):
            _, numbers, _ = _streams(batch, benchmark.value)
            ordered = np.sort(numbers, 1)
            new = np.ones(ordered.shape, bool)
            new[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
            total += np.bincount(ordered[new & (ordered > 0)], minlength=size)
            total[0] += len(numbers)
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], ["pair", "n"])

    return count


def _sketch(benchmark, weights):
    """The task's share of AᵀAΩ, where A has a row of TF-IDF weights for each step."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf = weights.value
        directions = _directions(len(idf)) * idf[:, None]
        total = np.zeros((LATENT + SPARE, len(idf)))
        for batch in small_streams(batches):
            _, numbers, _ = _streams(batch, benchmark.value)
            for at in range(0, len(numbers), 4096):
                some = numbers[at : at + 4096]
                step, place = np.nonzero(some)
                seen = some[step, place]
                if not len(seen):
                    continue
                starts = np.flatnonzero(np.r_[True, step[1:] != step[:-1]])
                rows = np.add.reduceat(directions[seen], starts)
                of = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(step)]))
                for k, column in enumerate(rows.T):
                    total[k] += np.bincount(seen, column[of], len(idf))
        total *= idf
        pairs = np.flatnonzero(total.any(0))
        yield pa.record_batch([pairs, *total[:, pairs]], ["pair", *(f"s{k}" for k in range(len(total)))])

    return sketch


def _directions(size: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((size, LATENT + SPARE)).astype(np.float32)


def latent_space(sketch: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of A, from AᵀAΩ (Nyström's method)."""
    core = _directions(len(sketch)).T.astype(float) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-9
    left, _, _ = np.linalg.svd(sketch @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return left[:, :LATENT].astype(np.float32)


def _search(benchmark, weights, space):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, idf = benchmark.value, weights.value
        latent = space.value * idf[:, None]
        energy = idf**2
        numbered = [known.number_pairs(item) for item in known.items]
        pieces = [(i, item[at : at + 2 * STEP]) for i, item in enumerate(numbered) for at in range(0, max(1, len(item) - STEP), STEP)]
        owner = np.array([i for i, _ in pieces])
        goals = _unit(np.stack([latent[p].sum(0) for _, p in pieces]))
        heavy = HEAVY * np.array([energy[p].sum() for _, p in pieces])
        runs, holder = _index_runs(known.items)
        for batch in small_streams(batches):
            words, numbers, document = _streams(batch, known)
            weight = energy[numbers].sum(1)
            follows = np.r_[document[1:] == document[:-1], False][: len(document)]
            weight[:-1] += np.where(follows[:-1], weight[1:], 0)
            likely = np.flatnonzero(weight >= heavy.min())
            candidates = _runs_found(words, runs, holder)
            for some in np.array_split(likely, len(likely) // 1024 + 1):
                vectors = latent[numbers[some]].sum(1)
                more = follows[some]
                vectors[more] += latent[numbers[some[more] + 1]].sum(1)
                close = (_unit(vectors) @ goals.T >= CLOSE) & (weight[some][:, None] >= heavy)
                at, piece = np.nonzero(close)
                candidates.update(zip(some[at].tolist(), owner[piece].tolist(), strict=True))
            best: dict[tuple[int, int], tuple] = {}
            for step, item in sorted(candidates):
                row = int(document[step])
                around = -(-len(known.items[item]) // STEP)
                first = max(step - around, int(np.searchsorted(document, row)))
                last = min(step + 1 + around, int(np.searchsorted(document, row, "right")) - 1)
                text = words[first : last + 1].ravel()
                if known.exact[item] and not holds(known.items[item], text):
                    continue
                words_found, text = best_stretch(known.items[item], text)
                copied = words_found / len(known.items[item])
                if copied >= PARAPHRASED and copied > best.get((row, item), (0,))[0]:
                    answered = common_subsequence(known.answers[item], text) / len(known.answers[item])
                    if copied >= COPIED or answered >= ANSWERED:
                        start = (step - int(np.searchsorted(document, row))) * STEP
                        best[row, item] = (copied, answered, start)
            rows = pa.array([row for row, _ in best], pa.int64())
            shares = np.array(list(best.values()), float).reshape(-1, 3)
            yield pa.record_batch(
                [batch.column(0).take(rows), pa.array([item for _, item in best], pa.int32()), shares[:, 2].astype(np.int64), shares[:, 0], shares[:, 1]],
                ["id", "item", "near_word", "overlap", "answer_overlap"],
            )

    return search


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id") -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item.

    `near_word` is about where the item stands, `overlap` the share of the item's words found there
    in order, `answer_overlap` the same for its answer. Clean documents have no row. Null and empty
    texts and items are skipped. Of an item under SHORTEST_ITEM words, only exact copies with the
    answer count; a warning tells how many are too short even for that, and `unsearched_items` which. Repeated documents and items
    are reported each.
    """
    size = benchmark.agg(F.sum(F.length(F.col("text").cast("string")))).first()[0] or 0
    parts = 1 + size // MOST_CHARACTERS
    if parts == 1:
        return _leaks(documents, benchmark, id_column)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.unionByName, (checkpoint(_leaks(documents, benchmark.where(part == k), id_column)) for k in range(parts)))


def _leaks(documents: DataFrame, benchmark: DataFrame, id_column: str) -> DataFrame:
    """The leaks of a benchmark, or a part of one, that is small enough to be sent to every task."""
    spark = documents.sparkSession
    kind = documents.select(id_column).schema[0].dataType.simpleString()
    item_kind = benchmark.select("item_id").schema[0].dataType.simpleString()
    known = read_benchmark(benchmark)
    if known is None:
        return spark.createDataFrame([], f"{id_column} {kind}, item_id {item_kind}, near_word long, overlap double, answer_overlap double")
    items, size = spark.sparkContext.broadcast(known), len(known.pairs) + 1
    texts = documents.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    streams = checkpoint(texts.mapInArrow(_number_words(items), f"id {kind}, stream binary")).where(F.length("stream") > 0)

    counts = np.zeros(size)
    for pair, n in streams.mapInArrow(_count(items), "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    idf = np.log((counts[0] + 1) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    weights = spark.sparkContext.broadcast(idf)

    names = [f"s{k}" for k in range(LATENT + SPARE)]
    parts = streams.mapInArrow(_sketch(items, weights), "pair long, " + ", ".join(f"{n} double" for n in names))
    sketch = np.zeros((size, len(names)))
    for pair, *values in parts.groupBy("pair").agg(*(F.sum(n) for n in names)).collect():
        sketch[pair] = values
    if not sketch.any():
        sketch += 1e-9 * _directions(size)
    space = spark.sparkContext.broadcast(latent_space(sketch))

    found = streams.mapInArrow(_search(items, weights, space), f"id {kind}, item int, near_word long, overlap double, answer_overlap double")
    named = spark.createDataFrame(list(enumerate(known.ids)), f"item int, item_id {item_kind}")
    return found.join(F.broadcast(named), "item").select(F.col("id").alias(id_column), "item_id", "near_word", "overlap", "answer_overlap")
