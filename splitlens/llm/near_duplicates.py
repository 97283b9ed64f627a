"""Near-duplicate documents by banded MinHash with odd sketches, confirmed on full shingle sets.

1. Each text becomes a set of word shingles. Texts with equal sets form a class, and one document
   stands for it from then on, so copies cost nothing further.
2. MinHash samples are cut into bands; documents that share a band are candidates. All samples are
   also folded into a small parity bitmap, the odd sketch. The bits in which two sketches differ
   estimate a high similarity precisely, so most false candidates end here.
3. What is still connected is compared on the full sets. Only links that are needed to connect
   documents are produced, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.components import connected_components
from splitlens.llm.storage import checkpoint
from splitlens.llm.words import mix, small_batches, utf8, windows, word_hashes

SHINGLE = 5
#: MinHash samples of a document. The first BANDS * BAND_ROWS of them form bands: a pair of
#: similarity 0.8 misses all 32 bands of 5 about three times in a million.
SAMPLES, BANDS, BAND_ROWS = 160, 32, 5
SKETCH_BITS = 1024
#: Candidates go on if their estimated similarity is at most this much too low: over four standard
#: errors of the estimate, for similarities from 0.8.
SLACK = 0.15
#: Documents that one task compares with each other at a time, and words that these may have.
BLOCK_DOCUMENTS, BLOCK_WORDS = 500, 2_000_000
#: Documents in a band that are compared by sketch; fuller bands are connected without a look.
FULL_BAND = 2000

_RANDOM = np.random.default_rng(85).integers(0, 1 << 63, (2, SAMPLES, 1), np.int64).astype(np.uint64)
_FACTORS, _SHIFTS = _RANDOM[0] | np.uint64(1), _RANDOM[1]


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text. Fewer words than a shingle has are one shingle."""
    hashes, bounds = word_hashes(*utf8(column), lower=True)
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(windows(hashes[start:stop], min(SHINGLE, stop - start))) if stop > start else hashes[:0]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of SAMPLES hash functions over a set."""
    lowest = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 512):
        np.minimum(lowest, (shingles[at : at + 512] * _FACTORS + _SHIFTS).min(1), out=lowest)
    return lowest


def odd_sketch(samples: np.ndarray) -> bytes:
    """Parity bitmap: each sample flips one bit, so samples that two sets share cancel out in an XOR."""
    bits = mix(samples + np.arange(SAMPLES, dtype=np.uint64)) >> np.uint64(54)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def estimate(differing: np.ndarray) -> np.ndarray:
    """Similarity of two sets whose odd sketches differ in so many bits."""
    left = np.maximum(1 - 2 * differing / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(left)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band = np.arange(BANDS, dtype=np.uint64)
    for batch in small_batches(batches, 1):
        rows = []
        for shingles in shingle_sets(batch.column(1)):
            if len(shingles):
                samples = min_hashes(shingles)
                keys = mix(windows_of_rows(samples[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)) + band)
                rows.append((len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(), odd_sketch(samples), keys.view(np.int64)))
            else:
                rows.append((0, None, None, None))
        kinds = (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
        yield pa.record_batch([batch.column(0), *columns], ["id", "n_shingles", "set_key", "sketch", "bands"])


def windows_of_rows(rows: np.ndarray) -> np.ndarray:
    """One fingerprint per row of 64-bit values."""
    out = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + column)
    return out


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that arrive sorted by their first column, again in batches, but with no group cut in two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0)
        if rest and rest[0].column(0)[0] != keys[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        values = keys.to_numpy(zero_copy_only=False)
        start = int((values == values[-1]).argmax())
        if start:
            yield pa.Table.from_batches([*rest, batch.slice(0, start)])
            rest = []
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)


def _sketches(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give what is connected to a[i] and to b[i] one label, the place of its first member."""
    while (apart := label[a] != label[b]).any():
        one, other = label[a[apart]], label[b[apart]]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label[label] != label).any():
            label[:] = label[label]


def _connect_similar(lowest: float):
    """Connect documents of one band whose sketches are similar, each to one other at most."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            bucket, ids, sketches = table.column(0).to_numpy(), table.column(1).combine_chunks(), _sketches(table.column(2))
            label = np.arange(len(bucket))
            for step in range(1, len(bucket)):
                left = np.flatnonzero(bucket[step:] == bucket[:-step])
                if not len(left):
                    break
                left = left[label[left] != label[left + step]]
                alike = estimate(np.bitwise_count(sketches[left] ^ sketches[left + step]).sum(1)) >= lowest
                _join_labels(label, left[alike], left[alike] + step)
            moved = np.flatnonzero(label != np.arange(len(label)))
            yield pa.record_batch([ids.take(pa.array(moved)), ids.take(pa.array(label[moved]))], ["a", "b"])

    return connect


def _confirm(percent: int):
    """Links of one block of documents that hold on the full sets, as few as connect what is linked."""

    def links(ids: list, sides: np.ndarray, labels: list, sketches: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple]:
        n = len(ids)
        parent: dict = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        found = []
        for i in range(n - 1):
            likely = estimate(np.bitwise_count(sketches[i] ^ sketches[i + 1 :]).sum(1))
            ok = (likely >= percent / 100 - SLACK) & ((sides[i + 1 :] != sides[i]) | (sides[i] < 0))
            found += [(-likely[j], i, i + 1 + j) for j in np.flatnonzero(ok).tolist()]
        for _, i, j in sorted(found):
            one, other = root(labels[i]), root(labels[j])
            if one == other:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                parent[one] = other
                yield ids[i], ids[j]

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            block, side = table.column(0).to_numpy(), table.column(1).to_numpy()
            ids, labels = table.column(2).to_pylist(), table.column(3).to_pylist()
            cuts = np.r_[0, np.flatnonzero(block[1:] != block[:-1]) + 1, len(block)]
            out: list[tuple] = []
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                part = slice(start, stop)
                rows = table.slice(start, stop - start)
                sets = [s for chunk in rows.column(5).chunks for s in shingle_sets(chunk)]
                out += links(ids[part], side[part], labels[part], _sketches(rows.column(4)), sets)
            kind = table.column(2).type
            yield pa.record_batch([pa.array([a for a, _ in out], kind), pa.array([b for _, b in out], kind)], ["a", "b"])

    return confirm


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", percent: int = 85) -> DataFrame:
    """Groups of documents that are linked by shingle sets of at least `percent` similarity.

    Similarity is the share of common shingles among all shingles of the two. `component_id` is the
    smallest id that a document reaches over links, and the document with that id is kept. A text
    without words is linked with nothing. Ids must be unique and not null.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    described = checkpoint(texts.mapInArrow(_describe, f"id {kind}, n_shingles long, set_key binary, sketch binary, bands array<long>"))
    classes = described.where("n_shingles > 0").groupBy("set_key").agg(F.min(F.struct("id", "n_shingles", "sketch", "bands")).alias("c"))
    classes = checkpoint(classes.select("set_key", "c.*"))

    banded = classes.select(F.explode("bands").alias("bucket"), "id")
    sizes = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    shared = checkpoint(banded.join(sizes, "bucket"))  # most bands hold one document, so few sketches are moved
    lowest = percent / 100 - SLACK
    few = shared.where(F.col("n") <= FULL_BAND).join(classes.select("id", "sketch"), "id")
    few = few.select("bucket", "id", "sketch").repartition("bucket").sortWithinPartitions("bucket")
    alike = few.mapInArrow(_connect_similar(lowest), f"a {kind}, b {kind}")
    many = shared.where(F.col("n") > FULL_BAND).select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = checkpoint(connected_components(alike.unionByName(many)))

    final = _confirmed_groups(texts, classes.join(groups, F.col("id") == F.col("node")), percent, kind).toDF("class_id", "component")
    members = classes.select("set_key", F.col("id").alias("class_id")).join(final, "class_id", "left")
    members = members.select("set_key", F.coalesce("component", "class_id").alias("component"))
    found = described.select("id", "n_shingles", "set_key").join(members, "set_key", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def _confirmed_groups(texts: DataFrame, members: DataFrame, percent: int, kind: str) -> DataFrame:
    """Compare the full sets of documents that the sketches connected; a node and its component each.

    A group is dealt into blocks of bounded size. First each block is compared within itself and
    with the group's first document, which already connects most large groups of copies. Blocks are
    compared with each other only in groups that are then still apart.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("words"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_DOCUMENTS), F.ceil(F.col("words") / BLOCK_WORDS)).cast("int")
    dealt = members.join(sizes.select("component", blocks.alias("blocks")), "component")
    dealt = dealt.select("id", "component", "sketch", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    rows = checkpoint(texts.join(dealt, "id"))
    fields = ("key", "side", "id", "label", "sketch", "text")

    def compare(blocked: DataFrame) -> DataFrame:
        sorted_ = blocked.select(*fields).repartition("key").sortWithinPartitions("key")
        return sorted_.mapInArrow(_confirm(percent), f"a {kind}, b {kind}")

    everywhere = F.when(F.col("id") == F.col("component"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    alone = rows.withColumn("at", F.explode(everywhere)).withColumns({"key": F.xxhash64("component", "at"), "side": F.lit(-1), "label": F.col("id")})
    labels = connected_components(compare(alone))

    split = rows.where("blocks > 1")
    split = split.join(labels.toDF("id", "label"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    apart = split.groupBy("component").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l != h").select("component")
    apart = checkpoint(apart)
    if apart.isEmpty():
        return labels
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != F.col("block"))
    met = split.join(apart, "component").withColumn("other", F.explode(others))
    met = met.withColumns({"key": F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")), "side": F.col("block")})
    return connected_components(labels.toDF("a", "b").unionByName(compare(met)))
