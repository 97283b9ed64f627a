"""How the tokens of two tokenizers lie over each other, text by text and over the whole corpus.

1. Each text is tokenised whole by both. Where a token of either that is marked with a space starts
   at the same byte, both have just ended one: such places are anchors. They split the text into
   windows of a word or so.
2. A window's alignment depends on its token ids only, so it is worked out once for each pair of id
   tuples among many texts, and then looked up.
3. Two tokens are linked where their bytes overlap. How often the corpus links two ids tells which id
   of one vocabulary stands for an id of the other.

Texts are tokenised once; what later steps need of them is written in compressed form.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from splitlens.llm.storage import checkpoint
from splitlens.llm.tokens import _byte_characters
from splitlens.llm.words import hash_spans, mix, small_batches

#: Counts of so many id pairs are sent to every task, the most frequent ones first. The rest is joined.
MOST_SENT = 1_000_000
#: Pairs that a task counts before it passes their counts on.
_COUNTED = 800_000
#: Characters after which a text is cut where neither tokenizer joins anything.
_PART = 1 << 20
_BETWEEN_WORDS = re.compile("[a-z] (?=[a-z])")
_CODEC = "zstd"
#: How byte-level tokenizers cut texts before they merge bytes.
_PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts with longer runs without or of white space go to the tokenizer's own library, which is slower but takes any.
_LONG_RUN = 500


@dataclass
class Windows:
    """Where windows start in bytes, the alignment of each, and every alignment's groups and links."""

    start: np.ndarray
    which: np.ndarray
    groups: np.ndarray
    links: np.ndarray
    offsets: np.ndarray


class Aligner:
    """Two tokenizers and the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.left = Tokenizer.from_str(byte_level)
        self.left.encode_special_tokens = True
        self.right = SentencePieceProcessor(model_proto=pieces)
        model = json.loads(byte_level)["model"]
        byte_of = {c: b for b, c in enumerate(_byte_characters())}
        tokens = {i: bytes(byte_of[c] for c in token) for token, i in model["vocab"].items()}
        made = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError("the byte-level tokenizer must number its tokens in the order of its merges")
        self.fast = Encoding("byte level", pat_str=_PRE_TOKENS, mergeable_ranks={b: i for i, b in tokens.items()}, special_tokens={})
        self.left_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        ids, piece = range(self.right.get_piece_size()), self.right.id_to_piece
        self.right_bytes = [bytes([int(piece(i)[3:5], 16)]) if self.right.is_byte(i) else piece(i).replace("▁", " ").encode() for i in ids]
        self.sizes = [np.array([len(b) for b in x]) for x in (self.left_bytes, self.right_bytes)]
        self.names = {end: np.array([f"{i}{end}" for i in range(max(map(len, self.sizes)))], object) for end in ",|;"}
        self.marked = [np.array([b.startswith(b" ") for b in x]) for x in (self.left_bytes, self.right_bytes)]
        #: A pair of ids is one number: left * base + right.
        self.base = len(self.right_bytes)
        self.kind = np.dtype(np.uint32 if len(self.left_bytes) * self.base < 1 << 32 else np.uint64)

    def tokens(self, text: str | None) -> tuple[list[int], list[int], int]:
        """Ids under both tokenizers and the bytes they stand for; none where either does not give the text back."""
        a, b = [], []
        for part in _parts(f" {text}") if text else ():
            a += self._left_ids(part)
            b += self.right.encode(part[1:])
        whole = f" {text}".encode()
        same = b"".join([self.left_bytes[i] for i in a]) == whole == b"".join([self.right_bytes[i] for i in b])
        return (a, b, len(whole)) if same else ([], [], 0)

    def _left_ids(self, text: str) -> list[int]:
        words = list(map(len, text.split()))
        if max(words, default=0) > _LONG_RUN or len(text) - sum(words) > len(words) + _LONG_RUN:
            return self.left.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def lay_over(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For token ids that stand for the same bytes: where links end, the links, and the groups in writing,
        as one string for each token. Each string ends with what separates it from the next one."""
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b), strict=True)]
        stops = np.union1d(*ends)  # the bytes between two neighbouring ends belong to one token of each side
        pairs = a[np.searchsorted(ends[0], stops)].astype(self.kind) * self.kind.type(self.base) + b[np.searchsorted(ends[1], stops)]
        shared = np.intersect1d(*ends, assume_unique=True)
        last = [np.searchsorted(e, shared) for e in ends]  # of each group, the last token of each side
        written = np.empty(len(a) + len(b), object)
        for ids, own, other, end in ((a, last[0], np.r_[-1, last[1]][:-1], "|"), (b, last[1], last[0], ";")):
            place = np.arange(len(ids)) + np.repeat(other + 1, np.diff(own, prepend=-1))
            written[place] = self.names[","][ids]
            written[place[own]] = self.names[end][ids[own]]
        return stops, pairs.astype(self.kind), written

    def windows(self, a: np.ndarray, b: np.ndarray) -> Windows:
        """Cut texts at their anchors and align each distinct pair of id tuples once."""
        starts = [np.cumsum(sizes[ids]) - sizes[ids] for sizes, ids in zip(self.sizes, (a, b), strict=True)]
        anchors = np.intersect1d(*(s[marked[ids]] for s, marked, ids in zip(starts, self.marked, (a, b), strict=True)), assume_unique=True)
        first = [np.searchsorted(s, anchors) for s in starts]
        count = [np.diff(f, append=len(s)) for f, s in zip(first, starts, strict=True)]
        prints = [hash_spans(ids.view(np.uint8), 4 * f, 4 * (f + n)) for ids, f, n in zip((a, b), first, count, strict=True)]
        _, sample, which = np.unique(prints[0] + mix(prints[1]), return_index=True, return_inverse=True)
        chosen = [ids[_ranges(f[sample], n[sample])] for ids, f, n in zip((a, b), first, count, strict=True)]
        stops, links, written = self.lay_over(*chosen)
        tokens = np.cumsum([n[sample] for n in count], 1)
        groups = ["".join(written[i:j])[:-1] for i, j in pairwise([0, *tokens.sum(0).tolist()])]
        last = np.cumsum(self.sizes[0][chosen[0]])[tokens[0] - 1]
        return Windows(anchors, which, np.array([*groups, None], object)[:-1], links, np.r_[0, np.searchsorted(stops, last) + 1])


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of ranges that start at `first` and have `count` places each."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def _parts(text: str) -> Iterator[str]:
    """Pieces of a text that starts with a space. All start with one, between two words of plain letters,
    where tokens of both vocabularies end: no pre-token and no piece has a space after a letter."""
    start = 0
    while len(text) - start > _PART and (found := _BETWEEN_WORDS.search(text, start + _PART)):
        yield text[start : found.end() - 1]
        start = found.end() - 1
    yield text[start:]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One for each Python worker. The tokenizers get no threads of their own, as Spark runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(byte_level, pieces)


def _align_texts(models):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in small_batches(batches, 1, 1 << 21):
            rows = []
            ids = [aligner.tokens(text) for text in batch.column(1).to_pylist()]
            a, b = (np.fromiter(chain.from_iterable(x[side] for x in ids), np.uint32) for side in (0, 1))
            found = aligner.windows(a, b)
            bounds = np.searchsorted(found.start, np.cumsum([0, *(size for *_, size in ids)])).tolist()
            for (x, y, _), i, j in zip(ids, bounds, bounds[1:], strict=False):
                which = found.which[i:j]
                groups = ";".join(found.groups[which])
                links = np.sort(found.links[_ranges(found.offsets[which], np.diff(found.offsets)[which])])
                packed = pa.compress(np.diff(links, prepend=aligner.kind.type(0)).tobytes(), _CODEC, asbytes=True)
                n_groups, digest = (groups.count(";") + 1, sha256(groups.encode()).hexdigest()) if groups else (0, "")
                rows.append((len(x), len(y), n_groups, len(links), digest, packed))
            kinds = (*[pa.int64()] * 4, pa.string(), pa.binary())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.record_batch([batch.column(0), *columns], ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return align


def _read_links(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """From rows (key, n_links, links): the keys, all links in one array, and the row of each."""
    for batch in batches:
        sizes = batch.column(1).to_numpy()
        for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(np.cumsum(sizes) >> 21)) + 1):
            raw = [pa.decompress(x.as_buffer(), int(n) * kind.itemsize, _CODEC) for x, n in zip(batch.column(2).take(part), sizes[part], strict=True)]
            links = [np.cumsum(np.frombuffer(x, kind), dtype=kind) for x in raw]
            yield batch.column(0).take(part), np.concatenate([*links, np.empty(0, kind)]), np.repeat(np.arange(len(part)), sizes[part])


def _count_pairs(kind: np.dtype):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n = np.empty(0, kind), np.empty(0, np.int64)
        for _, links, _ in _read_links(batches, kind):
            more, times = np.unique(links, return_counts=True)
            pairs, at = np.unique(np.concatenate([pairs, more]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n, times]), len(pairs)).astype(np.int64)
            if len(pairs) > _COUNTED:
                yield pa.record_batch([pairs.astype(np.int64), n], ["pair", "n"])
                pairs, n = np.empty(0, kind), np.empty(0, np.int64)
        yield pa.record_batch([pairs.astype(np.int64), n], ["pair", "n"])

    return count


def _score(kind: np.dtype, frequent):
    """Sums over a text's links whose counts were sent, and the other links, with how often each occurs."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = frequent.value
        for keys, links, row in _read_links(batches, kind):
            at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
            known = pairs[at] == links
            sums = np.zeros((2, len(keys)), np.int64)
            np.add.at(sums[0], row[known], best[at[known]])
            np.add.at(sums[1], row[known], n[at[known]])
            rare = np.unique(np.stack([row[~known], links[~known].astype(np.int64)]), axis=1, return_counts=True)
            values = pa.StructArray.from_arrays([rare[0][1], rare[1]], ["pair", "times"])
            offsets = np.searchsorted(rare[0][0], np.arange(len(keys) + 1)).astype(np.int32)
            yield pa.record_batch([keys, *sums, pa.ListArray.from_arrays(offsets, values)], ["row", "n_best", "count_sum", "rare"])

    return score


def align_tokenizers(documents: DataFrame, byte_level_path: str | Path, pieces_path: str | Path, *, id_column: str = "doc_id") -> DataFrame:
    """Per text: tokens under both tokenizers, groups, links, and how usual the links are in the corpus.

    `byte_level_path` is a byte-level BPE tokenizer, given the text after a space; `pieces_path` a
    sentencepiece model, which adds that space itself. A group ends wherever both have a token end; its
    ids are part of `groups_sha256`. `n_best` counts the links than which none is more frequent for the
    second tokenizer's id; `count_sum` adds up the links' counts. Null and empty texts, and texts that a
    tokenizer does not give back byte by byte, have no tokens. Repeated rows count each.
    """
    spark = documents.sparkSession
    definitions = Path(byte_level_path).read_text(encoding="utf-8"), Path(pieces_path).read_bytes()
    models = spark.sparkContext.broadcast(definitions)
    aligner = _aligner(*definitions)
    kind, base = aligner.kind, aligner.base
    texts = documents.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    id_kind = texts.schema["id"].dataType.simpleString()
    aligned = texts.mapInArrow(_align_texts(models), f"id {id_kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary")
    aligned = checkpoint(aligned.withColumn("row", F.monotonically_increasing_id()))

    links = aligned.where("n_links > 0").select("row", "n_links", "links")
    pairs = links.mapInArrow(_count_pairs(kind), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).withColumn("right", F.col("pair") % base)
    pairs = checkpoint(pairs)
    highest = pairs.groupBy("right").agg(F.max("n").alias("highest"))  # one row for each id of a vocabulary
    pairs = pairs.join(F.broadcast(highest), "right").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))

    least = _least_sent(pairs)
    sent = pairs.where(F.col("n") >= least).toArrow().sort_by("pair")
    sent = [sent[c].to_numpy() for c in ("pair", "n", "best")] if len(sent) else [np.full(1, -1), *np.zeros((2, 1), np.int64)]
    # No pair has the highest number of its kind, so that stands for "none" in an empty table.
    frequent = spark.sparkContext.broadcast((sent[0].astype(kind), *sent[1:]))
    scored = links.mapInArrow(_score(kind, frequent), "row long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>")
    if least > 1:
        scored = checkpoint(scored)
        rest = scored.select("row", F.inline("rare")).join(pairs.where(F.col("n") < least), "pair")
        more = rest.groupBy("row").agg(F.sum(F.col("best") * F.col("times")).alias("_best"), F.sum(F.col("n") * F.col("times")).alias("_sum"))
        added = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
        scored = scored.join(more, "row", "left").withColumns(added)
    found = aligned.join(scored.select("row", "n_best", "count_sum"), "row", "left")
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return found.select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", *sums, "groups_sha256")


def _least_sent(pairs: DataFrame) -> int:
    """The smallest power of two that at most MOST_SENT pairs reach with their counts."""
    sizes = dict(pairs.groupBy(F.floor(F.log2("n")).alias("power")).count().collect())
    total, power = 0, max(sizes, default=0) + 1
    while power and total + sizes.get(power - 1, 0) <= MOST_SENT:
        power -= 1
        total += sizes.get(power, 0)
    return 1 << power
