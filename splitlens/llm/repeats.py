"""Passages that stand in the corpus more than once, found by growing shared suffix prefixes.

Two places that begin with the same 35 words lie under one node of the corpus's suffix tree. The
tree is never built whole. Its prefixes are lengthened step by step, and only where they are shared:

1. Of the 10-word phrases in each window, the one with the smallest fingerprint is its anchor.
   Equal windows have equal anchors, and about one word in thirteen starts one. Only suffixes
   whose anchor stands in two places go on.
2. Neighbouring windows with the same anchor form a run. Runs of equal text, such as those inside
   copies, are one branch, counted together.
3. Only where an anchor has several different branches are their single windows counted.

Each step groups by fingerprints and combines equal ones before the shuffle, so a passage that
stands in a third of all documents costs one row per task and prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.llm.storage import checkpoint
from splitlens.llm.words import small_batches, utf8, windows, word_hashes

WINDOW = 35
ANCHOR = 10
_PLACE = np.uint64((1 << 26) - 1)


def _anchors(column: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Of a column of texts: word fingerprints, where each row starts in them, the windows that lie
    within one row, and the place and fingerprint of each such window's anchor."""
    hashes, bounds = word_hashes(*utf8(column))
    phrases = windows(hashes, ANCHOR)
    lowest = (phrases & ~_PLACE) | np.arange(len(phrases), dtype=np.uint64)
    span, covered = size - ANCHOR + 1, 1
    while covered < span:  # the smallest of 2, 4, 8, ... neighbours, then of the whole window
        step = min(covered, span - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        covered += step
    lengths = np.maximum(np.diff(bounds) - size + 1, 0)
    begins = np.repeat(bounds[:-1] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    places = (lowest[begins] & _PLACE).astype(np.int64)
    return hashes, bounds, begins, places, phrases


def _find_runs(size: int):
    """Neighbouring windows with one anchor: anchor, fingerprint of their text, first window and number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            hashes, bounds, begins, places, phrases = _anchors(batch.column(1), size)
            if not len(begins):
                continue
            edges = np.r_[0, np.flatnonzero(places[1:] != places[:-1]) + 1, len(places)]
            first, count = begins[edges[:-1]], np.diff(edges)
            prints = windows(hashes, size)
            # The first and last window of a run overlap, so with their distance they tell its text.
            run = windows_pair(prints[first], prints[first + count - 1], count)
            rows = np.searchsorted(bounds, first, "right") - 1
            anchor = phrases[places[edges[:-1]]].view(np.int64)
            yield pa.record_batch(
                [anchor, run.view(np.int64), batch.column(0).take(pa.array(rows)), (first - bounds[rows]).astype(np.int32), count.astype(np.int32)],
                ["anchor", "run", "id", "start", "count"],
            )

    return find


def _print_windows(size: int):
    """Fingerprints of the single windows of chosen runs, with the run's number of copies."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            hashes, bounds = word_hashes(*utf8(batch.column(1)))
            prints = windows(hashes, size)
            lists = batch.column(2)
            chosen = pa.RecordBatch.from_struct_array(lists.flatten())
            run, n, start, count = (np.asarray(chosen.column(k)) for k in ("run", "n", "start", "count"))
            row = np.repeat(np.arange(len(batch)), np.diff(np.asarray(lists.offsets)))
            at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            shown = prints[np.repeat(bounds[row] + start, count) + at].view(np.int64)
            yield pa.record_batch([np.repeat(run, count), np.repeat(n, count), at.astype(np.int32), shown], ["run", "n", "at", "print"])

    return show


def windows_pair(first: np.ndarray, last: np.ndarray, length: np.ndarray) -> np.ndarray:
    """One fingerprint of two and a length."""
    stacked = np.stack([first, last, length.astype(np.uint64)], 1).ravel()
    return windows(stacked, 3)[::3]


def repeated_windows(documents: DataFrame, *, id_column: str = "doc_id", size: int = WINDOW) -> DataFrame:
    """For each document with a repeated passage, the words where `size`-word windows start that
    also stand elsewhere, as runs: columns id, starts and lengths.

    A repetition within one document counts. Null texts and texts under `size` words have none.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    runs = texts.mapInArrow(_find_runs(size), f"anchor long, run long, id {kind}, start int, count int")
    # Written first, so that the join needs the runs of an anchor together for nothing else and Spark can split a common one.
    shared = checkpoint(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"))
    runs = checkpoint(runs.join(shared, "anchor"))

    branches = runs.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "count", "anchor")).alias("one"))
    branches = checkpoint(branches.select("run", "n", "one.*"))
    forked = branches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    chosen = branches.join(forked, "anchor").groupBy("id").agg(F.collect_list(F.struct("run", "n", "start", "count")).alias("chosen"))
    single = checkpoint(texts.join(chosen, "id").mapInArrow(_print_windows(size), "run long, n long, at int, print long"))
    again = single.groupBy("print").agg(F.sum("n").alias("total")).where("total > 1").select("print")
    partly = single.where("n = 1").join(again, "print").groupBy("run").agg(F.collect_list("at").alias("at"))
    whole = branches.where("n > 1").select("run", F.sequence(F.lit(0), F.col("count") - 1).alias("at"))
    found = runs.select("run", "id", "start").join(whole.unionByName(partly), "run")
    starts = F.flatten(F.collect_list(F.transform("at", lambda at: at + F.col("start"))))
    return found.groupBy("id").agg(starts.alias("starts")).withColumnRenamed("id", id_column)


def remove_repeats(
    documents: DataFrame, *, id_column: str = "doc_id", size: int = WINDOW, keep_unchanged: bool = False
) -> DataFrame:
    """Take every word out that lies in a repeated window of `size` words; all copies go.

    Returns the documents' columns with n_words, n_removed and kept_text, the words left joined by
    single spaces, in place of `text`. With `keep_unchanged`, a text that loses no word stays as it
    is, line breaks included. Windows are judged on the input. A null text counts as empty, or stays
    null with `keep_unchanged`. Ids must be unique and not null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1, 1 << 24):
            n_words, n_removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                n_words.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = np.asarray(starts.values)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + size, -1)
                    words = [w for w, covered in zip(words, np.cumsum(change).tolist(), strict=False) if not covered]
                n_removed.append(n_words[-1] - len(words))
                kept.append(text if keep_unchanged and not n_removed[-1] else b" ".join(words).decode())
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept_text"])

    added = ("n_words", "n_removed", "kept_text")
    others = [c for c in documents.columns if c != "text" and c not in added]
    found = repeated_windows(documents, id_column=id_column, size=size).toDF("_id", "_starts")
    joined = documents.join(found, F.col(id_column) == F.col("_id"), "left")
    rows = joined.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"), "_starts")
    kind = rows.schema["row"].dataType.simpleString()
    cut_rows = rows.mapInArrow(cut, f"row {kind}, n_words long, n_removed long, kept_text string")
    return cut_rows.select("row.*", *added)
