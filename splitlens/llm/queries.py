"""Ready-made training-data queries over a folder that holds one `<name>.parquet` per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.llm import alignment, byte_repeats, contamination, languages, licenses, packing, quality, repeats, tokens, toxicity
from splitlens.llm import near_duplicates as near_duplicates_


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer, by default the lower-casing word tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, to plan training budgets and find texts beyond the context length."""
    return tokens.token_counts(_documents(spark, folder), _tokenizer())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, folder), _tokenizer())


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are clean enough to train on, and the statistics behind each verdict."""
    return quality.quality_rules(_documents(spark, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License and copyright notices of every document, to keep texts out that may not be used."""
    return licenses.license_scan(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents, and the one of each group to train on."""
    return near_duplicates_.near_duplicates(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that also stand elsewhere, as counts and a digest of what is left."""
    cut = repeats.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that would leak benchmark items into training, and which items."""
    return contamination.benchmark_leaks(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def _remainder(divisor: int) -> Column:
    """A fixed division of documents into parts by the checksum of their ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the rest measure accuracy."""
    documents = _documents(spark, folder)
    held_out = _remainder(4) == 2
    model = languages.train_languages(documents.where(~held_out))
    found = languages.identify_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the rest measure accuracy."""
    documents, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = _remainder(3) == 1
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer overlap in every document, to carry labels or weights over."""
    return alignment.align_tokenizers(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def earlier_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the byte strings that an earlier one has, as counts and a digest of what is left."""
    cut = byte_repeats.cut_earlier_bytes(_documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
