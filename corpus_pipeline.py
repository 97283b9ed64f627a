"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept. All but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.llm import contamination, near_duplicates, packing, quality, repeats
from splitlens.llm.storage import checkpoint

#: Least similarity, in per cent, of two documents of which one is enough.
NEAR = 80
#: Column that tells documents apart while a stage works on them.
KEY = "_key_of_the_document"


def _with_key(docs: DataFrame, *, once: bool = False) -> DataFrame:
    """The documents with a key each: the id or, in a table where ids repeat or are missing, a digest of id and text.

    So a document without an id is treated like any other, and only rows of equal id and text are
    one document. With `once`, one row of each such document is left.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(KEY, F.col("doc_id"))
    parts = (F.coalesce(F.md5(F.col(c).cast("string")), F.lit("null")) for c in ("doc_id", "text"))
    keyed = docs.withColumn(KEY, F.unhex(F.md5(F.concat_ws(" ", *parts))))
    return checkpoint(keyed.dropDuplicates([KEY])) if once else keyed


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule or lie far outside their language and source."""
    keyed = _with_key(docs)
    good = quality.quality_rules(keyed, id_column=KEY).where("kept").select(KEY)
    return keyed.join(good, KEY, "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are linked as near duplicates, keep the one with the smallest id; any id goes before none."""
    keyed = _with_key(docs, once=True)
    groups = near_duplicates.near_duplicates(keyed, id_column=KEY, percent=NEAR).select(KEY, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", KEY)
    first = groups.join(keyed.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select(F.col("first")[KEY].alias(KEY)), KEY, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that stand elsewhere too. Texts without any stay as they are, line breaks included."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")  # whatever their names
    cut = repeats.remove_repeats(_with_key(docs).select(KEY, "text", others), id_column=KEY, keep_unchanged=True)
    values = {c: F.col("kept_text") if c == "text" else F.col("others").getField(c) for c in docs.columns}
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(values["n_chars"])
        values["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return cut.select(*(value.alias(name) for name, value in values.items()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    keyed = _with_key(docs)
    leaks = contamination.benchmark_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column=KEY)
    return keyed.join(leaks.select(KEY).distinct(), KEY, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables. Each stage's result is written once."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
