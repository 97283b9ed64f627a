"""Sinks: replace a table, or publish one partition per experiment.

Publishing by experiment lets each experiment be read on its own (partition
pruning) and rewritten on its own (dynamic partition overwrite), which is
how late data is folded in without touching other experiments.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PARTITION_COLUMN = "experiment_name"


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Materialise ``df`` as catalog table ``name``, replacing any earlier version.

    ``path`` stores the table's files there (an external table) instead of
    under the session's warehouse folder. Returns the table as read back.
    Rerunning with the same input leaves the same table.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def publish_by_experiment(
    df: DataFrame,
    path: str,
    partition_column: str = PARTITION_COLUMN,
    replace_all: bool = False,
) -> None:
    """Write ``df`` under ``path`` with one folder per experiment.

    By default only the experiments present in ``df`` are replaced (dynamic
    partition overwrite); the others keep their files. ``replace_all``
    replaces the whole folder, as a full rebuild should.

    The rows are rebalanced on the experiment before writing: adaptive
    execution then splits an experiment that holds a large share of the rows
    over several tasks and merges small ones, so the write neither funnels a
    hot experiment through one task nor sprays tiny files.
    """
    mode = "static" if replace_all else "dynamic"
    (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(partition_column)
        .parquet(path)
    )


def empty_experiments(spark: SparkSession, path: str, schema: StructType, experiments: Sequence[str]) -> None:
    """Replace the published rows of these experiments by none.

    A dynamic overwrite only replaces partitions that it has rows for, so each folder is overwritten
    by name. In folder names Spark writes the characters below as % and their hexadecimal code.
    """
    columns = StructType([f for f in schema.fields if f.name != PARTITION_COLUMN])
    nothing = spark.createDataFrame([], columns)
    for name in experiments:
        folder = "".join(f"%{ord(c):02X}" if c in "\"#%'*/:=?\\{[]^\x7f" or c < " " else c for c in name)
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PARTITION_COLUMN}={folder}")


def published_experiments(published: DataFrame) -> set[str]:
    """Experiments that have a folder in what :func:`read_published` returned, emptied ones included.

    Taken from the file names, so no data is read. They are encoded twice: once by Spark as folder
    names, and once as a web address.
    """
    folders = (re.search(f"/{PARTITION_COLUMN}=([^/]*)/", file) for file in published.inputFiles())
    return {unquote(unquote(folder[1])) for folder in folders if folder}


def read_published(
    spark: SparkSession,
    path: str,
    schema: StructType,
    experiments: Sequence[str] | None = None,
) -> DataFrame:
    """Read a folder written by :func:`publish_by_experiment`, columns in ``schema`` order.

    ``experiments`` prunes the read to those partitions.
    """
    df = spark.read.schema(schema).parquet(path)
    if experiments is not None:
        df = df.filter(df[PARTITION_COLUMN].isin(list(experiments)))
    return df.select(*schema.fieldNames())
