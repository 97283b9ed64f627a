"""Cuts the lineage of intermediate tables in storage that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Lets Spark delete a query's shuffle files when it ends, not when the driver next collects garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names.

    A session on one machine without that setting gets a new folder under the system's temporary
    one; on a cluster such a folder would be invisible to other executors, so that is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpoint(table: DataFrame) -> DataFrame:
    """The table written once to shared storage; a lost executor later rereads it from there.

    Nothing needs the shuffle files behind a written table, so they are freed at once.
    """
    spark = table.sparkSession
    shared_folder(spark)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        return table.select("*").checkpoint()  # planned anew, so that no other result uses its shuffles
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
