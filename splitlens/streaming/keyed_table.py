"""A keyed table that streaming jobs upsert into, exactly once.

Each micro-batch is one part of the table, a folder named after the batches it holds. For every key,
``read_keyed`` returns the row of the latest batch. After every ``FOLD`` parts of a size, these are
folded into one larger part, and larger parts are left alone until there are ``FOLD`` of theirs. So
a row is rewritten once each time the number of batches grows ``FOLD``-fold, and a table has a few
dozen parts however long its job runs.

A folded part counts from the next batch on. That batch starts only after the fold has ended, so a
part that a stopped job left unfinished is never read. No row passes through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

FOLD = 20

#: The first and the last batch of a part.
Part = tuple[int, int]


def _folder(table_path: str, part: Part) -> str:
    return f"{table_path.rstrip('/')}/first_batch={part[0]}/last_batch={part[1]}"


def current_parts(spark: SparkSession, table_path: str, schema: StructType) -> list[Part]:
    """The parts that together hold each batch once, oldest first."""
    files = " ".join(spark.read.schema(schema).parquet(table_path).inputFiles())
    found = {(int(a), int(b)) for a, b in re.findall(r"/first_batch=(\d+)/last_batch=(\d+)/", files)}
    latest = max((last for _, last in found), default=-1)
    finished = [(first, last) for first, last in found if first == last or last < latest]
    current: list[Part] = []
    for first, last in sorted(finished, key=lambda part: (part[0], -part[1])):
        if not current or first > current[-1][1]:
            current.append((first, last))
    return current


def _read_parts(spark: SparkSession, table_path: str, schema: StructType, keys: Sequence[str], parts: list[Part]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    placed = StructType([*schema.fields, *(StructField(name, LongType()) for name in ("first_batch", "last_batch"))])
    folders = [_folder(table_path, part) for part in parts]
    rows = spark.read.schema(placed).option("basePath", table_path).parquet(*folders)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("last_batch")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def read_keyed(spark: SparkSession, table_path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The current row of every key: the one written by the latest batch."""
    return _read_parts(spark, table_path, schema, keys, current_parts(spark, table_path, schema))


class KeyedWriter:
    """Upserts the micro-batches of one run of a job.

    Folders that a fold replaced are deleted at the next fold, so that whoever began to read them has
    that long to finish. Only folders that this writer made itself are deleted: those of an earlier
    run stay, unread, for the owner of the table to remove.
    """

    def __init__(self, table_path: str, keys: Sequence[str], fold: int = FOLD) -> None:
        self.table_path, self.keys, self.fold = table_path, keys, fold
        self._made: set[Part] = set()
        self._replaced: set[Part] = set()

    def _write(self, rows: DataFrame, part: Part) -> None:
        rows.write.mode("append").parquet(_folder(self.table_path, part))
        self._made.add(part)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of new or changed keys.

        A batch that is replayed after a failure adds the same rows once more, which reads as one.
        """
        self._write(batch, (batch_id, batch_id))
        size = self.fold
        while (batch_id + 1) % (size * self.fold) == 0:
            size *= self.fold
        if (batch_id + 1) % size:
            return
        spark = batch.sparkSession
        parts = [part for part in current_parts(spark, self.table_path, batch.schema) if part[0] > batch_id - size]
        if len(parts) < 2:
            return
        self._write(_read_parts(spark, self.table_path, batch.schema, self.keys, parts), (parts[0][0], batch_id))
        self._delete(spark, self._replaced)
        self._replaced = self._made.intersection(parts)

    def _delete(self, spark: SparkSession, parts: set[Part]) -> None:
        context = spark.sparkContext
        for part in parts:
            folder = context._jvm.org.apache.hadoop.fs.Path(_folder(self.table_path, part))
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._made -= parts
