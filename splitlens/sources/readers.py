"""Readers for the engine's inputs, always with declared schemas.

Parquet tables are read from a folder that holds one ``<name>.parquet`` per
table. CSV extracts are matched to the staging schema by header name, so
column order in the file does not matter, and nothing is type-inferred.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable
from functools import reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from splitlens.sources import schemas


class MissingColumnsError(ValueError):
    """Raised when an input lacks columns the engine needs."""


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Fail fast, before any job runs, when ``df`` lacks a required column."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing required columns: {', '.join(missing)}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of a table folder with its declared schema."""
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-level outcomes extract stored as Parquet."""
    return read_table(spark, data_dir, "outcomes_staging")


def _select_staging(df: DataFrame) -> DataFrame:
    require_columns(df, schemas.STAGING_COLUMNS, "staging table")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STAGING.fields]
    )


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a folder by the columns in their header, in the order in which they stand there.

    A header is the one line of a file that names all required columns. Files without any line are left out.
    """
    is_header = reduce(and_, (F.contains(F.col("value"), F.lit(name)) for name in schemas.STAGING_COLUMNS))
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, line in lines.groupBy("file").agg(F.max(F.when(is_header, F.col("value")))).collect():
        names = next(csv.reader([line.removeprefix("\ufeff")])) if line else []
        missing = [c for c in schemas.STAGING_COLUMNS if c not in names]
        if missing:
            raise MissingColumnsError(f"CSV {file} has no header with the required columns")
        found.setdefault(tuple(names), []).append(unquote(file))
    return found


def scan_outcomes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered CSV extract of user-level outcomes.

    Each file's header names its columns; they may come in any order, also in another one than in the
    next file, and extra ones are ignored. Every field is first read as text (no inference), then cast
    to the declared staging type by name, so flags stay integers (``2`` stays ``2``), the region ``NA``
    stays text and empty fields become null. A file that lacks a required column fails. The lines of a
    folder with several files are read once more, to find the headers.
    """
    first = spark.read.option("header", True).option("inferSchema", False).csv(path)
    require_columns(first, schemas.STAGING_COLUMNS, f"CSV {path}")
    groups = {tuple(first.columns): [path]} if len(first.inputFiles()) == 1 else _files_by_header(spark, path)

    def read(names: tuple[str, ...], files: list[str]) -> DataFrame:
        raw = (
            spark.read.schema(StructType([StructField(n, StringType(), True) for n in names]))
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(files)
        )
        return _select_staging(raw)

    return reduce(DataFrame.unionByName, (read(names, files) for names, files in sorted(groups.items())))


def scan_staging_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the staging table from the catalog, keeping the sixteen staging columns.

    Fails before running anything when a required column is missing.
    """
    return _select_staging(spark.table(name))
