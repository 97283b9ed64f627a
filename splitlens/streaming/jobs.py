"""Streaming jobs that keep first exposures and per-person finance dates current.

Both read a folder of Parquet files as a stream and store its exposures or finance rows in a keyed
table, one row per ``hit_id`` or ``finance_id`` (see :mod:`splitlens.streaming.keyed_table`). First
exposures and person dates are computed from the stored rows, with the same operators as a batch
job. So a row counts however late it arrives, a re-sent copy replaces itself, and there is no
streaming state that must expire. A stopped job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from splitlens.operators import assignments as assign
from splitlens.sources import schemas
from splitlens.streaming import keyed_table

EXPOSURE_COLUMNS = ("hit_id", "ts", "user_id", "experiment_name", "variant", "device_type", "traffic_source", "region")
FINANCE_COLUMNS = ("finance_id", "person_id", "event_ts", "kind", "mrr")


def read_stream(spark: SparkSession, source_path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one raw table with its declared schema, oldest files first."""
    reader = spark.readStream.schema(schemas.RAW_TABLES[table]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def _stored_schema(table: str, columns: tuple[str, ...]) -> StructType:
    return StructType([schemas.RAW_TABLES[table][c] for c in columns])


def _store(rows: DataFrame, key: str, table_path: str, checkpoint_location: str, available_now: bool) -> StreamingQuery:
    """Upsert every micro-batch of ``rows`` into a table with one row per ``key``."""
    table = keyed_table.KeyedWriter(table_path, [key])
    writer = rows.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(table.upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_first_exposure_stream(
    hits: DataFrame, table_path: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the exposure job. Hits without a logged id, experiment or variant are not stored."""
    return _store(assign.logged_exposures(hits), "hit_id", table_path, checkpoint_location, available_now)


def read_first_exposures(spark: SparkSession, table_path: str, id_links: DataFrame) -> DataFrame:
    """First exposure per experiment, logged id and variant of all hits delivered so far."""
    stored = keyed_table.read_keyed(spark, table_path, _stored_schema("web_hits", EXPOSURE_COLUMNS), ["hit_id"])
    found = assign.first_exposure(stored, id_links)
    first = ("experiment_name", "user_id", "variant", "person_id", "first_exposure_ts")
    return found.select(*first, "device_type", "traffic_source", "region", "exposures")


def start_person_dates_stream(
    finance: DataFrame, table_path: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Start the finance job."""
    return _store(finance.select(*FINANCE_COLUMNS), "finance_id", table_path, checkpoint_location, available_now)


def read_person_dates(spark: SparkSession, table_path: str) -> DataFrame:
    """First funnel timestamps and booking totals per person, of all finance rows delivered so far."""
    stored = keyed_table.read_keyed(spark, table_path, _stored_schema("finance_events", FINANCE_COLUMNS), ["finance_id"])
    kind = F.col("kind")
    booking = kind == F.lit("booking")
    dates = stored.groupBy("person_id").agg(
        F.min(F.when(kind == F.lit("activation"), F.col("event_ts"))).alias("first_activation_ts"),
        F.min(F.when(kind == F.lit("conversion"), F.col("event_ts"))).alias("first_conversion_ts"),
        F.min(F.when(booking & (F.col("mrr") > 0), F.struct("event_ts", "finance_id", "mrr"))).alias("_first"),
        F.sum(F.when(booking, F.col("mrr"))).alias("total_booking_mrr"),
        F.count_if(booking).alias("bookings"),
    )
    first = (F.col("_first.event_ts").alias("first_booking_ts"), F.col("_first.mrr").alias("first_booking_mrr"))
    return dates.select("person_id", "first_activation_ts", "first_conversion_ts", *first, "total_booking_mrr", "bookings")
