"""Streaming jobs on hand-built arrival files: a restart from the checkpoint,
re-sent copies and a replayed micro-batch all leave the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from helpers import assert_rows_match
from pyspark.sql import functions as F

from splitlens.operators import assignments
from splitlens.sources import schemas
from splitlens.streaming import jobs, keyed_table

UTC = dt.timezone.utc


def ts(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def naive(day: int, hour: int = 12) -> dt.datetime:
    """The UTC wall-clock time, as timestamps are collected in a UTC session."""
    return ts(day, hour).replace(tzinfo=None)


def hit(hit_id, user_id, day, variant="control", hour=12, device="mobile"):
    return (hit_id, ts(day, hour), ts(day, hour + 1), user_id, hit_id, "exposure", "exp", variant,
            "/p", device, "search", "EU", "ua")


def fin(fid, person, day, kind, mrr=None):
    return (fid, person, ts(day), kind, mrr, "billing", ts(day, 13))


def deliver(spark, rows, schema, source):
    index = len(os.listdir(source)) if os.path.isdir(source) else 0
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(source, f"arrival={index:04d}"))


def test_first_exposures_survive_restart_and_resends(spark, scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    source, table, checkpoint = (os.path.join(root, n) for n in ("source", "table", "checkpoint"))
    links = spark.createDataFrame([(2, 20, "login", ts(1))], schemas.ID_LINKS)
    first = [hit(1, 1, 5), hit(2, 1, 6, device="desktop"), hit(3, 2, 5, "treatment")]
    second = [hit(2, 1, 6, device="desktop"), hit(4, 1, 4, hour=8), hit(5, 3, 7)]  # a re-sent copy and an earlier hit
    everything = []
    for batch in (first, second):
        deliver(spark, batch, schemas.WEB_HITS, source)
        everything += batch
        stream = jobs.read_stream(spark, source, "web_hits", max_files_per_trigger=1)
        jobs.start_first_exposure_stream(stream, table, checkpoint).awaitTermination()
    got = jobs.read_first_exposures(spark, table, links)
    hits = spark.createDataFrame(everything, schemas.WEB_HITS)
    expected = assignments.first_exposure(assignments.exposures(hits), links).select(*got.columns)
    assert_rows_match(got, expected.collect())
    row = got.filter(F.col("user_id") == 1).collect()[0]
    assert (row.first_exposure_ts, row.exposures) == (naive(4, 8), 3)


def test_person_dates_count_each_finance_row_once(spark, scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    source, table, checkpoint = (os.path.join(root, n) for n in ("source", "table", "checkpoint"))
    first = [fin(1, 7, 3, "activation"), fin(2, 7, 5, "booking", 40.0), fin(3, 8, 4, "conversion")]
    second = [fin(2, 7, 5, "booking", 40.0), fin(4, 7, 4, "booking", 0.0), fin(5, 7, 6, "booking", -10.0)]
    for batch in (first, second):
        deliver(spark, batch, schemas.FINANCE_EVENTS, source)
        stream = jobs.read_stream(spark, source, "finance_events", max_files_per_trigger=1)
        jobs.start_person_dates_stream(stream, table, checkpoint).awaitTermination()
    got = {r.person_id: r for r in jobs.read_person_dates(spark, table).collect()}
    assert got[7].first_activation_ts == naive(3)
    assert (got[7].first_booking_ts, got[7].first_booking_mrr) == (naive(5), 40.0)
    assert (got[7].total_booking_mrr, got[7].bookings) == (30.0, 3)
    assert got[8].first_conversion_ts == naive(4) and got[8].bookings == 0


def test_replayed_batch_counts_once(spark, scratch):
    table = os.path.join(scratch, f"keyed-{uuid.uuid4().hex[:8]}")
    schema = "k bigint, v double"
    keyed_table.KeyedWriter(table, ["k"]).upsert(spark.createDataFrame([(1, 1.0), (2, 2.0)], schema), 0)
    for _ in range(2):
        keyed_table.KeyedWriter(table, ["k"]).upsert(spark.createDataFrame([(2, 5.0)], schema), 1)
    resolved = keyed_table.read_keyed(spark, table, spark.createDataFrame([], schema).schema, ["k"])
    assert_rows_match(resolved, [(1, 1.0), (2, 5.0)])


def test_finance_rows_count_however_late_they_arrive(spark, scratch):
    root = os.path.join("file:" + scratch.removeprefix("file:"), f"stream-{uuid.uuid4().hex[:8]}")
    source, table, checkpoint = (f"{root}/{n}" for n in ("source", "table", "checkpoint"))
    batches = ([fin(1, 7, 31, "booking", 15.0), fin(2, 8, 30, "booking", 5.0)], [fin(3, 7, 1, "booking", 100.0), fin(1, 7, 31, "booking", 15.0)])
    for index, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.FINANCE_EVENTS).repartition(2).write.parquet(f"{source}/arrival={index}")
        stream = jobs.read_stream(spark, source, "finance_events")
        jobs.start_person_dates_stream(stream, table, checkpoint).awaitTermination()
    got = {r.person_id: (r.total_booking_mrr, r.bookings) for r in jobs.read_person_dates(spark, table).collect()}
    assert got == {7: (115.0, 2), 8: (5.0, 1)}


def modified(folder: str) -> dict[str, float]:
    return {entry.name: entry.stat().st_mtime_ns for entry in os.scandir(folder)}


def test_folding_leaves_larger_parts_alone_and_deletes_what_it_replaced(spark, scratch):
    table = os.path.join(scratch, f"keyed-{uuid.uuid4().hex[:8]}")
    schema = spark.createDataFrame([], "k bigint, v double").schema
    writer, expected, early = keyed_table.KeyedWriter(table, ["k"], fold=3), {}, {}
    for batch in range(8):
        rows = [(batch % 4, float(batch)), (10 + batch, 0.5)]
        writer.upsert(spark.createDataFrame(rows, schema), batch)
        expected |= dict(rows)
        assert_rows_match(keyed_table.read_keyed(spark, table, schema, ["k"]), list(expected.items()))
        if batch == 3:
            early = modified(f"{table}/first_batch=0/last_batch=2")
    assert keyed_table.current_parts(spark, table, schema) == [(0, 2), (3, 5), (6, 6), (7, 7)]
    assert modified(f"{table}/first_batch=0/last_batch=2") == early
    assert os.listdir(f"{table}/first_batch=0") == ["last_batch=2"]  # the first three batches are gone
    assert not os.listdir(f"{table}/first_batch=1") and os.listdir(f"{table}/first_batch=4")
    writer.upsert(spark.createDataFrame([(0, 9.0)], schema), 8)
    writer.upsert(spark.createDataFrame([(1, 9.0)], schema), 9)
    assert keyed_table.current_parts(spark, table, schema) == [(0, 8), (9, 9)]
    assert_rows_match(keyed_table.read_keyed(spark, table, schema, ["k"]), list((expected | {0: 9.0, 1: 9.0}).items()))


def test_a_stop_within_a_fold_loses_nothing(spark, scratch):
    table = os.path.join(scratch, f"keyed-{uuid.uuid4().hex[:8]}")
    schema = spark.createDataFrame([], "k bigint, v double").schema
    for batch, rows in enumerate([[(1, 1.0), (2, 2.0)], [(2, 5.0)]]):
        keyed_table.KeyedWriter(table, ["k"]).upsert(spark.createDataFrame(rows, schema), batch)
    # Made up for the test: a fold of both batches that was stopped after one of its rows.
    spark.createDataFrame([(1, 1.0)], schema).write.parquet(f"{table}/first_batch=0/last_batch=1")
    assert_rows_match(keyed_table.read_keyed(spark, table, schema, ["k"]), [(1, 1.0), (2, 5.0)])
    restarted = keyed_table.KeyedWriter(table, ["k"], fold=2)
    restarted.upsert(spark.createDataFrame([(2, 5.0)], schema), 1)
    restarted.upsert(spark.createDataFrame([(3, 3.0)], schema), 2)
    assert keyed_table.current_parts(spark, table, schema) == [(0, 1), (2, 2)]
    assert_rows_match(keyed_table.read_keyed(spark, table, schema, ["k"]), [(1, 1.0), (2, 5.0), (3, 3.0)])
