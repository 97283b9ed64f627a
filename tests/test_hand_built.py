"""Readers, sinks and dashboard tables on a few rows whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from splitlens.operators import aggregate, assignments, deepdive
from splitlens.sources import readers, schemas, sinks

CLEAN = "Not Contaminated"


def _outcome(user: int, variant: str, device: str | None, activated: int, converted: int, booked: int, mrr: float | None) -> tuple:
    return (user, "e", variant, dt.date(2026, 3, 1), "NA", device, "Standard", "Small", 1, activated, converted, booked, mrr, mrr, CLEAN, 1)


def _write_csv(folder: str, name: str, columns: list[str], rows: list[tuple]) -> None:
    at = [schemas.STAGING_COLUMNS.index(c) if c in schemas.STAGING_COLUMNS else None for c in columns]
    text = lambda v: "" if v is None else f'"{v}"' if isinstance(v, str) else str(v)
    lines = [",".join("x" if i is None else text(row[i]) for i in at) for row in rows]
    Path(folder, name).write_text("\n".join([",".join(columns), *lines]) + "\n")


def test_csv_files_may_order_their_columns_differently(spark, scratch):
    folder = tempfile.mkdtemp(prefix="two orders ", dir=scratch.removeprefix("file:"))
    rows = [_outcome(i, " Control", "mobile" if i % 2 else None, 2, 0, 1, 1.5 * i) for i in range(6)]
    names = list(schemas.STAGING_COLUMNS)
    _write_csv(folder, "a.csv", names, rows[:2])
    _write_csv(folder, "b.csv", names[::-1], rows[2:5])
    _write_csv(folder, "c.csv", ["more", *names[5:], *names[:5]], rows[5:])
    Path(folder, "d.csv").touch()
    assert sorted(tuple(r) for r in readers.scan_outcomes_csv(spark, folder).collect()) == rows
    _write_csv(folder, "e.csv", names[1:], rows)
    with pytest.raises(readers.MissingColumnsError):
        readers.scan_outcomes_csv(spark, folder)


def test_a_replaced_table_holds_the_last_rows_only(spark):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    assert sinks.replace_table(first, "replaced").count() == 2
    second = spark.createDataFrame([(3, None, 0.5)], "id long, name string, more double")
    assert [tuple(r) for r in sinks.replace_table(second, "replaced").collect()] == [(3, None, 0.5)]
    assert [tuple(r) for r in spark.table("replaced").collect()] == [(3, None, 0.5)]
    spark.sql("DROP TABLE replaced")


def test_kpis_of_one_device(spark):
    rows = [
        _outcome(1, "control", "mobile", 1, 1, 1, 30.0), _outcome(2, "control", "mobile", 1, 0, 0, 0.0), _outcome(3, "control", "desktop", 1, 1, 1, 99.0),
        _outcome(4, "t", "mobile", 0, 0, 0, None), _outcome(5, "t", None, 1, 1, 1, 99.0),
    ]
    kinds = {"is_eligible_visitor": "boolean", "is_activated": "boolean", "is_converted": "boolean", "new_booking_flag": "boolean"}
    table = spark.createDataFrame(rows, schemas.STAGING).selectExpr(*(f"CAST({c} AS {kinds[c]}) AS {c}" if c in kinds else c for c in schemas.STAGING_COLUMNS))
    found = {r.variant: tuple(r)[2:] for r in aggregate.variant_kpis(table, {"device_type": ["mobile"]}).collect()}
    assert found == {"control": (2, 1.0, 0.5, 0.5, 30.0, 30.0, 15.0), "t": (1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)}


def test_usage_counts_from_the_day_of_exposure_for_thirty_days(spark):
    stages = spark.createDataFrame([("e", 1, dt.date(2026, 3, 1)), ("e", 2, dt.date(2026, 3, 1))], "experiment_name string, person_id long, exposure_date date")
    at = lambda month, day, hour=12: dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)
    events = [
        (1, at(2, 28, 23), "login", None, 1), (1, at(3, 1, 0), "login", None, 1), (1, at(3, 30), "login", None, 1), (1, at(3, 31), "login", None, 1),
        (1, at(3, 5), "email_sent", None, 40), (1, at(3, 5), "email_sent", None, 2), (1, at(3, 6), "feature_use", "a", 1), (1, at(3, 7), "feature_use", "a", 1),
        (1, at(3, 7), "feature_use", "b", 1), (1, at(3, 7), "feature_use", None, 1), (3, at(3, 7), "login", None, 1),
    ]
    usage = spark.createDataFrame(events, "person_id long, event_ts timestamp, kind string, feature string, quantity int")
    assert sorted(tuple(r) for r in deepdive.usage_metrics(stages, usage).collect()) == [("e", 1, 42, 2, 2), ("e", 2, 0, 0, 0)]


def test_hits_delivered_twice_count_once(spark):
    hits = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, 7, "b"), (3, 7, "b")], "hit_id long, user_id long, page_url string")
    assert sorted(r.hit_id for r in assignments.dedupe_web_hits(hits).collect()) == [1, 2, 3]


def test_retention_by_booking_month(spark):
    """Two persons book in March, one in April; the last month that has ended is May."""
    stages = spark.createDataFrame(
        [("e", 1, "t", dt.date(2026, 3, 31), CLEAN), ("e", 2, "t", dt.date(2026, 3, 1), CLEAN), ("e", 3, "t", dt.date(2026, 4, 2), CLEAN)],
        "experiment_name string, person_id long, variant string, booking_date date, contamination_flag string",
    )
    paid = spark.createDataFrame([(1, dt.date(2026, m, 1)) for m in (3, 4, 5, 6)] + [(3, dt.date(2026, 5, 1))], "person_id long, active_month date")
    rows = deepdive.cohort_retention_matrix(stages, paid, "2026-05-31", horizon=3).collect()
    assert {(r.booking_month.month, r.month_offset): (r.observable, r.retained) for r in rows} == {
        (3, 0): (2, 1), (3, 1): (2, 1), (3, 2): (2, 1), (3, 3): (0, 0), (4, 0): (1, 0), (4, 1): (1, 1), (4, 2): (0, 0), (4, 3): (0, 0),
    }
