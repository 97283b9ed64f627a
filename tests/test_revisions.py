"""States of a readout against the whole funnel run over the rows known on that day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from splitlens.operators import funnel, revisions
from splitlens.sources.raw import RawSources


def _figures(curated, name: str) -> dict:
    clean = curated.filter((F.col("experiment_name") == name) & (F.col("contamination_flag") == "Not Contaminated"))
    flags = [F.count_if(c) for c in ("is_activated", "is_converted", "new_booking_flag")]
    rows = clean.groupBy("variant").agg(F.count("*"), *flags, F.sum("nb_mrr"), F.sum("total_revenue")).collect()
    return {r[0]: pytest.approx(tuple(r)[1:]) for r in rows}


def test_each_state_equals_the_funnel_over_the_rows_known_then(spark, data_root):
    sources = RawSources.load(spark, os.path.join(data_root, "odd"))
    found: dict = {}
    for row in revisions.readout_revisions(sources).collect():
        found.setdefault((row.experiment_name, row.weeks_after_end), {})[row.variant] = tuple(row)[3:]
    ends = {r.experiment_name: r.end_date for r in sources.experiments.collect()}
    states = [("pricing_table_annual", 0), ("pricing_table_annual", 2), (min(ends), 0), (max(ends), 8)]
    for name, week in states:
        day = dt.datetime.combine(ends[name] + dt.timedelta(1 + 7 * week), dt.time(), dt.timezone.utc)
        known = sources.replace(
            web_hits=sources.web_hits.filter(F.unix_micros("ingest_ts") < int(day.timestamp()) * 10**6),
            finance_events=sources.finance_events.filter(F.unix_micros("loaded_ts") < int(day.timestamp()) * 10**6),
        )
        assert found.get((name, week), {}) == _figures(funnel.curated_outcomes(known), name)
    assert found["pricing_table_annual", 0] != found["pricing_table_annual", 8]
