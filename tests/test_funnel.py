"""Eligibility, funnel, identity and retention rules on hand-built raw rows.

One experiment runs from 2024-01-10 to 2024-01-20. Every person below
exercises one rule or one date boundary, so a failure names the rule.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from splitlens.operators import assignments, deepdive, funnel
from splitlens.plans import jobs
from splitlens.sources import schemas, sinks
from splitlens.sources.raw import RawSources

EXP = "exp"
START, END = dt.date(2024, 1, 10), dt.date(2024, 1, 20)
UTC = dt.timezone.utc


def at(day: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def jan(d: int) -> dt.date:
    return dt.date(2024, 1, d)


# person -> (exposure day, user type, [(kind, day, mrr)])
PEOPLE = {
    1: (jan(10), "web", []),  # exposed on the start date
    2: (jan(20), "web", []),  # exposed on the end date
    3: (jan(21), "web", []),  # exposed a day after the end
    4: (jan(12), "web", [("conversion", jan(5), None)]),  # converted before the start
    5: (jan(15), "web", [("conversion", jan(12), None), ("activation", jan(16), None)]),  # converted before exposure
    6: (jan(12), "web", [("activation", jan(12), None)]),  # activated on the exposure date
    7: (jan(12), "web", [("activation", jan(11), None)]),  # activated a day before exposure
    8: (jan(12), "web", [("activation", jan(11), None), ("activation", jan(14), None)]),
    9: (jan(12), "hybrid", [("activation", jan(12) - dt.timedelta(days=90), None)]),
    10: (jan(12), "hybrid", [("activation", jan(12) - dt.timedelta(days=91), None)]),
    11: (jan(12), "web", [("activation", jan(12), None), ("conversion", jan(19), None)]),
    12: (jan(12), "web", [("activation", jan(12), None), ("conversion", jan(20), None)]),
    13: (jan(12), "web", [("conversion", jan(14), None)]),  # conversion without activation
    14: (jan(12), "web", [("activation", jan(12), None), ("conversion", jan(14), None), ("booking", jan(13), 50.0)]),
    15: (jan(12), "web", [("activation", jan(12), None), ("conversion", jan(14), None), ("booking", jan(15), 0.0)]),
    16: (jan(12), "web", [("activation", jan(12), None), ("conversion", jan(14), None),
                          ("booking", jan(15), 30.0), ("booking", jan(17), 45.0)]),
}


def hit(hit_id: int, user_id: int, day: dt.date, variant: str = "control") -> tuple:
    ts = at(day)
    return (hit_id, ts, ts, user_id, hit_id, "exposure", EXP, variant, "/pricing", "mobile", "search", "EU", "ua")


@pytest.fixture(scope="module")
def sources(spark: SparkSession) -> RawSources:
    hits, finance, accounts = [], [], []
    fid = 0
    for person, (day, user_type, events) in PEOPLE.items():
        hits.append(hit(person, person, day, "control" if person % 2 else "treatment"))
        accounts.append((person, user_type, "EU", "Standard", "Small", jan(1), "none", False, False, at(jan(1))))
        for kind, when, mrr in events:
            fid += 1
            finance.append((fid, person, at(when), kind, mrr, "billing", at(when)))
    # Two logged ids of person 17 in one variant, and of person 18 in two variants.
    hits += [hit(101, 1701, jan(12)), hit(102, 1702, jan(13)), hit(103, 1801, jan(12)), hit(104, 1802, jan(13), "treatment")]
    links = [(1701, 17, "login", at(jan(1))), (1702, 17, "login", at(jan(1))),
             (1801, 18, "login", at(jan(1))), (1802, 18, "login", at(jan(1)))]
    # A re-delivered copy of a hit is identical and must count once.
    hits.append(hit(16, 16, jan(12), "treatment"))
    experiments = [(EXP, START, END, ["control", "treatment"], "growth", "made-up test", at(jan(1)))]
    return RawSources(
        web_hits=spark.createDataFrame(hits, schemas.WEB_HITS),
        id_links=spark.createDataFrame(links, schemas.ID_LINKS),
        experiments=spark.createDataFrame(experiments, schemas.EXPERIMENTS),
        finance_events=spark.createDataFrame(finance, schemas.FINANCE_EVENTS),
        accounts=spark.createDataFrame(accounts, schemas.ACCOUNTS),
    )


@pytest.fixture(scope="module")
def stages(sources):
    return funnel.outcome_stages(sources).cache()


@pytest.fixture(scope="module")
def by_person(stages):
    return {r.person_id: r for r in stages.collect()}


def test_window_and_prior_conversion(by_person):
    assert {1, 2, 5}.issubset(by_person)
    assert 3 not in by_person
    assert 4 not in by_person


def test_conversion_before_exposure_vetoes_activation(by_person):
    assert by_person[5].activation_date is None


@pytest.mark.parametrize(
    "person, expected",
    [(6, jan(12)), (7, None), (8, jan(14)), (9, jan(12) - dt.timedelta(days=90)), (10, None)],
    ids=["on-exposure", "day-before", "before-and-after", "hybrid-90", "hybrid-91"],
)
def test_activation(by_person, person, expected):
    assert by_person[person].activation_date == expected


@pytest.mark.parametrize(
    "person, expected", [(11, jan(19)), (12, None), (13, None)], ids=["day-before-end", "on-end", "no-activation"]
)
def test_conversion(by_person, person, expected):
    assert by_person[person].conversion_date == expected


def test_booking_needs_positive_mrr_after_conversion(by_person):
    for person in (14, 15):
        r = by_person[person]
        assert r.conversion_date == jan(14)
        assert (r.booking_date, r.nb_mrr, r.total_revenue) == (None, 0.0, 0.0)


def test_first_booking_sets_mrr_and_all_bookings_count_in_revenue(by_person):
    r = by_person[16]
    assert (r.booking_date, r.nb_mrr, r.total_revenue) == (jan(15), 30.0, 75.0)


def test_curated_flags(stages):
    got = {r.person_id: r for r in funnel.curated_from_stages(stages).collect()}
    assert (got[16].is_activated, got[16].is_converted, got[16].new_booking_flag) == (True, True, True)
    assert (got[13].is_activated, got[13].is_converted, got[13].new_booking_flag) == (False, False, False)


def test_rank_and_contamination(sources):
    rows = {r.user_id: r for r in assignments.assignments(sources.web_hits, sources.id_links).collect()}
    assert (rows[1701].duplication_rank, rows[1702].duplication_rank) == (1, 2)
    assert rows[1701].contamination_flag == rows[1702].contamination_flag == "Not Contaminated"
    assert rows[1801].contamination_flag == rows[1802].contamination_flag == "Contaminated"
    assert {rows[1801].person_id, rows[1802].person_id} == {18}
    assert rows[16].exposures == 1


def test_step_funnel(spark, stages):
    steps = [
        (1, 6, at(jan(13)), "onboarding", "complete"),  # a completion with no start
        (2, 6, at(jan(14)), "checkout", "start"),
        (3, 6, at(jan(13)), "checkout", "complete"),  # completion only before the start
    ]
    out = funnel.step_funnel(stages, spark.createDataFrame(steps, schemas.STEP_EVENTS))
    got = {(r.person_id, r.step): r for r in out.filter("person_id = 6").collect()}
    assert (got[(6, "onboarding")].start_date, got[(6, "onboarding")].complete_date) == (None, jan(13))
    assert (got[(6, "checkout")].start_date, got[(6, "checkout")].complete_date) == (jan(14), None)


def test_retention_waits_for_complete_months(spark, stages):
    subs = spark.createDataFrame(
        [(16, dt.date(2024, 2, 1), "pro", 30.0), (16, dt.date(2024, 3, 1), "pro", 30.0)], schemas.SUBSCRIPTIONS
    )
    as_of = "2024-02-29"
    flags = {r.person_id: r for r in deepdive.retention_flags(stages, subs, as_of).collect()}
    assert (flags[16].m1_retained, flags[16].m2_retained) == (True, None)
    assert (flags[11].m1_retained, flags[11].m2_retained) == (None, None)
    curve = {r.month_offset: r for r in deepdive.retention_curve(stages, subs, as_of, horizon=2).collect()}
    assert (curve[1].observable, curve[1].retained, curve[1].retention_rate) == (1, 1, 1.0)
    assert (curve[2].observable, curve[2].retained, curve[2].retention_rate) == (0, 0, None)


def test_funnel_counts_never_rise(stages):
    rows = funnel.funnel_stage_counts(funnel.curated_from_stages(stages)).collect()
    assert rows
    for r in rows:
        d = r.asDict()
        stages_in_order = [v for k, v in d.items() if isinstance(v, int) and not isinstance(v, bool)]
        assert stages_in_order == sorted(stages_in_order, reverse=True)


def test_stages_do_not_depend_on_input_partitioning(sources, stages):
    from helpers import assert_rows_match

    shuffled = sources.replace(
        web_hits=sources.web_hits.repartition(5),
        finance_events=sources.finance_events.repartition(3, "finance_id"),
        id_links=sources.id_links.repartition(2),
    )
    again = funnel.outcome_stages(shuffled)
    assert again.columns == stages.columns
    assert_rows_match(again, stages.collect())


def test_refresh_empties_an_experiment_that_loses_all_its_visitors(spark, sources, scratch):
    path = f"{scratch}/refresh-{uuid.uuid4().hex[:8]}"
    sinks.publish_by_experiment(funnel.curated_outcomes(sources), path, replace_all=True)
    early = [(900 + p, p, at(jan(2)), "conversion", None, "billing", at(jan(25))) for p in [*PEOPLE, 17, 18]]
    late = spark.createDataFrame(early, schemas.FINANCE_EVENTS)
    full = sources.replace(finance_events=sources.finance_events.unionByName(late))
    for _ in range(2):
        refreshed = jobs.incremental_outcomes_refresh(full, sources.web_hits.limit(0), late, path)
        assert refreshed.count() == 0


def test_refresh_finds_touched_experiments_without_earlier_web_hits(spark, sources):
    known = [("a", 1, 1), ("b", 2, 20), ("c", 3, 3), ("d", 40, 40)]
    published = spark.createDataFrame(known, "experiment_name string, person_id long, user_id long")
    links = spark.createDataFrame([(40, 4, "login", at(jan(1)))], schemas.ID_LINKS)  # linked after publishing
    late = [(950 + p, p, at(jan(2)), "conversion", None, "billing", at(jan(25))) for p in (1, 4, 99)]
    late = spark.createDataFrame(late, schemas.FINANCE_EVENTS)
    found = jobs.affected_experiments(published, links, sources.web_hits.limit(0), late)
    assert {r.experiment_name for r in found.collect()} == {"a", "d"}
    found = jobs.affected_experiments(published, links, sources.web_hits, late.limit(0))
    assert {r.experiment_name for r in found.collect()} == {EXP}


def test_refresh_restores_an_experiment_whose_folder_is_missing(spark, sources, scratch):
    from helpers import assert_rows_match

    def named(table, name="50% off: a/b"):
        return table.withColumn("experiment_name", F.when(F.col("experiment_name") == EXP, name).otherwise(F.col("experiment_name")))

    sources = sources.replace(web_hits=named(sources.web_hits), experiments=named(sources.experiments))
    path = f"{scratch}/refresh-{uuid.uuid4().hex[:8]}"
    expected = funnel.curated_outcomes(sources)
    other = expected.withColumn("experiment_name", F.lit("finished"))
    sinks.publish_by_experiment(other, path, replace_all=True)  # as if a stop had left only this one
    nothing_new = (sources.web_hits.limit(0), sources.finance_events.limit(0))
    restored = jobs.incremental_outcomes_refresh(sources, *nothing_new, path)
    assert_rows_match(restored, expected.union(other).collect())
    assert sinks.published_experiments(restored) == {"finished", "50% off: a/b"}
