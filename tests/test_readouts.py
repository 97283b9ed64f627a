"""Readouts on hand-built persons, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from splitlens.operators import attribution, interactions, monitoring, revenue_impact, usage_adjustment

CLEAN = "Not Contaminated"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text + "+00:00")


def test_revenue_adds_up_from_the_month_of_exposure_and_waits_for_its_end(spark):
    persons = [(1, "control", "2026-08-20"), (2, "control", "2026-09-02"), (3, "t", "2026-08-31"), (4, "t", "2026-08-01"), (5, "Control", "2026-08-01")]
    outcomes = spark.createDataFrame(
        [("e", v, p, day(d), CLEAN) for p, v, d in persons] + [("e", "t", 9, day("2026-08-01"), "Contaminated")],
        "experiment_name string, variant string, person_id long, first_exposure_date date, contamination_flag string",
    )
    paid = [(1, "2026-08-01", 10.0), (2, "2026-10-01", 5.0), (3, "2026-07-01", 99.0), (3, "2026-08-01", 20.0), (3, "2026-08-01", 20.0), (4, "2026-09-01", 7.0), (9, "2026-08-01", 1e6)]
    subscriptions = spark.createDataFrame([(p, day(m), x) for p, m, x in paid], "person_id long, active_month date, mrr double")
    rows = {(r.variant, r.month_offset): r for r in revenue_impact.revenue_impact(outcomes, subscriptions, "2026-10-31").collect()}
    assert sorted(rows) == [("Control", 0), ("Control", 1), ("Control", 2), ("t", 0), ("t", 1), ("t", 2)]
    first, last = rows["t", 0], rows["t", 2]
    assert (first.control_persons, first.persons, first.control_mean_revenue, first.mean_revenue) == (2, 2, 5.0, 20.0)
    assert first.incremental_revenue == 30.0
    assert first.incremental_high == pytest.approx((15 + 1.959964 * math.sqrt(50 / 2 + 800 / 2)) * 2)
    # Two months after September is not over yet, so only one control person is left and no interval.
    assert (last.control_persons, last.mean_revenue, last.incremental_revenue, last.incremental_low) == (1, 23.5, 27.0, None)


def test_monitoring_never_takes_evidence_back(spark):
    schema = "experiment_name string, variant string, exposure_date date, conversion_date date, contamination_flag string"
    start = day("2026-01-01")
    people = [("e", "control", start, None, CLEAN)] * 500 + [("e", "t", start + dt.timedelta(1), start + dt.timedelta(3), CLEAN)] * 100
    people += [("e", "t", start + dt.timedelta(5), None, CLEAN)] * 400 + [("alone", "t", start, None, CLEAN)]
    rows = monitoring.sequential_monitoring(spark.createDataFrame(people, schema)).orderBy("day").collect()
    assert [(r.day.day, r.control_visitors, r.visitors, r.control_conversions, r.conversions, r.diff) for r in rows] == [
        (1, 500, 0, 0, 0, None), (2, 500, 100, 0, 0, 0.0), (4, 500, 100, 0, 100, 1.0), (6, 500, 500, 0, 100, 0.2),
    ]
    variance, effect = (1 / 6) * (5 / 6) * (1 / 500 + 1 / 100), 0.02**2
    evidence = math.sqrt(variance / (variance + effect)) * math.exp(effect / (2 * variance * (variance + effect)))
    assert [r.p_value for r in rows[:2]] == [1.0, 1.0]
    assert rows[2].p_value == pytest.approx(1 / evidence)
    assert rows[3].p_value <= rows[2].p_value


def test_usage_that_explains_the_metric_leaves_only_the_effect(spark):
    """Booked money is 3 per earlier event, plus 10 for treatment."""
    used = {1: 0, 2: 2, 3: 4, 4: 1, 5: 3, 6: 8}
    rows = [("e", "t" if p > 3 else "control", p, day("2026-03-31"), True, False, False, 3.0 * n + 10 * (p > 3), CLEAN) for p, n in used.items()]
    outcomes = spark.createDataFrame(
        rows,
        "experiment_name string, variant string, person_id long, first_exposure_date date, is_activated boolean, "
        "is_converted boolean, new_booking_flag boolean, nb_mrr double, contamination_flag string",
    )
    events = [(p, ts("2026-03-01 00:00:00")) for p, n in used.items() for _ in range(n)]
    events += [(p, ts(t)) for p in used for t in ("2026-03-31 00:00:00", "2026-02-28 23:59:59")]  # just outside the window
    usage = spark.createDataFrame(events, "person_id long, event_ts timestamp")
    assert {r.person_id: r.usage for r in usage_adjustment.earlier_usage(outcomes, usage).collect()} == used
    found = {r.metric: r for r in usage_adjustment.usage_adjusted_report(outcomes, usage).collect()}
    money = found["average_nb_mrr_per_user"]
    x, y = list(used.values()), [r[7] for r in rows]
    slope = sum((a - 3) * (b - sum(y) / 6) for a, b in zip(x, y)) / sum((a - 3) ** 2 for a in x)
    assert money.diff == pytest.approx(16) and money.slope == pytest.approx(slope)
    assert money.adjusted_diff == pytest.approx(16 - 2 * slope)
    assert money.adjusted_std_error < money.std_error
    assert (found["activation_rate"].diff, found["activation_rate"].std_error) == (0, 0)
    unused = usage_adjustment.usage_adjusted_report(outcomes, usage.limit(0)).collect()
    assert all(r.slope == 0 and r.adjusted_diff == r.diff for r in unused)


def test_interactions_compare_lifts_with_and_without_the_other_treatment(spark):
    shares = {("t", "t"): 3, ("control", "t"): 1, ("t", "control"): 2, ("control", "control"): 1}  # converted of four
    rows = []
    for g, ((own, other), converted) in enumerate(shares.items()):
        for k in range(4):
            rows += [("a", own, 10 * g + k, k < converted, CLEAN), ("b", other, 10 * g + k, False, CLEAN)]
    rows += [("a", "t", 99, True, CLEAN), ("c", "t", 0, True, CLEAN)]  # alone, and a group without controls
    table = spark.createDataFrame(rows, "experiment_name string, variant string, person_id long, is_converted boolean, contamination_flag string")
    found = {(r.experiment_name, r.other_experiment): r for r in interactions.experiment_interactions(table).collect()}
    assert set(found) == {("a", "b"), ("b", "a"), ("a", "c"), ("c", "a"), ("b", "c"), ("c", "b")}
    row = found["a", "b"]
    assert (row.persons, row.lift_with_other, row.lift_without_other, row.interaction) == (16, 0.5, 0.25, 0.25)
    assert row.std_error == pytest.approx(math.sqrt((3 / 16 * 3 + 1 / 4) / 4))
    assert (found["b", "a"].persons, found["b", "a"].interaction) == (16, 0)
    assert (found["a", "c"].persons, found["a", "c"].lift_with_other, found["a", "c"].std_error) == (1, None, None)


def test_bookings_go_to_the_latest_source_under_any_id_of_the_person(spark):
    links = spark.createDataFrame([(11, 1), (11, 1), (12, 1), (3, 4)], "user_id long, person_id long")
    hits = spark.createDataFrame(
        [
            (1, ts("2026-01-01 10:00:00"), 1, "email"),
            (2, ts("2026-01-05 10:00:00"), 11, "ads"),
            (2, ts("2026-01-05 10:00:00"), 11, "ads"),
            (3, ts("2026-01-05 10:00:00"), 12, "search"),
            (4, ts("2026-01-05 10:00:01"), 12, "too late"),
            (5, ts("2026-01-05 09:59:00"), 12, None),
            (6, ts("2026-01-01 00:00:00"), 3, "of person 4"),
        ],
        "hit_id long, ts timestamp, user_id long, traffic_source string",
    )
    booked = [
        (1, 1, "2026-01-05 10:00:00", 10.0), (1, 1, "2026-01-05 10:00:00", 10.0), (2, 1, "2026-01-04 23:00:00", 5.0),
        (3, 3, "2026-02-01 00:00:00", 7.0), (4, 4, "2026-01-31 23:59:59", 2.0), (5, 1, "2026-01-06 00:00:00", -3.0),
        (6, 1, "2026-01-06 00:00:00", math.inf), (7, 1, "2026-01-06 00:00:00", math.nan),
    ]
    finance = spark.createDataFrame([(f, p, ts(t), "booking", m) for f, p, t, m in booked], "finance_id long, person_id long, event_ts timestamp, kind string, mrr double")
    found = attribution.booking_source_attribution(finance, hits, links).collect()
    january, february = day("2026-01-01"), day("2026-02-01")
    assert {tuple(r) for r in found} == {
        (january, "search", 1, 10.0), (january, "email", 1, 5.0), (january, "of person 4", 1, 2.0), (february, None, 1, 7.0),
    }
