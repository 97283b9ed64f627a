"""Whole readouts against statistics computed from the cohort in plain Python, and segments by hand."""

from __future__ import annotations

import math
import os
import statistics

import pytest
from helpers import duck_over

from splitlens.operators import deepdive
from splitlens.plans import raw_queries, reference_sql

RATES = {"activation_rate": "is_activated", "conversion_rate": "is_converted", "new_booking_rate": "new_booking_flag"}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def arms(folder):
    """Per experiment and variant, the uncontaminated persons' flags and new MRR."""
    con = duck_over(folder)
    sql = reference_sql.load("curated_outcomes")
    found: dict[tuple[str, str], list[tuple]] = {}
    wanted = "experiment_name, variant, is_activated, is_converted, new_booking_flag, nb_mrr"
    for name, variant, *values in con.execute(f"SELECT {wanted} FROM ({sql}) WHERE contamination_flag = 'Not Contaminated'").fetchall():
        found.setdefault((name, variant), []).append(tuple(values))
    con.close()
    return found


def _pairs(arms):
    return [(name, variant) for name, variant in arms if variant != "control" and (name, "control") in arms]


def test_frequentist_report_from_raw_sources(spark, folder, arms):
    got = {(r.experiment_name, r.variant, r.metric): r for r in raw_queries.frequentist_report_from_raw(spark, folder).collect()}
    checked = 0
    for name, variant in _pairs(arms):
        control, treatment = arms[name, "control"], arms[name, variant]
        n_c, n_t = len(control), len(treatment)
        for i, metric in enumerate(RATES):
            x_c, x_t = sum(p[i] for p in control), sum(p[i] for p in treatment)
            pooled = (x_c + x_t) / (n_c + n_t)
            row = got.pop((name, variant, metric), None)
            if pooled in (0, 1):
                assert row is None
                continue
            z = (x_t / n_t - x_c / n_c) / math.sqrt(pooled * (1 - pooled) * (1 / n_c + 1 / n_t))
            assert (row.statistic, row.p_value) == pytest.approx((z, math.erfc(abs(z) / math.sqrt(2))), rel=1e-9, abs=1e-12)
            checked += 1
        row = got.pop((name, variant, "average_nb_mrr_per_user"), None)
        money = [[p[3] for p in arm] for arm in (control, treatment)]
        if min(n_c, n_t) > 1 and any(len(set(m)) > 1 for m in money):
            t = (statistics.fmean(money[1]) - statistics.fmean(money[0])) / math.sqrt(sum(statistics.variance(m) / len(m) for m in money))
            assert row.statistic == pytest.approx(t, rel=1e-9, abs=1e-12)
            checked += 1
    assert not got and checked > 20


def test_bayesian_report_from_raw_sources(spark, folder, arms):
    rows = raw_queries.bayesian_report_from_raw(spark, folder).collect()
    assert len(rows) == 3 * len(_pairs(arms))
    for row in rows:
        at = list(RATES).index(row.metric)
        for variant, mean in (("control", row.posterior_mean_control), (row.variant, row.posterior_mean_treatment)):
            persons = arms[row.experiment_name, variant]
            exact = (1 + sum(p[at] for p in persons)) / (2 + len(persons))
            # The report averages 50,000 draws; 6 standard errors.
            assert mean == pytest.approx(exact, abs=6 * math.sqrt(exact * (1 - exact) / (3 + len(persons)) / 50_000))


def test_segments_of_the_deep_dive_table(spark):
    """Four control and two treatment persons; one is contaminated, and logins split them into bands."""
    rows = [
        ("control", 1, True, 10.0, 0, "Not Contaminated"), ("control", 2, False, 0.0, 0, "Not Contaminated"),
        ("control", 3, True, 6.0, 4, "Not Contaminated"), ("control", 4, True, 99.0, 0, "Contaminated"),
        ("t", 5, True, 20.0, 0, "Not Contaminated"), ("t", 6, False, 0.0, 5, "Not Contaminated"),
    ]
    table = spark.createDataFrame(
        [("e", *r, "0-30", "new", None) for r in rows],
        "experiment_name string, variant string, user_id long, is_converted boolean, nb_mrr double, logins long, "
        "contamination_flag string, tenure_band string, customer_status string, promo_type string",
    )
    found = {(r.dimension, r.segment): r for r in deepdive.details_segment_performance(table).collect()}
    assert ("usage_band", "light") not in found and ("usage_band", "heavy") not in found  # one arm only
    none = found["usage_band", "none"]
    assert (none.control_users, none.users, none.control_conversion_rate, none.conversion_rate, none.conversion_lift, none.nb_mrr_diff) == (2, 1, 0.5, 1.0, 1.0, 15.0)
    whole = found["tenure_band", "0-30"]
    assert (whole.control_users, whole.users, whole.conversion_rate, whole.mean_nb_mrr) == (3, 2, 0.5, 10.0)
    assert whole.control_conversion_rate == pytest.approx(2 / 3)
    assert not any(dimension == "promo_type" for dimension, _ in found)
