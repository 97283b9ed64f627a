"""Monte Carlo posterior comparisons against the exact Beta posteriors.

The exact values are closed forms where they exist (posterior means and, for
integer shapes, ``P(theta_t > theta_c)``) and a large independent NumPy sample
otherwise (percentiles of the difference and of the relative lift).
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import SparkSession

from splitlens.operators import bayesian
from splitlens.plans import staging_queries

SHAPES_SCHEMA = "experiment_name string, variant string, metric string, a_c double, b_c double, a_t double, b_t double"

# Shapes chosen to cover ordinary counts, zero successes in control, an arm
# with no users (the flat prior itself), lopsided arms and an invalid shape
# (more successes than trials).
SHAPES = [
    ("exp_a", "t1", "activation_rate", 31.0, 71.0, 41.0, 61.0),
    ("exp_a", "t1", "conversion_rate", 1.0, 101.0, 4.0, 98.0),
    ("exp_a", "t2", "activation_rate", 31.0, 71.0, 1.0, 1.0),
    ("exp_b", "t1", "new_booking_rate", 3.0, 2.0, 250.0, 760.0),
    ("exp_b", "t1", "activation_rate", 6.0, -1.0, 3.0, 4.0),
]


def _lbeta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def exact_prob_greater(a_c: float, b_c: float, a_t: float, b_t: float) -> float:
    """Exact ``P(theta_t > theta_c)`` for independent Betas with integer ``a_t``."""
    total = 0.0
    for i in range(int(a_t)):
        total += math.exp(
            _lbeta(a_c + i, b_c + b_t) - math.log(b_t + i) - _lbeta(1 + i, b_t) - _lbeta(a_c, b_c)
        )
    return total


def brute_force(a_c: float, b_c: float, a_t: float, b_t: float, n: int = 2_000_000) -> dict[str, float]:
    rng = np.random.default_rng(20240607)
    theta_c = rng.beta(a_c, b_c, n)
    theta_t = rng.beta(a_t, b_t, n)
    delta = theta_t - theta_c
    keep = theta_c > 0
    rel = delta[keep] / theta_c[keep]
    return {
        "diff_ci_low": float(np.quantile(delta, 0.025)),
        "diff_ci_high": float(np.quantile(delta, 0.975)),
        "rel_lift_ci_low": float(np.quantile(rel, 0.025)),
        "rel_lift_ci_high": float(np.quantile(rel, 0.975)),
    }


@pytest.fixture(scope="module")
def comparison(spark: SparkSession):
    shapes = spark.createDataFrame(SHAPES, SHAPES_SCHEMA)
    rows = bayesian.posterior_comparison(shapes).collect()
    return {(r.experiment_name, r.variant, r.metric): r for r in rows}


def test_one_row_per_comparison(comparison):
    assert set(comparison) == {s[:3] for s in SHAPES}


def test_invalid_shape_gives_null_estimates(comparison):
    row = comparison[("exp_b", "t1", "activation_rate")]
    assert all(row[c] is None for c in row.asDict() if c not in ("experiment_name", "variant", "metric"))


@pytest.mark.parametrize("shape", [s for s in SHAPES if min(s[3:]) > 0], ids=lambda s: "-".join(s[:3]))
def test_matches_exact_posterior(comparison, shape):
    a_c, b_c, a_t, b_t = shape[3:]
    row = comparison[shape[:3]]
    mean_c, mean_t = a_c / (a_c + b_c), a_t / (a_t + b_t)
    assert row.posterior_mean_control == pytest.approx(mean_c, abs=0.005)
    assert row.posterior_mean_treatment == pytest.approx(mean_t, abs=0.005)
    assert row.posterior_mean_diff == pytest.approx(mean_t - mean_c, abs=0.005)
    assert row.prob_treatment_greater == pytest.approx(exact_prob_greater(a_c, b_c, a_t, b_t), abs=0.01)
    exact = brute_force(a_c, b_c, a_t, b_t)
    assert row.diff_ci_low == pytest.approx(exact["diff_ci_low"], abs=0.01)
    assert row.diff_ci_high == pytest.approx(exact["diff_ci_high"], abs=0.01)
    assert row.rel_lift_ci_low == pytest.approx(exact["rel_lift_ci_low"], rel=0.1, abs=0.01)
    assert row.rel_lift_ci_high == pytest.approx(exact["rel_lift_ci_high"], rel=0.1, abs=0.01)


def test_same_result_under_any_partitioning(spark: SparkSession, comparison):
    shapes = spark.createDataFrame(SHAPES, SHAPES_SCHEMA).repartition(5)
    again = {(r.experiment_name, r.variant, r.metric): r for r in bayesian.posterior_comparison(shapes).collect()}
    assert again == comparison


def test_swapping_arms_gives_the_complement(spark: SparkSession, comparison):
    swapped = [(e, v, m, a_t, b_t, a_c, b_c) for e, v, m, a_c, b_c, a_t, b_t in SHAPES if min(a_c, b_c, a_t, b_t) > 0]
    rows = bayesian.posterior_comparison(spark.createDataFrame(swapped, SHAPES_SCHEMA)).collect()
    for r in rows:
        p = comparison[(r.experiment_name, r.variant, r.metric)].prob_treatment_greater
        assert r.prob_treatment_greater == pytest.approx(1.0 - p, abs=0.01)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_over_tables_matches_exact_posterior(spark: SparkSession, data_root: str, folder: str):
    """The whole readout over the staging table: posteriors come from the
    (separately checked) conjugate update, the summaries must match them."""
    data_dir = os.path.join(data_root, folder)
    posteriors = {
        (r.experiment_name, r.variant, r.metric): (r.posterior_a, r.posterior_b)
        for r in staging_queries.beta_posterior(spark, data_dir).collect()
    }
    report = staging_queries.bayesian_report(spark, data_dir).collect()
    expected_keys = {
        (e, v, m)
        for (e, v, m) in posteriors
        if v != "control" and (e, "control", m) in posteriors
    }
    assert {(r.experiment_name, r.variant, r.metric) for r in report} == expected_keys
    for r in report:
        a_c, b_c = posteriors[(r.experiment_name, "control", r.metric)]
        a_t, b_t = posteriors[(r.experiment_name, r.variant, r.metric)]
        assert (r.prior_a, r.prior_b) == (1.0, 1.0)
        if min(a_c, b_c, a_t, b_t) <= 0:
            assert r.posterior_mean_diff is None and r.prob_treatment_greater is None
            continue
        assert r.posterior_mean_control == pytest.approx(a_c / (a_c + b_c), abs=0.005)
        assert r.posterior_mean_treatment == pytest.approx(a_t / (a_t + b_t), abs=0.005)
        assert r.prob_treatment_greater == pytest.approx(exact_prob_greater(a_c, b_c, a_t, b_t), abs=0.01)
