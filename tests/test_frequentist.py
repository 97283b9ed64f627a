"""Cohort, rollups and the frequentist readout on small hand-built cohorts.

The known answers come from the textbook formulas worked by hand for the
cohort below; the edge cases pin down how nulls, repeated rows and
degenerate arms are treated.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame, SparkSession

from splitlens.operators import aggregate, bayesian, cohort, compare, frequentist
from splitlens.sources import schemas

DAY = dt.date(2025, 1, 2)
CLEAN = "Not Contaminated"
DIRTY = "Contaminated"


def row(user, variant, act=0, conv=0, mrr=0.0, *, exp="cta_test", elig=1, flag=CLEAN, rank=1,
        region="NA", package="Standard", size="Small", device="mobile", revenue=None):
    """One staging row; ``conv`` also sets the new-booking flag, revenue defaults to the MRR."""
    return (
        user, exp, variant, DAY, region, device, package, size,
        elig, act, conv, conv, mrr, mrr if revenue is None else revenue, flag, rank,
    )


def known_cohort() -> list[tuple]:
    """Ten clean control users (7 activated, one booking of 30) and eight clean
    treatment users (4 activated, bookings of 28, 32 and 65), plus one
    contaminated rank-2 row per arm that must not be counted."""
    control = [row(u, "control", act=int(u <= 7), conv=int(u == 1), mrr=30.0 if u == 1 else 0.0,
                   region=("NA", "EU", "APAC")[u % 3]) for u in range(1, 11)]
    booked = {11: 28.0, 12: 32.0, 13: 65.0}
    treatment = [row(u, "treatment", act=int(u <= 14), conv=int(u in booked), mrr=booked.get(u, 0.0),
                     package=("Essential", "Premium")[u % 2]) for u in range(11, 19)]
    dirty = [
        row(19, "control", act=1, conv=1, mrr=500.0, flag=DIRTY, rank=2),
        row(20, "treatment", act=1, conv=1, mrr=900.0, flag=DIRTY, rank=2),
    ]
    return control + treatment + dirty


def staging(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.STAGING)


def clean(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return cohort.clean_cohort(cohort.typed_outcomes(staging(spark, rows)))


def report(spark: SparkSession, rows: list[tuple]) -> dict:
    out = frequentist.frequentist_report(clean(spark, rows)).collect()
    return {(r.experiment_name, r.variant, r.metric): r for r in out}


def test_known_answers(spark):
    got = report(spark, known_cohort())
    assert set(got) == {
        ("cta_test", "treatment", m)
        for m in ("activation_rate", "conversion_rate", "new_booking_rate", "average_nb_mrr_per_user")
    }
    act = got[("cta_test", "treatment", "activation_rate")]
    assert (act.control_rate, act.treatment_rate) == pytest.approx((0.7, 0.5))
    assert act.lift == pytest.approx(-0.285714, abs=1e-6)
    assert act.statistic == pytest.approx(-0.864900, abs=1e-6)
    assert act.p_value == pytest.approx(0.387094, abs=1e-6)
    for metric in ("conversion_rate", "new_booking_rate"):
        r = got[("cta_test", "treatment", metric)]
        assert (r.control_rate, r.treatment_rate) == pytest.approx((0.1, 0.375))
        assert r.lift == pytest.approx(2.75, abs=1e-9)
        assert r.statistic == pytest.approx(1.394505, abs=1e-6)
        assert r.p_value == pytest.approx(0.163165, abs=1e-6)
        assert r.test == frequentist.Z_TEST
    welch = got[("cta_test", "treatment", "average_nb_mrr_per_user")]
    assert welch.test == frequentist.WELCH_TEST
    assert (welch.control_mean, welch.treatment_mean, welch.diff) == pytest.approx((3.0, 15.625, 12.625))
    assert welch.statistic == pytest.approx(1.395433, abs=1e-6)
    assert welch.p_value == pytest.approx(0.197349, abs=1e-6)


def test_welch_degrees_of_freedom(spark):
    pairs = frequentist.summary_pairs(clean(spark, known_cohort()))
    (r,) = frequentist.welch_ttest(pairs).collect()
    assert r.df == pytest.approx(8.732638, abs=1e-6)


def test_variant_summary_known_totals(spark):
    got = {r.variant: r for r in aggregate.variant_summary(clean(spark, known_cohort())).collect()}
    c, t = got["control"], got["treatment"]
    assert (c.users, c.activations, c.conversions, c.new_bookings) == (10, 7, 1, 1)
    assert (t.users, t.activations, t.conversions, t.new_bookings) == (8, 4, 3, 3)
    assert c.sd_nb_mrr == pytest.approx(9.486833, abs=1e-6)
    assert t.sd_nb_mrr == pytest.approx(24.142065, abs=1e-6)
    assert (c.total_new_mrr, t.total_new_mrr) == (30.0, 125.0)


def test_segments_sum_to_variant_totals(spark):
    """Each user sits in one segment here, so re-summing segments gives the variant totals."""
    df = clean(spark, known_cohort())
    rolled = {r.variant: r for r in aggregate.rollup_from_segments(aggregate.segment_aggregate(df)).collect()}
    direct = {r.variant: r for r in aggregate.variant_summary(df).collect()}
    for v in ("control", "treatment"):
        for c in ("users", "activations", "conversions", "new_bookings", "total_new_mrr", "total_revenue"):
            assert rolled[v][c] == direct[v][c]


@pytest.mark.parametrize(
    "dirty",
    [
        dict(elig=0),
        dict(flag=DIRTY),
        dict(rank=2),
        dict(elig=None),
        dict(flag=None),
        dict(rank=None),
        dict(flag="not contaminated"),
    ],
    ids=["ineligible", "contaminated", "rank2", "null-eligible", "null-flag", "null-rank", "flag-case"],
)
def test_clean_cohort_drops_each_dirty_row(spark, dirty):
    rows = [row(1, "control", act=1), row(2, "control", act=1, **dirty)]
    assert [r.user_id for r in clean(spark, rows).collect()] == [1]


def test_flag_value_two_is_true_and_counted_once(spark):
    rows = [row(1, "control", act=2), row(2, "control", act=0)]
    (r,) = aggregate.variant_counts(clean(spark, rows)).collect()
    assert (r.users, r.activations) == (2, 1)


def test_repeated_user_counts_once_as_user_but_twice_as_activation(spark):
    rows = [row(1, "control", act=1), row(1, "control", act=1)]
    (r,) = aggregate.variant_counts(clean(spark, rows)).collect()
    assert (r.users, r.activations) == (1, 2)


def test_null_amount_is_skipped_by_mean_but_counted_in_size(spark):
    rows = [row(1, "control", mrr=10.0), row(2, "control", mrr=20.0), row(3, "control", mrr=None)]
    (r,) = aggregate.variant_summary(clean(spark, rows)).collect()
    assert (r.avg_nb_mrr, r.n_nb_mrr, r.total_new_mrr) == (15.0, 3, 30.0)


def test_all_null_amounts(spark):
    rows = [row(1, "control", mrr=5.0), row(2, "control", mrr=7.0),
            row(3, "treatment", mrr=None), row(4, "treatment", mrr=None)]
    df = clean(spark, rows)
    seg = {r.variant: r for r in aggregate.segment_aggregate(df).collect()}
    assert seg["treatment"].total_new_mrr is None
    summary = {r.variant: r for r in aggregate.variant_summary(df).collect()}
    assert summary["treatment"].total_new_mrr == 0.0
    welch = report(spark, rows)[("cta_test", "treatment", "average_nb_mrr_per_user")]
    assert welch.statistic is None and welch.p_value is None


def test_null_variant_kept_by_segments_only(spark):
    rows = [row(1, "control", act=1), row(2, None, act=1)]
    df = clean(spark, rows)
    assert {r.variant for r in aggregate.segment_aggregate(df).collect()} == {"control", None}
    assert {r.variant for r in aggregate.variant_summary(df).collect()} == {"control"}
    assert {r.variant for r in aggregate.variant_counts(df).collect()} == {"control"}


@pytest.mark.parametrize("converted", [0, 1], ids=["nobody", "everybody"])
def test_undefined_z_row_is_omitted_but_posterior_row_stays(spark, converted):
    rows = [row(u, v, act=u % 2, conv=converted, mrr=float(u)) for u, v in
            [(1, "control"), (2, "control"), (3, "control"), (4, "treatment"), (5, "treatment"), (6, "treatment")]]
    got = report(spark, rows)
    assert ("cta_test", "treatment", "conversion_rate") not in got
    assert ("cta_test", "treatment", "activation_rate") in got
    posterior = bayesian.bayesian_report(frequentist.count_pairs(clean(spark, rows)), n_draws=2000).collect()
    assert {r.metric for r in posterior} == {"activation_rate", "conversion_rate", "new_booking_rate"}


def test_welch_omitted_for_one_user_arm(spark):
    rows = [row(1, "control", mrr=1.0), row(2, "control", mrr=3.0), row(3, "treatment", mrr=4.0)]
    assert ("cta_test", "treatment", "average_nb_mrr_per_user") not in report(spark, rows)


def test_welch_omitted_for_constant_arms(spark):
    rows = [row(1, "control", mrr=2.0), row(2, "control", mrr=2.0),
            row(3, "treatment", mrr=5.0), row(4, "treatment", mrr=5.0)]
    assert ("cta_test", "treatment", "average_nb_mrr_per_user") not in report(spark, rows)


def test_zero_control_successes_gives_null_lift(spark):
    rows = [row(1, "control"), row(2, "control"), row(3, "treatment", conv=1), row(4, "treatment")]
    r = report(spark, rows)[("cta_test", "treatment", "conversion_rate")]
    assert r.lift is None and r.statistic is not None


def test_control_only_gives_no_rows_with_full_schema(spark):
    out = frequentist.frequentist_report(clean(spark, [row(1, "control", act=1), row(2, "control")]))
    assert out.columns == list(frequentist.REPORT_COLUMNS)
    assert out.count() == 0


def test_missing_control_is_listed_and_named_experiment_raises(spark):
    rows = [row(1, "control", act=1), row(2, "treatment"),
            row(3, "Control", exp="no_control"), row(4, "treatment", exp="no_control")]
    df = clean(spark, rows)
    counts = aggregate.variant_counts(df)
    assert [r.experiment_name for r in compare.missing_control_experiments(counts).collect()] == ["no_control"]
    with pytest.raises(ValueError):
        compare.require_control(counts, "no_control")
    compare.require_control(counts, "cta_test")
    with pytest.raises(ValueError):
        cohort.experiment_cohort(cohort.typed_outcomes(staging(spark, rows)), "unknown_test")
    # A variant spelt Control is its own treatment, never the control.
    assert {r.experiment_name for r in frequentist.frequentist_report(df).collect()} == {"cta_test"}


def test_far_tail_p_value(spark):
    """z = 10 keeps its tiny two-sided p-value instead of rounding to zero."""
    from pyspark.sql import functions as F

    from splitlens.functions import stats

    (r,) = spark.range(1).select(stats.normal_two_sided_p(F.lit(10.0)).alias("p")).collect()
    assert r.p == pytest.approx(1.523970e-23, rel=1e-5)


def test_swapping_arms_negates_statistic_and_keeps_p_value(spark):
    rows = known_cohort()
    swap = {"control": "treatment", "treatment": "control"}
    swapped = [(r[0], r[1], swap[r[2]], *r[3:]) for r in rows]
    a, b = report(spark, rows), report(spark, swapped)
    for key, r in a.items():
        s = b[key]
        assert s.statistic == pytest.approx(-r.statistic, abs=1e-12)
        assert s.p_value == pytest.approx(r.p_value, abs=1e-12)


def test_result_does_not_depend_on_partitioning(spark):
    one = report(spark, known_cohort())
    many = frequentist.frequentist_report(clean(spark, known_cohort()).repartition(7, "user_id")).collect()
    assert {(r.experiment_name, r.variant, r.metric): r for r in many} == one


def test_informative_prior_with_no_successes(spark):
    """With Beta(0.5, 0.5) and no successes among many users the posterior means sit near zero."""
    rows = [row(u, "control" if u % 2 else "treatment") for u in range(1, 401)]
    out = bayesian.bayesian_report(frequentist.count_pairs(clean(spark, rows)), 0.5, 0.5, n_draws=20_000).collect()
    for r in out:
        assert (r.prior_a, r.prior_b) == (0.5, 0.5)
        assert r.posterior_mean_control == pytest.approx(0.5 / 201.0, abs=0.001)
        assert r.posterior_mean_treatment == pytest.approx(0.5 / 201.0, abs=0.001)


def test_bayesian_mean_difference_known_answer(spark):
    """Flat-prior normal posterior of the MRR difference: N(m_t - m_c, s_c^2/n_c + s_t^2/n_t)."""
    import math

    pairs = frequentist.summary_pairs(clean(spark, known_cohort()))
    (r,) = bayesian.bayesian_mean_difference(pairs).collect()
    sd = math.sqrt(9.486833**2 / 10 + 24.142065**2 / 8)
    assert r.posterior_mean_diff == pytest.approx(12.625)
    assert r.diff_ci_low == pytest.approx(12.625 - 1.959964 * sd, abs=1e-4)
    assert r.diff_ci_high == pytest.approx(12.625 + 1.959964 * sd, abs=1e-4)
    assert r.prob_diff_positive == pytest.approx(0.5 * (1 + math.erf(12.625 / sd / math.sqrt(2))), abs=1e-6)
