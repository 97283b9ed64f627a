"""Frequentist comparison of each treatment with its control.

Tests run on paired sufficient statistics (one row per treatment), so their
cost does not depend on the number of users. Tests are two-sided and signed
treatment minus control; undefined values are null rather than errors, so
one degenerate experiment cannot fail a job that covers all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.functions import stats
from splitlens.operators.aggregate import COUNT_COLUMNS, RATE_METRICS, variant_counts, variant_summary
from splitlens.operators.compare import pair_with_control

Z_TEST = "two-proportion z-test"
WELCH_TEST = "Welch two-sample t-test"
MEAN_METRIC = "average_nb_mrr_per_user"

SUMMARY_MEASURES = (*COUNT_COLUMNS, "avg_nb_mrr", "sd_nb_mrr", "n_nb_mrr")

REPORT_COLUMNS = (
    "experiment_name",
    "variant",
    "metric",
    "test",
    "control_rate",
    "treatment_rate",
    "lift",
    "statistic",
    "p_value",
    "control_mean",
    "treatment_mean",
    "diff",
)


def _d(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def rate_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per treatment and rate metric with ``x_c, n_c, x_t, n_t`` as doubles.

    ``pairs`` is the output of :func:`pair_with_control` over funnel counts.
    """
    keys = ["experiment_name", *by, "variant"]
    rows = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric"),
                _d(f"control_{successes}").alias("x_c"),
                _d("control_users").alias("n_c"),
                _d(successes).alias("x_t"),
                _d("users").alias("n_t"),
            )
            for metric, successes in RATE_METRICS
        ]
    )
    return pairs.select(*keys, F.inline(rows))


def lift_columns(x_c: Column, n_c: Column, x_t: Column, n_t: Column) -> dict[str, Column]:
    """Control rate, treatment rate and relative lift ``(p_t - p_c) / p_c`` as a fraction."""
    p_c = F.when(n_c != 0, x_c / n_c)
    p_t = F.when(n_t != 0, x_t / n_t)
    lift = F.when((x_c != 0) & (n_c != 0) & (n_t != 0), (p_t - p_c) / p_c)
    return {"control_rate": p_c, "treatment_rate": p_t, "lift": lift}


def ztest_columns(x_c: Column, n_c: Column, x_t: Column, n_t: Column) -> dict[str, Column]:
    """Pooled two-proportion z statistic and its two-sided normal p-value.

    Null when either arm is empty, the pooled rate is 0 or 1 (or outside
    [0, 1], which repeated rows can cause) or the standard error is 0.
    """
    pooled = F.try_divide(x_c + x_t, n_c + n_t)
    variance = pooled * (F.lit(1.0) - pooled) * (
        F.try_divide(F.lit(1.0), n_c) + F.try_divide(F.lit(1.0), n_t)
    )
    defined = (n_c > 0) & (n_t > 0) & (pooled > 0) & (pooled < 1) & (variance > 0)
    se = F.sqrt(F.when(defined, variance))
    z = F.when(defined, (x_t / n_t - x_c / n_c) / se)
    return {"statistic": z, "p_value": stats.normal_two_sided_p(z), "defined": F.coalesce(defined, F.lit(False))}


def welch_columns(
    m_c: Column, s_c: Column, n_c: Column, m_t: Column, s_t: Column, n_t: Column
) -> dict[str, Column]:
    """Welch t statistic, Welch-Satterthwaite degrees of freedom and two-sided p-value.

    With ``v = s^2 / n``: ``t = (m_t - m_c) / sqrt(v_c + v_t)`` and
    ``df = (v_c + v_t)^2 / (v_c^2 / (n_c - 1) + v_t^2 / (n_t - 1))``.
    Null when an arm has at most one row, a mean or deviation is null, or
    both variances are zero. Counts are doubles, so ``n^2 (n - 1)`` terms
    cannot overflow.
    """
    v_c = s_c * s_c / n_c
    v_t = s_t * s_t / n_t
    vs = v_c + v_t
    defined = (n_c > 1) & (n_t > 1) & (vs > 0) & m_c.isNotNull() & m_t.isNotNull()
    t = F.when(defined, (m_t - m_c) / F.sqrt(vs))
    dof = F.when(
        defined,
        F.try_divide(vs * vs, v_c * v_c / (n_c - F.lit(1.0)) + v_t * v_t / (n_t - F.lit(1.0))),
    )
    return {"statistic": t, "df": dof, "p_value": stats.student_two_sided_p(t, dof)}


def relative_lift(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Control rate, treatment rate and lift per treatment and rate metric."""
    keys = ["experiment_name", *by, "variant", "metric"]
    cols = lift_columns(F.col("x_c"), F.col("n_c"), F.col("x_t"), F.col("n_t"))
    return rates.select(*keys, *[c.alias(n) for n, c in cols.items()])


def two_proportion_ztest(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pooled two-proportion z-test per treatment and rate metric."""
    keys = ["experiment_name", *by, "variant", "metric"]
    cols = ztest_columns(F.col("x_c"), F.col("n_c"), F.col("x_t"), F.col("n_t"))
    return rates.select(*keys, cols["statistic"].alias("statistic"), cols["p_value"].alias("p_value"))


def _summary_arms() -> tuple[Column, ...]:
    return (
        _d("control_avg_nb_mrr"),
        _d("control_sd_nb_mrr"),
        _d("control_n_nb_mrr"),
        _d("avg_nb_mrr"),
        _d("sd_nb_mrr"),
        _d("n_nb_mrr"),
    )


def mean_difference(summary_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean new-booking MRR per user in control and treatment, and their difference."""
    keys = ["experiment_name", *by, "variant"]
    return summary_pairs.select(
        *keys,
        _d("control_avg_nb_mrr").alias("control_mean"),
        _d("avg_nb_mrr").alias("treatment_mean"),
        (_d("avg_nb_mrr") - _d("control_avg_nb_mrr")).alias("diff"),
    )


def welch_ttest(summary_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Welch two-sample t-test of mean new-booking MRR per user, per treatment."""
    keys = ["experiment_name", *by, "variant"]
    cols = welch_columns(*_summary_arms())
    return summary_pairs.select(*keys, *[c.alias(n) for n, c in cols.items()])


def summary_pairs(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Variant summaries of the clean cohort, each treatment paired with its control."""
    return pair_with_control(variant_summary(clean, by), SUMMARY_MEASURES, by)


def count_pairs(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Funnel counts of the clean cohort, each treatment paired with its control."""
    return pair_with_control(variant_counts(clean, by), COUNT_COLUMNS, by)


def frequentist_report(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Three z-tests and one Welch test per treatment, undefined tests left out.

    A rate row is dropped when its z-test is undefined. The Welch row is
    dropped when an arm has at most one row or both deviations are zero;
    when a deviation is null it stays with a null statistic. Experiments
    without a control give no rows. One pass over the paired summaries
    expands each treatment into its four candidate rows.
    """
    keys = ["experiment_name", *by, "variant"]
    pairs = summary_pairs(clean, by)
    null = F.lit(None).cast("double")
    candidates = []
    for metric, successes in RATE_METRICS:
        x_c, n_c = _d(f"control_{successes}"), _d("control_users")
        x_t, n_t = _d(successes), _d("users")
        lift = lift_columns(x_c, n_c, x_t, n_t)
        z = ztest_columns(x_c, n_c, x_t, n_t)
        candidates.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.lit(Z_TEST).alias("test"),
                lift["control_rate"].alias("control_rate"),
                lift["treatment_rate"].alias("treatment_rate"),
                lift["lift"].alias("lift"),
                z["statistic"].alias("statistic"),
                z["p_value"].alias("p_value"),
                null.alias("control_mean"),
                null.alias("treatment_mean"),
                null.alias("diff"),
                z["defined"].alias("keep"),
            )
        )
    m_c, s_c, n_c, m_t, s_t, n_t = _summary_arms()
    welch = welch_columns(m_c, s_c, n_c, m_t, s_t, n_t)
    both_constant = F.coalesce((s_c == 0) & (s_t == 0), F.lit(False))
    candidates.append(
        F.struct(
            F.lit(MEAN_METRIC).alias("metric"),
            F.lit(WELCH_TEST).alias("test"),
            null.alias("control_rate"),
            null.alias("treatment_rate"),
            null.alias("lift"),
            welch["statistic"].alias("statistic"),
            welch["p_value"].alias("p_value"),
            m_c.alias("control_mean"),
            m_t.alias("treatment_mean"),
            (m_t - m_c).alias("diff"),
            ((n_c > 1) & (n_t > 1) & ~both_constant).alias("keep"),
        )
    )
    out = [c for c in REPORT_COLUMNS if c not in ("experiment_name", "variant")]
    return (
        pairs.select(*keys, F.inline(F.array(*candidates)))
        .filter(F.col("keep"))
        .select("experiment_name", *by, "variant", *out)
    )
