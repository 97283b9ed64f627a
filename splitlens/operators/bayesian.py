"""Beta-Binomial comparison of each treatment with its control.

Posterior shapes come from Spark aggregations over the users; posterior
summaries are Monte Carlo estimates. Every comparison uses the same seeded
random stream, as a fixed seed per comparison would, and results do not
depend on partitioning. The sampling work grows with comparisons times
draws, never with users: comparison rows are spread over all tasks and each
is drawn and summarised with vectorised NumPy where it lands.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from splitlens.functions import stats
from splitlens.operators.frequentist import rate_pairs

DEFAULT_DRAWS = 50_000
DEFAULT_SEED = 42

# Two-sided 95% normal quantile, to the six decimals the interval is defined with.
Z_975 = 1.959964

BAYES_COLUMNS = (
    "experiment_name",
    "variant",
    "metric",
    "prior_a",
    "prior_b",
    "posterior_mean_control",
    "posterior_mean_treatment",
    "posterior_mean_diff",
    "diff_ci_low",
    "diff_ci_high",
    "posterior_mean_rel_lift",
    "rel_lift_ci_low",
    "rel_lift_ci_high",
    "prob_treatment_greater",
)


def beta_posterior(rates: DataFrame, a_prior: float = 1.0, b_prior: float = 1.0) -> DataFrame:
    """Conjugate update per variant and rate metric: ``a = a0 + x``, ``b = b0 + n - x``.

    Reported even when repeated rows make ``x`` exceed ``n``.
    """
    x = F.col("successes").cast("double")
    n = F.col("trials").cast("double")
    return rates.select(
        "experiment_name",
        "variant",
        "metric",
        (F.lit(float(a_prior)) + x).alias("posterior_a"),
        (F.lit(float(b_prior)) + n - x).alias("posterior_b"),
    )


def posterior_shapes(
    rates: DataFrame, a_prior: float = 1.0, b_prior: float = 1.0, by: Sequence[str] = ()
) -> DataFrame:
    """Paired rate rows with both arms' posterior shapes ``a_c, b_c, a_t, b_t``."""
    a0, b0 = F.lit(float(a_prior)), F.lit(float(b_prior))
    return rates.select(
        "experiment_name",
        *by,
        "variant",
        "metric",
        (a0 + F.col("x_c")).alias("a_c"),
        (b0 + F.col("n_c") - F.col("x_c")).alias("b_c"),
        (a0 + F.col("x_t")).alias("a_t"),
        (b0 + F.col("n_t") - F.col("x_t")).alias("b_t"),
    )


SUMMARY_COLUMNS = (
    "posterior_mean_control",
    "posterior_mean_treatment",
    "posterior_mean_diff",
    "diff_ci_low",
    "diff_ci_high",
    "posterior_mean_rel_lift",
    "rel_lift_ci_low",
    "rel_lift_ci_high",
    "prob_treatment_greater",
)


def summarise_posterior(a_c: float, b_c: float, a_t: float, b_t: float, n_draws: int, seed: int) -> tuple:
    """Monte Carlo summary of one comparison, drawn with a generator seeded by ``seed``.

    Control draws come first, then treatment draws. Percentiles interpolate
    linearly between order statistics; relative lifts skip draws with
    ``theta_c = 0``.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    theta_c = rng.beta(a_c, b_c, n_draws)
    theta_t = rng.beta(a_t, b_t, n_draws)
    delta = theta_t - theta_c
    nonzero = theta_c > 0
    rel = delta[nonzero] / theta_c[nonzero]
    diff_low, diff_high = np.quantile(delta, [0.025, 0.975])
    if rel.size:
        rel_mean = float(rel.mean())
        rel_low, rel_high = (float(v) for v in np.quantile(rel, [0.025, 0.975]))
    else:
        rel_mean = rel_low = rel_high = None
    return (
        float(theta_c.mean()),
        float(theta_t.mean()),
        float(delta.mean()),
        float(diff_low),
        float(diff_high),
        rel_mean,
        rel_low,
        rel_high,
        float((theta_t > theta_c).mean()),
    )


def _summarise_partition(keys: list[str], n_draws: int, seed: int):
    """The per-partition step: one summary row per comparison row."""

    def summarise(batches):
        for batch in batches:
            out = {name: batch[name] for name in keys}
            summaries = []
            for a_c, b_c, a_t, b_t in zip(batch["a_c"], batch["b_c"], batch["a_t"], batch["b_t"]):
                valid = all(v is not None and not pd.isna(v) and v > 0 for v in (a_c, b_c, a_t, b_t))
                summaries.append(
                    summarise_posterior(a_c, b_c, a_t, b_t, n_draws, seed) if valid else (None,) * len(SUMMARY_COLUMNS)
                )
            for i, name in enumerate(SUMMARY_COLUMNS):
                out[name] = pd.Series([row[i] for row in summaries], dtype="float64")
            yield pd.DataFrame(out)

    return summarise


def posterior_comparison(
    shapes: DataFrame,
    n_draws: int = DEFAULT_DRAWS,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Monte Carlo summary of ``theta_t - theta_c`` for every comparison in ``shapes``.

    Gives the posterior means of both rates and of their difference, the
    2.5th and 97.5th percentiles of the difference, the mean and interval of
    the relative lift ``(theta_t - theta_c) / theta_c`` (draws with
    ``theta_c = 0`` ignored), and the share of draws with ``theta_t >
    theta_c``. Comparisons with a non-positive shape keep their row with null
    estimates.

    Every comparison draws from a generator seeded with ``seed`` alone, as a
    fixed seed per comparison would, so results do not depend on how rows are
    partitioned. A comparison's draws are a fixed number set by ``n_draws``,
    never by the data behind its counts, so one task draws and summarises
    each comparison in memory and only the summary row leaves it; no draw is
    ever shuffled. Comparisons are hashed over all tasks, so the work spreads
    with the number of experiments.
    """
    keys = ["experiment_name", *by, "variant", "metric"]
    key_fields = sorted((f for f in shapes.schema.fields if f.name in keys), key=lambda f: keys.index(f.name))
    schema = StructType([*key_fields, *[StructField(name, DoubleType(), True) for name in SUMMARY_COLUMNS]])
    parallelism = shapes.sparkSession.sparkContext.defaultParallelism
    spread = shapes.select(*keys, "a_c", "b_c", "a_t", "b_t").repartition(parallelism, *keys)
    return spread.mapInPandas(_summarise_partition(keys, n_draws, seed), schema)


def bayesian_report(
    count_pairs: DataFrame,
    a_prior: float = 1.0,
    b_prior: float = 1.0,
    n_draws: int = DEFAULT_DRAWS,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Three posterior comparisons per treatment; no row is ever omitted.

    ``count_pairs`` is funnel counts paired with the control (see
    :func:`splitlens.operators.frequentist.count_pairs`).
    """
    keys = ["experiment_name", *by, "variant", "metric"]
    shapes = posterior_shapes(rate_pairs(count_pairs, by), a_prior, b_prior, by)
    summary = posterior_comparison(shapes, n_draws, seed, by)
    return summary.select(
        *keys[:-1],
        "metric",
        F.lit(float(a_prior)).alias("prior_a"),
        F.lit(float(b_prior)).alias("prior_b"),
        *BAYES_COLUMNS[5:],
    )


def earlier_experiments(experiments: DataFrame, with_control: DataFrame) -> DataFrame:
    """For each experiment, the last one with a control that ended before it started.

    Of several that ended on one day, the smallest name is taken. The window has no partitions: it
    runs over the experiment catalogue alone, which does not grow with the data.
    """
    ends = experiments.join(with_control, "experiment_name", "left_semi").select(
        F.col("end_date").alias("_day"), F.lit(1).alias("_is_end"), F.col("experiment_name").alias("prior_experiment")
    )
    starts = experiments.select(F.col("start_date").alias("_day"), F.lit(0).alias("_is_end"), "experiment_name")
    order = Window.orderBy("_day", "_is_end", F.desc("prior_experiment"))
    found = F.last("prior_experiment", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    timeline = starts.unionByName(ends, allowMissingColumns=True).withColumn("prior_experiment", found)
    return timeline.filter("_is_end = 0").select("experiment_name", "prior_experiment")


def earlier_prior_report(
    pairs: DataFrame, rates: DataFrame, experiments: DataFrame, n_draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """:func:`bayesian_report` with the control posterior of an earlier experiment as the prior.

    ``pairs`` is funnel counts paired with the control, ``rates`` the rate metrics per variant.
    Without an earlier experiment the prior is Beta(1, 1). Priors are not chained further back.
    """
    controls = rates.filter(F.col("variant") == F.lit("control"))
    earlier = earlier_experiments(experiments, controls).filter(F.col("prior_experiment").isNotNull())
    priors = beta_posterior(controls).select(
        F.col("experiment_name").alias("prior_experiment"), "metric", F.col("posterior_a").alias("prior_a"), F.col("posterior_b").alias("prior_b")
    )
    keys = ["experiment_name", "variant", "metric"]
    shapes = posterior_shapes(rate_pairs(pairs), 0.0, 0.0).join(earlier.join(priors, "prior_experiment"), ["experiment_name", "metric"], "left")
    a, b = F.coalesce("prior_a", F.lit(1.0)), F.coalesce("prior_b", F.lit(1.0))
    shapes = shapes.withColumns({"prior_a": a, "prior_b": b})
    updated = shapes.withColumns({name: F.col(name) + F.col(f"prior_{name[0]}") for name in ("a_c", "b_c", "a_t", "b_t")})
    valid = updated.withColumn("a_c", F.when((F.col("prior_a") > 0) & (F.col("prior_b") > 0), F.col("a_c")))
    summary = posterior_comparison(valid, n_draws, seed)
    return shapes.select(*keys, "prior_experiment", "prior_a", "prior_b").join(summary, keys)


def bayesian_mean_difference(summary_pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flat-prior normal approximation to the posterior of the mean MRR difference.

    The difference is ``N(m_t - m_c, v_c + v_t)`` with ``v = s^2 / n``; the
    result is its mean, 95% interval and ``P(difference > 0)``. Null when an
    arm is empty, a deviation is null or both variances are zero.
    """
    keys = ["experiment_name", *by, "variant"]
    m_c, m_t = F.col("control_avg_nb_mrr").cast("double"), F.col("avg_nb_mrr").cast("double")
    s_c, s_t = F.col("control_sd_nb_mrr").cast("double"), F.col("sd_nb_mrr").cast("double")
    n_c, n_t = F.col("control_n_nb_mrr").cast("double"), F.col("n_nb_mrr").cast("double")
    var = F.try_divide(s_c * s_c, n_c) + F.try_divide(s_t * s_t, n_t)
    defined = (n_c > 0) & (n_t > 0) & (var > 0) & m_c.isNotNull() & m_t.isNotNull()
    mean = F.when(defined, m_t - m_c)
    sd = F.sqrt(F.when(defined, var))
    return summary_pairs.select(
        *keys,
        mean.alias("posterior_mean_diff"),
        (mean - F.lit(Z_975) * sd).alias("diff_ci_low"),
        (mean + F.lit(Z_975) * sd).alias("diff_ci_high"),
        stats.normal_cdf(F.when(defined, mean / sd)).alias("prob_diff_positive"),
    )
