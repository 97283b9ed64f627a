"""Ready-made queries over the user-level outcomes extract of a table folder.

Each function takes a session and the folder holding ``outcomes_staging.parquet``
and returns a lazy DataFrame; nothing runs until the caller acts on it,
except the checks that must fail fast on a named experiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.operators import aggregate, bayesian, cohort, compare, deepdive, frequentist
from splitlens.sources import readers

# Experiment used by the single-experiment readouts of the extract.
FOCUS_EXPERIMENT = "pricing_table_annual"


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.typed_outcomes(readers.read_staging(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.clean_cohort(_outcomes(spark, data_dir))


def typed_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All staging rows with boolean flags and double amounts."""
    return _outcomes(spark, data_dir)


def clean_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis cohort: eligible, uncontaminated, primary rows."""
    return _clean(spark, data_dir)


def experiment_cohort(spark: SparkSession, data_dir: str, experiment_name: str = FOCUS_EXPERIMENT) -> DataFrame:
    """The clean cohort of one experiment; unknown names raise."""
    return cohort.experiment_cohort(_outcomes(spark, data_dir), experiment_name)


def segment_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment rollup by experiment, variant, region, package and list size."""
    return aggregate.segment_aggregate(_clean(spark, data_dir))


def variant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variant counts, money sums and new-MRR moments."""
    return aggregate.variant_summary(_clean(spark, data_dir))


def variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-variant distinct users and funnel counts."""
    return aggregate.variant_counts(_clean(spark, data_dir))


def rate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successes, trials and rate per variant and rate metric."""
    return aggregate.rate_metrics(aggregate.variant_counts(_clean(spark, data_dir)))


def rollup_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant totals re-summed from the segment rollup."""
    return aggregate.rollup_from_segments(aggregate.segment_aggregate(_clean(spark, data_dir)))


def pair_with_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each treatment's funnel counts next to its control's."""
    return frequentist.count_pairs(_clean(spark, data_dir))


def missing_control_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments whose clean rows have no ``control`` arm."""
    return compare.missing_control_experiments(aggregate.variant_counts(_clean(spark, data_dir)))


def variant_kpis(spark: SparkSession, data_dir: str, device_types: tuple[str, ...] = ("mobile",)) -> DataFrame:
    """Dashboard KPIs per variant for one device slice."""
    return aggregate.variant_kpis(_clean(spark, data_dir), {"device_type": device_types})


def relative_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control rate, treatment rate and lift per treatment and rate metric."""
    return frequentist.relative_lift(frequentist.rate_pairs(frequentist.count_pairs(_clean(spark, data_dir))))


def mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean new-booking MRR per user in both arms and the difference."""
    return frequentist.mean_difference(frequentist.summary_pairs(_clean(spark, data_dir)))


def two_proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    """z statistic and p-value per treatment and rate metric."""
    return frequentist.two_proportion_ztest(frequentist.rate_pairs(frequentist.count_pairs(_clean(spark, data_dir))))


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t statistic, degrees of freedom and p-value per treatment."""
    return frequentist.welch_ttest(frequentist.summary_pairs(_clean(spark, data_dir)))


def frequentist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequentist readout of every experiment."""
    return frequentist.frequentist_report(_clean(spark, data_dir)).orderBy("experiment_name", "variant", "metric")


def beta_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior Beta shapes per variant and rate metric under Beta(1, 1)."""
    return bayesian.beta_posterior(aggregate.rate_metrics(aggregate.variant_counts(_clean(spark, data_dir))))


def _posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayesian.bayesian_report(frequentist.count_pairs(_clean(spark, data_dir)))


def posterior_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior means of both rates and of the difference, with its 95% interval."""
    return _posterior(spark, data_dir).select(
        "experiment_name",
        "variant",
        "metric",
        "posterior_mean_control",
        "posterior_mean_treatment",
        "posterior_mean_diff",
        "diff_ci_low",
        "diff_ci_high",
    )


def posterior_relative_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior mean and 95% interval of the relative lift."""
    return _posterior(spark, data_dir).select(
        "experiment_name", "variant", "metric", "posterior_mean_rel_lift", "rel_lift_ci_low", "rel_lift_ci_high"
    )


def prob_treatment_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior probability that the treatment rate is higher."""
    return _posterior(spark, data_dir).select("experiment_name", "variant", "metric", "prob_treatment_greater")


def bayesian_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bayesian readout of every experiment."""
    return _posterior(spark, data_dir).orderBy("experiment_name", "variant", "metric")


def per_experiment_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Bayesian readout with each experiment's prior learned from an earlier one's control."""
    clean = _clean(spark, data_dir)
    rates = aggregate.rate_metrics(aggregate.variant_counts(clean))
    experiments = readers.read_table(spark, data_dir, "experiments")
    return bayesian.earlier_prior_report(frequentist.count_pairs(clean), rates, experiments)


def bayesian_mean_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal-approximation posterior of the mean MRR difference."""
    return bayesian.bayesian_mean_difference(frequentist.summary_pairs(_clean(spark, data_dir)))


def segment_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per experiment, variant and region."""
    return aggregate.segment_users_approx(_clean(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment against control inside each region, device, package and list-size segment."""
    return deepdive.segment_comparison(_clean(spark, data_dir), deepdive.SEGMENT_DIMENSIONS)


def outlier_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users above their experiment's 99th percentile of new-booking MRR."""
    return deepdive.outlier_slice(_clean(spark, data_dir))


def outlier_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 99th percentile of new-booking MRR per experiment."""
    return deepdive.outlier_threshold_approx(_clean(spark, data_dir))
