"""Ready-made queries over the raw sources of a table folder.

Each function takes a session and a folder holding the raw tables
(``web_hits``, ``id_links``, ``experiments``, ``finance_events``,
``accounts``, ``step_events``, ``usage_events``, ``subscriptions``) and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitlens.operators import assignments as assign
from splitlens.operators import (
    attribution,
    bayesian,
    deepdive,
    frequentist,
    funnel,
    interactions,
    lift_drivers,
    matching,
    monitoring,
    ratio,
    reconciliation,
    revenue_impact,
    revenue_intervals,
    revisions,
    survival,
    usage_adjustment,
)
from splitlens.operators import quasi_experiment as quasi
from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.plans import jobs
from splitlens.sources import readers
from splitlens.sources.raw import RawSources

# Reporting cut-off of the retention views: months ending after it are not yet observable.
DEFAULT_AS_OF = "2026-10-31"


def _sources(spark: SparkSession, data_dir: str) -> RawSources:
    return RawSources.load(spark, data_dir)


def dedupe_web_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web hits with each re-delivered hit kept once."""
    return assign.dedupe_web_hits(_sources(spark, data_dir).web_hits)


def resolve_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every logged hit."""
    src = _sources(spark, data_dir)
    return assign.resolve_identity(src.web_hits, src.id_links)


def first_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments: first exposure per experiment, logged id and variant."""
    src = _sources(spark, data_dir)
    return assign.first_exposure(assign.exposures(src.web_hits), src.id_links)


def duplication_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each assignment among its person's assignments in the experiment."""
    src = _sources(spark, data_dir)
    return assign.assignments(src.web_hits, src.id_links).select(
        "experiment_name", "user_id", "variant", "person_id", "duplication_rank"
    )


def contamination_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each assignment's person saw more than one variant."""
    src = _sources(spark, data_dir)
    return assign.assignments(src.web_hits, src.id_links).select(
        "experiment_name", "user_id", "variant", "person_id", "contamination_flag"
    )


def _visitors(src: RawSources) -> DataFrame:
    return funnel.visitors(assign.assignments(src.web_hits, src.id_links), src.experiments)


def exposure_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each visitor's first exposure lies in the experiment window."""
    return _visitors(_sources(spark, data_dir)).select("experiment_name", "person_id", "exposure_date", "in_window")


def prior_activity_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility of every visitor: in window and no conversion before the start."""
    src = _sources(spark, data_dir)
    daily = funnel.finance_daily(src.finance_events)
    return funnel.eligibility(_visitors(src), funnel.first_conversions(daily)).select(
        "experiment_name", "person_id", "is_eligible_visitor", "prior_conversion_date"
    )


def _stages(src: RawSources, lookback_days: int = funnel.DEFAULT_LOOKBACK_DAYS, veto: bool = True) -> DataFrame:
    daily = funnel.finance_daily(src.finance_events)
    return funnel.funnel_stages(funnel.primary_visitors(src), daily, lookback_days, veto)


def activation_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation under the web rule for every eligible visitor."""
    stages = _stages(_sources(spark, data_dir), lookback_days=0, veto=False)
    return stages.select("experiment_name", "person_id", "exposure_date", "activation_date")


def activation_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation with the 90-day lookback for hybrid users."""
    stages = _stages(_sources(spark, data_dir), veto=False)
    return stages.select("experiment_name", "person_id", "exposure_date", "activation_date")


def pre_exposure_conversion_veto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation after cancelling visitors who converted before exposure."""
    return _stages(_sources(spark, data_dir)).select(
        "experiment_name", "person_id", "activation_date", F.col("activation_date").isNotNull().alias("is_activated")
    )


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion date of every eligible visitor."""
    return _stages(_sources(spark, data_dir)).select(
        "experiment_name",
        "person_id",
        "activation_date",
        "conversion_date",
        F.col("conversion_date").isNotNull().alias("is_converted"),
    )


def new_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """First new booking of every eligible visitor."""
    return _stages(_sources(spark, data_dir)).select(
        "experiment_name",
        "person_id",
        "booking_date",
        "booking_finance_id",
        F.col("booking_date").isNotNull().alias("new_booking_flag"),
    )


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-booking MRR and total booked revenue per eligible visitor."""
    return _stages(_sources(spark, data_dir)).select("experiment_name", "person_id", "nb_mrr", "total_revenue")


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboarding and checkout dates per activated visitor."""
    src = _sources(spark, data_dir)
    return funnel.step_funnel(_stages(src), src.step_events)


def curated_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per eligible visitor with funnel flags, money and segments."""
    return funnel.curated_outcomes(_sources(spark, data_dir))


def base_experiment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every assignment with eligibility, funnel dates, revenue and quality flags."""
    return funnel.base_experiment_table(_sources(spark, data_dir))


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure, band, cohort week and customer status per eligible visitor."""
    return deepdive.tenure_cohorts(_stages(_sources(spark, data_dir)))


def retention_flags(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Month-1 and month-2 retention of new bookers."""
    src = _sources(spark, data_dir)
    return deepdive.retention_flags(_stages(src), src.subscriptions, as_of)


def usage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day usage after first exposure per eligible visitor."""
    src = _sources(spark, data_dir)
    return deepdive.usage_metrics(_stages(src), src.usage_events)


def experiment_details(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The deep-dive table."""
    src = _sources(spark, data_dir)
    return deepdive.experiment_details(_stages(src), src.subscriptions, src.usage_events, as_of)


def retention_curve(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Retention by variant 1 to 6 months after booking."""
    src = _sources(spark, data_dir)
    return deepdive.retention_curve(_stages(src), src.subscriptions, as_of)


def cohort_retention_matrix(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Retention by booking-month cohort and months since booking."""
    src = _sources(spark, data_dir)
    return deepdive.cohort_retention_matrix(_stages(src), src.subscriptions, as_of)


def details_segment_performance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Treatment against control inside tenure, status, promo and usage segments."""
    return deepdive.details_segment_performance(experiment_details(spark, data_dir, as_of))


def funnel_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons at each funnel stage and booked money per experiment and variant."""
    return funnel.funnel_stage_counts(curated_outcomes(spark, data_dir))


def _raw_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.curated_as_outcomes(
        curated_outcomes(spark, data_dir).filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
    )


def frequentist_report_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequentist readout of every experiment, from raw sources."""
    return frequentist.frequentist_report(_raw_cohort(spark, data_dir)).orderBy("experiment_name", "variant", "metric")


def bayesian_report_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian readout of every experiment, from raw sources."""
    return bayesian.bayesian_report(frequentist.count_pairs(_raw_cohort(spark, data_dir))).orderBy(
        "experiment_name", "variant", "metric"
    )


def raw_outcomes_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw exposures and finance rows the build sets aside, with the reason."""
    src = _sources(spark, data_dir)
    return jobs.raw_outcomes_validation(src.web_hits, src.finance_events, src.experiments)


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether persons were assigned in the planned split, per experiment."""
    src = _sources(spark, data_dir)
    plans = readers.read_table(spark, data_dir, "experiment_plans")
    return ratio.sample_ratio_check(assign.assignments(src.web_hits, src.id_links), plans)


def difference_in_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of changes shipped without randomisation, against the trend of untreated persons."""
    plans = readers.read_table(spark, data_dir, "experiment_plans")
    return quasi.difference_in_differences(funnel.curated_outcomes(_sources(spark, data_dir)), plans)


def revenue_impact_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recurring revenue that treatment persons paid over control, month by month after exposure."""
    src = _sources(spark, data_dir)
    return revenue_impact.revenue_impact(funnel.curated_outcomes(src), src.subscriptions, as_of)


def sequential_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily conversion of running experiments with a p-value that may be read every day."""
    return monitoring.sequential_monitoring(_stages(_sources(spark, data_dir)))


def usage_adjusted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment effects adjusted for each person's product usage before exposure."""
    src = _sources(spark, data_dir)
    return usage_adjustment.usage_adjusted_report(funnel.curated_outcomes(src), src.usage_events)


def experiment_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How experiments change each other's conversion lift among the persons they share."""
    return interactions.experiment_interactions(curated_outcomes(spark, data_dir))


def booking_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked recurring revenue per month and the traffic source that last brought the person."""
    src = _sources(spark, data_dir)
    return attribution.booking_source_attribution(src.finance_events, src.web_hits, src.id_links)


def churn_comparison(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether customers won by a treatment stay longer: survival by month since booking, against control."""
    src = _sources(spark, data_dir)
    return survival.churn_comparison(_stages(src), src.subscriptions, as_of)


def booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which readout figure counts each booked amount, or how far its person got instead."""
    src = _sources(spark, data_dir)
    return reconciliation.booking_reconciliation(src.finance_events, funnel.base_experiment_table(src))


def lift_driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments that explain a topline move: where a treatment works differently than for everyone else."""
    return lift_drivers.lift_driver_segments(lift_drivers.with_attributes(_stages(_sources(spark, data_dir))))


def matched_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of changes shipped without randomisation, against untreated persons weighted to resemble the treated."""
    src = _sources(spark, data_dir)
    plans = readers.read_table(spark, data_dir, "experiment_plans")
    return matching.matched_comparison(lift_drivers.with_attributes(_stages(src)), src.usage_events, plans)


def revenue_lift_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue effect of each treatment with intervals that hold up when a few large bookings dominate."""
    return revenue_intervals.revenue_lift_intervals(curated_outcomes(spark, data_dir))


def readout_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each experiment's results still change in the weeks after its end, to tell when a readout is final."""
    return revisions.readout_revisions(_sources(spark, data_dir))
