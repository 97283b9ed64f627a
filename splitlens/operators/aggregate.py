"""Grouped rollups of the clean cohort.

All rollups keep sufficient statistics (counts, sums, moments), which is what
lets the inference steps run on one row per variant instead of on users.
Spark plans each as a partial (map-side) and a final aggregation; the exact
distinct count of users adds one exchange keyed by group and user, so a large
group is spread over many tasks rather than gathered in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_DIMENSIONS = ("region", "package_group", "list_size_group")

# Rate metrics, their success column, in report order.
RATE_METRICS = (
    ("activation_rate", "activations"),
    ("conversion_rate", "conversions"),
    ("new_booking_rate", "new_bookings"),
)

COUNT_COLUMNS = ("users", "activations", "conversions", "new_bookings")


def _funnel_counts() -> list[Column]:
    return [
        F.countDistinct("user_id").alias("users"),
        F.count_if(F.col("is_activated")).alias("activations"),
        F.count_if(F.col("is_converted")).alias("conversions"),
        F.count_if(F.col("new_booking_flag")).alias("new_bookings"),
    ]


def segment_aggregate(clean: DataFrame, dims: Sequence[str] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Per experiment, variant and ``dims``: distinct users, funnel counts, money sums.

    Null keys form their own groups. Money sums skip nulls and are null when
    every amount is null, as SQL sums are.
    """
    keys = ["experiment_name", "variant", *dims]
    return clean.groupBy(*keys).agg(
        *_funnel_counts(),
        F.sum("nb_mrr").alias("total_new_mrr"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def variant_summary(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per experiment, ``by`` and variant: funnel counts, money sums and MRR moments.

    Rows without a variant are dropped. Money sums are 0 when all amounts are
    null. ``avg_nb_mrr`` and ``sd_nb_mrr`` (sample deviation) skip nulls;
    ``n_nb_mrr`` counts rows, nulls included, which is the size the Welch test
    uses.
    """
    keys = ["experiment_name", *by, "variant"]
    return (
        clean.filter(F.col("variant").isNotNull())
        .groupBy(*keys)
        .agg(
            *_funnel_counts(),
            F.coalesce(F.sum("nb_mrr"), F.lit(0.0)).alias("total_new_mrr"),
            F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
            F.avg("nb_mrr").alias("avg_nb_mrr"),
            F.stddev_samp("nb_mrr").alias("sd_nb_mrr"),
            F.count(F.lit(1)).alias("n_nb_mrr"),
        )
    )


def variant_counts(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per experiment, ``by`` and variant: distinct users and the three funnel counts."""
    keys = ["experiment_name", *by, "variant"]
    return clean.filter(F.col("variant").isNotNull()).groupBy(*keys).agg(*_funnel_counts())


def rate_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per variant and rate metric: successes, trials and rate.

    Every rate divides by distinct users, not by the previous funnel stage,
    so a rate may exceed 1 when repeated rows are counted.
    """
    keys = ["experiment_name", *by, "variant"]
    rows = F.array(
        *[
            F.struct(
                F.lit(metric).alias("metric"),
                F.col(successes).cast("bigint").alias("successes"),
            )
            for metric, successes in RATE_METRICS
        ]
    )
    return counts.select(*keys, F.col("users").alias("trials"), F.inline(rows)).select(
        *keys,
        "metric",
        "successes",
        "trials",
        F.try_divide(F.col("successes").cast("double"), F.col("trials").cast("double")).alias("rate"),
    )


def rollup_from_segments(aggregated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Re-sum a segment rollup to variant level.

    Valid for rate analyses only when each user falls in one segment, since
    ``users`` becomes a sum of per-segment distinct counts. It cannot feed a
    Welch test: the rollup carries no variance.
    """
    keys = ["experiment_name", *by, "variant"]
    return aggregated.groupBy(*keys).agg(
        *[
            F.sum(c).alias(c)
            for c in ("users", "activations", "conversions", "new_bookings", "total_new_mrr", "total_revenue")
        ]
    )


def variant_kpis(clean: DataFrame, filters: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Summary-dashboard KPIs per experiment and variant for a slice of users.

    ``filters`` maps a user-level column (such as ``device_type``, ``region``
    or ``package_group``) to the values to keep; a null value never matches.
    Starts from user rows because the segment rollup has no device column.
    """
    sliced = clean
    for column, values in (filters or {}).items():
        sliced = sliced.filter(F.col(column).isin(list(values)))
    summary = variant_summary(sliced)
    users = F.col("users").cast("double")
    return summary.select(
        "experiment_name",
        "variant",
        "users",
        F.try_divide(F.col("activations").cast("double"), users).alias("activation_rate"),
        F.try_divide(F.col("conversions").cast("double"), users).alias("conversion_rate"),
        F.try_divide(F.col("new_bookings").cast("double"), users).alias("new_booking_rate"),
        "total_new_mrr",
        "total_revenue",
        F.try_divide(F.col("total_new_mrr"), users).alias("new_mrr_per_user"),
    )


def segment_users_approx(
    clean: DataFrame, dims: Sequence[str] = ("region",), rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct users per experiment, variant and ``dims`` (HyperLogLog++).

    One pass with map-side sketches and no per-user exchange: the fast path
    for dashboards. ``rsd`` is the relative standard deviation of the sketch.
    """
    keys = ["experiment_name", "variant", *dims]
    return clean.groupBy(*keys).agg(F.approx_count_distinct("user_id", rsd=rsd).alias("users"))
