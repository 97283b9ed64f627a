"""Eligibility and funnel rules, from assignments and finance events to outcomes.

Rules, all on UTC calendar dates and keyed on the person:

- Visitor: the primary assignment of a person in a configured experiment.
  Eligible when the first exposure lies in the experiment window (both ends
  inclusive) and the person has no conversion dated before the start.
- Activation: the earliest activation on or after the exposure date; hybrid
  (in-app) users may also activate up to ``lookback_days`` before it. A
  person who converted strictly before exposure is not an activation.
- Conversion: the earliest conversion on or after both activation and
  exposure and strictly before the experiment end; needs an activation.
- New booking: the earliest booking with positive MRR on or after the
  conversion (by timestamp, ties by smallest finance id).
- Revenue: ``nb_mrr`` is that booking's MRR; ``total_revenue`` sums every
  booking dated on or after it, reversals included. Both are 0 without one.

Each stage takes the earliest *qualifying* event, so an early event that
fails a rule never hides a later one that passes.

Plan shape: finance events are deduplicated and rolled up to one row per
person and day (map-side partial aggregation, so a person with a very large
number of events is still bounded by the days they were active). Each
primary visitor is joined once to its person's days; the eligibility test
and the dependent stages are window aggregates over (experiment, person),
which share one exchange and one sort. Visitors arrive partitioned by
person, so the joins with accounts and finance days do not shuffle them
again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.dates import utc_date
from splitlens.operators import assignments as assign
from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.sources.raw import RawSources

HYBRID = "hybrid"
DEFAULT_LOOKBACK_DAYS = 90
STEPS = ("onboarding", "checkout")

VISITOR_KEYS = ("experiment_name", "person_id")

ACCOUNT_COLUMNS = (
    "user_type",
    "package_group",
    "list_size_group",
    "created_date",
    "promo_type",
    "is_fraud",
    "is_closed",
)

CURATED_COLUMNS = (
    "experiment_name",
    "person_id",
    "user_id",
    "variant",
    "first_exposure_date",
    "region",
    "device_type",
    "traffic_source",
    "package_group",
    "list_size_group",
    "is_activated",
    "is_converted",
    "new_booking_flag",
    "nb_mrr",
    "total_revenue",
    "contamination_flag",
    "is_fraud",
    "is_closed",
)


def finance_daily(finance_events: DataFrame) -> DataFrame:
    """One row per person and UTC day of finance activity.

    Re-sent rows are identical copies and count once (a hash ``distinct``
    over the projected columns, keyed by ``finance_id`` among them). Carries whether the day had an activation or a
    conversion, the day's first positive-MRR booking as
    ``struct(event_ts, finance_id, mrr)`` and the day's booked MRR (all
    bookings, zero and negative included).
    """
    kind = F.col("kind")
    booking = kind == F.lit("booking")
    positive = F.struct("event_ts", "finance_id", "mrr")
    return (
        finance_events.select("finance_id", "person_id", "event_ts", "kind", "mrr")
        .distinct()
        .withColumn("event_date", utc_date("event_ts"))
        .groupBy("person_id", "event_date")
        .agg(
            F.bool_or(kind == F.lit("activation")).alias("has_activation"),
            F.bool_or(kind == F.lit("conversion")).alias("has_conversion"),
            F.min(F.when(booking & (F.col("mrr") > 0), positive)).alias("first_booking"),
            F.sum(F.when(booking, F.col("mrr"))).alias("booked_mrr"),
        )
    )


def first_conversions(daily: DataFrame) -> DataFrame:
    """Each person's earliest conversion date."""
    return (
        daily.filter(F.col("has_conversion"))
        .groupBy("person_id")
        .agg(F.min("event_date").alias("first_conversion_date"))
    )


def visitors(assignment_rows: DataFrame, experiments: DataFrame) -> DataFrame:
    """Primary assignments of configured experiments, with the window test.

    The experiment config is one row per experiment; Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    config = experiments.select("experiment_name", "start_date", "end_date")
    return (
        assignment_rows.filter(F.col("duplication_rank") == 1)
        .join(config, "experiment_name", "inner")
        .withColumn("exposure_date", utc_date("first_exposure_ts"))
        .withColumn(
            "in_window",
            (F.col("exposure_date") >= F.col("start_date")) & (F.col("exposure_date") <= F.col("end_date")),
        )
    )


def eligibility(visitor_rows: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add ``prior_conversion_date`` and ``is_eligible_visitor``.

    A person's earliest conversion is before the start exactly when some
    conversion is, so one row per person is enough for the test.
    """
    joined = visitor_rows.join(conversions, "person_id", "left")
    prior = F.when(F.col("first_conversion_date") < F.col("start_date"), F.col("first_conversion_date"))
    return joined.withColumn("prior_conversion_date", prior).withColumn(
        "is_eligible_visitor", F.col("in_window") & F.col("prior_conversion_date").isNull()
    )


def with_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the person's account attributes (null for prospects without an account)."""
    return rows.join(accounts.select("person_id", *ACCOUNT_COLUMNS), "person_id", "left")


def primary_visitors(sources: RawSources) -> DataFrame:
    """Primary assignments of configured experiments, with the window test and account attributes."""
    rows = assign.assignments(sources.web_hits, sources.id_links)
    return with_accounts(visitors(rows, sources.experiments), sources.accounts)


def _lookback(lookback_days: int) -> Column:
    return F.when(F.col("user_type") == F.lit(HYBRID), F.lit(lookback_days)).otherwise(F.lit(0))


def funnel_stages(
    visitor_rows: DataFrame,
    daily: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    veto_pre_exposure_conversion: bool = True,
    keep_all_rows: bool = False,
) -> DataFrame:
    """Eligible visitors with funnel dates and money; one row per visitor.

    ``visitor_rows`` are primary visitors with the window test and account
    attributes (see :func:`primary_visitors`). Each is joined once to its
    person's finance days; eligibility and every stage are then window
    aggregates over (experiment, person) that share one exchange and one
    sort, so the finance days are rolled up once for all of them.

    Adds ``first_conversion_date``, ``prior_conversion_date``,
    ``is_eligible_visitor`` and then, for the eligible rows kept,
    ``activation_date``, ``conversion_date``, ``booking_date``,
    ``booking_finance_id``, ``nb_mrr`` and ``total_revenue``. With
    ``lookback_days = 0`` every visitor follows the web rule; with
    ``veto_pre_exposure_conversion`` off, a conversion before exposure does
    not cancel the activation.

    ``keep_all_rows`` keeps every row of ``visitor_rows``, which may then
    hold every assignment (duplicates and unconfigured experiments too):
    only a primary, eligible row takes part in the stages, and the others
    keep null dates and zero money.
    """
    w = Window.partitionBy(*VISITOR_KEYS)
    date = F.col("event_date")
    first_conversion = F.col("first_conversion_date")
    flagged = (
        visitor_rows.join(daily, "person_id", "left")
        .withColumn("first_conversion_date", F.min(F.when(F.col("has_conversion"), date)).over(w))
        .withColumn("prior_conversion_date", F.when(first_conversion < F.col("start_date"), first_conversion))
        .withColumn(
            "is_eligible_visitor",
            F.coalesce(
                (F.col("duplication_rank") == 1) & F.col("in_window") & F.col("prior_conversion_date").isNull(),
                F.lit(False),
            ),
        )
    )
    joined = flagged if keep_all_rows else flagged.filter(F.col("is_eligible_visitor"))
    # Within an (experiment, person) group only the primary row can be
    # eligible, so gating every stage on it keeps other rows out of the
    # window values.
    ok = F.col("is_eligible_visitor")
    activation_floor = F.date_sub(F.col("exposure_date"), _lookback(lookback_days))
    raw_activation = F.min(F.when(ok & F.col("has_activation") & (date >= activation_floor), date)).over(w)
    vetoed = F.coalesce(F.col("first_conversion_date") < F.col("exposure_date"), F.lit(False))
    if not veto_pre_exposure_conversion:
        vetoed = F.lit(False)
    staged = joined.withColumn("activation_date", F.when(ok & ~vetoed, raw_activation))
    act = F.col("activation_date")
    staged = staged.withColumn(
        "conversion_date",
        F.min(
            F.when(
                ok
                & F.col("has_conversion")
                & act.isNotNull()
                & (date >= act)
                & (date >= F.col("exposure_date"))
                & (date < F.col("end_date")),
                date,
            )
        ).over(w),
    )
    conv = F.col("conversion_date")
    staged = staged.withColumn(
        "new_booking",
        F.min(F.when(ok & conv.isNotNull() & (date >= conv), F.col("first_booking"))).over(w),
    )
    booking_date = F.when(ok, utc_date(F.col("new_booking.event_ts")))
    staged = staged.withColumn("booking_date", booking_date).withColumn(
        "_revenue",
        F.sum(
            F.when(ok & F.col("booking_date").isNotNull() & (date >= F.col("booking_date")), F.col("booked_mrr"))
        ).over(w),
    )
    # Every row of a visitor now carries the same window values, and the
    # daily rollup holds one row per person and day, so the row at the
    # person's earliest day (the only row when there are no finance days)
    # stands for the visitor: a filter, not a regrouping of every column.
    staged = staged.withColumn("_first_day", F.min(date).over(w))
    carried = [c for c in flagged.columns if c not in VISITOR_KEYS and c not in daily.columns]
    return staged.filter(F.col("event_date").eqNullSafe(F.col("_first_day"))).select(
        *VISITOR_KEYS,
        *carried,
        F.when(ok, F.col("activation_date")).alias("activation_date"),
        F.when(ok, F.col("conversion_date")).alias("conversion_date"),
        "booking_date",
        F.when(ok, F.col("new_booking.finance_id")).alias("booking_finance_id"),
        F.when(ok, F.coalesce(F.col("new_booking.mrr"), F.lit(0.0))).otherwise(F.lit(0.0)).alias("nb_mrr"),
        F.when(F.col("booking_date").isNotNull(), F.coalesce(F.col("_revenue"), F.lit(0.0)))
        .otherwise(F.lit(0.0))
        .alias("total_revenue"),
    )


def curated_columns() -> list[Column]:
    """The curated outcomes columns, as expressions over a funnel-stage row."""
    return [
        F.col("experiment_name"),
        F.col("person_id"),
        F.col("user_id"),
        F.col("variant"),
        F.col("exposure_date").alias("first_exposure_date"),
        F.col("region"),
        F.col("device_type"),
        F.col("traffic_source"),
        F.col("package_group"),
        F.col("list_size_group"),
        F.col("activation_date").isNotNull().alias("is_activated"),
        F.col("conversion_date").isNotNull().alias("is_converted"),
        F.col("booking_date").isNotNull().alias("new_booking_flag"),
        F.col("nb_mrr"),
        F.col("total_revenue"),
        F.col("contamination_flag"),
        F.col("is_fraud"),
        F.col("is_closed"),
    ]


def curated_from_stages(stages: DataFrame) -> DataFrame:
    """Project funnel stages to the curated outcomes schema."""
    return stages.select(*curated_columns())


def outcome_stages(sources: RawSources, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Eligible visitors with every funnel stage, account attributes and assignment fields."""
    daily = finance_daily(sources.finance_events)
    return funnel_stages(primary_visitors(sources), daily, lookback_days)


def curated_outcomes(sources: RawSources, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """One row per eligible visitor and experiment: funnel flags, money, segments, quality flags.

    Contaminated, fraudulent and closed persons are kept and flagged; the
    analysis decides whether to drop them.
    """
    return curated_from_stages(outcome_stages(sources, lookback_days))


def step_funnel(stages: DataFrame, step_events: DataFrame, steps: Sequence[str] = STEPS) -> DataFrame:
    """Start and completion dates per activated visitor and funnel step.

    Events count from the later of activation and exposure until before the
    experiment end. ``start_date`` is the earliest start; ``complete_date``
    the earliest completion on or after it, or the earliest completion when
    there is no start (that completion is valid on its own). A completion
    only before its start leaves ``complete_date`` null.
    """
    days = (
        step_events.withColumn("event_date", utc_date("event_ts"))
        .select("person_id", "step", "phase", "event_date")
        .dropDuplicates()
    )
    activated = stages.filter(F.col("activation_date").isNotNull()).select(
        *VISITOR_KEYS,
        F.greatest("activation_date", "exposure_date").alias("_from"),
        "end_date",
        F.explode(F.array(*[F.lit(s) for s in steps])).alias("step"),
    )
    joined = activated.join(
        days,
        (activated["person_id"] == days["person_id"])
        & (activated["step"] == days["step"])
        & (days["event_date"] >= activated["_from"])
        & (days["event_date"] < activated["end_date"]),
        "left",
    ).select(*[activated[c] for c in (*VISITOR_KEYS, "step")], days["phase"], days["event_date"])
    w = Window.partitionBy(*VISITOR_KEYS, "step")
    date = F.col("event_date")
    start = F.min(F.when(F.col("phase") == F.lit("start"), date)).over(w)
    with_start = joined.withColumn("start_date", start)
    complete = F.min(
        F.when(
            (F.col("phase") == F.lit("complete"))
            & (F.col("start_date").isNull() | (date >= F.col("start_date"))),
            date,
        )
    ).over(w)
    return (
        with_start.withColumn("complete_date", complete)
        .groupBy(*VISITOR_KEYS, "step")
        .agg(F.first("start_date").alias("start_date"), F.first("complete_date").alias("complete_date"))
    )


def base_experiment_table(sources: RawSources, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Every assignment with its experiment window, eligibility, funnel dates and quality flags.

    One row per (experiment, logged id, variant), duplicates and
    unconfigured experiments included. Eligibility applies to primary
    assignments only; funnel dates and revenue are filled for eligible
    visitors and stay null (money 0) elsewhere. Persons without finance
    records stay.

    One pass: every assignment meets its person's finance days once, and
    only the primary, eligible rows take part in the funnel windows, so the
    assignments are built from the web hits a single time.
    """
    rows = assign.assignments(sources.web_hits, sources.id_links)
    config = sources.experiments.select("experiment_name", "start_date", "end_date")
    dated = (
        rows.join(config, "experiment_name", "left")
        .withColumn("exposure_date", utc_date("first_exposure_ts"))
        .withColumn(
            "in_window",
            (F.col("exposure_date") >= F.col("start_date")) & (F.col("exposure_date") <= F.col("end_date")),
        )
    )
    staged = funnel_stages(
        with_accounts(dated, sources.accounts),
        finance_daily(sources.finance_events),
        lookback_days,
        keep_all_rows=True,
    )
    return (
        staged.select(
            *assign.ASSIGNMENT_KEYS,
            "person_id",
            "first_exposure_ts",
            "exposure_date",
            "device_type",
            "traffic_source",
            "region",
            "exposures",
            "duplication_rank",
            "contamination_flag",
            "start_date",
            "end_date",
            "in_window",
            "prior_conversion_date",
            "is_eligible_visitor",
            "user_type",
            "activation_date",
            "conversion_date",
            "booking_date",
            "booking_finance_id",
            "nb_mrr",
            "total_revenue",
            "is_fraud",
            "is_closed",
        )
    )


def funnel_stage_counts(curated: DataFrame) -> DataFrame:
    """Uncontaminated persons at each funnel stage and booked money, per experiment and variant."""
    return (
        curated.filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
        .groupBy("experiment_name", "variant")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.count_if("is_activated").alias("activated"),
            F.count_if("is_converted").alias("converted"),
            F.count_if("new_booking_flag").alias("booked"),
            F.sum("nb_mrr").alias("total_new_mrr"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )


def curated_as_outcomes(curated: DataFrame) -> DataFrame:
    """Curated rows in the user-level outcomes layout the reports read.

    The person is the user, every row is an eligible primary row, so the
    rows pass the clean-cohort filter unchanged when uncontaminated.
    """
    return curated.select(
        F.col("person_id").alias("user_id"),
        "experiment_name",
        "variant",
        "first_exposure_date",
        "region",
        "device_type",
        "package_group",
        "list_size_group",
        F.lit(True).alias("is_eligible_visitor"),
        "is_activated",
        "is_converted",
        "new_booking_flag",
        "nb_mrr",
        "total_revenue",
        "contamination_flag",
        F.lit(1).alias("duplication_rank"),
    )
