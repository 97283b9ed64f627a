"""Deep-dive tables: tenure, retention, usage, segment breakdowns and outliers.

These feed the summary and deep-dive dashboards as tables. Every event
source is first reduced to one row per person and day (or month), so joins
against visitors stay bounded per person however skewed the raw events
are, and every join keeps an equality on the person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.dates import month_start, utc_date, week_monday
from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.operators.compare import CONTROL, pair_with_control
from splitlens.operators.funnel import CURATED_COLUMNS, VISITOR_KEYS, curated_columns, curated_from_stages
from splitlens.operators.quantiles import exact_quantile

TENURE_BANDS = ((90, "0-89"), (365, "90-364"))
TENURE_TOP_BAND = "365+"
EXISTING = "existing"
PROSPECT = "prospect"

SEGMENT_DIMENSIONS = ("region", "device_type", "package_group", "list_size_group")
DETAIL_DIMENSIONS = ("tenure_band", "customer_status", "promo_type", "usage_band")

TENURE_COLUMNS = ("tenure_days", "tenure_band", "customer_status", "cohort_week")
USAGE_COLUMNS = ("emails_sent", "logins", "features_adopted")
DETAIL_EXTRA_COLUMNS = (*TENURE_COLUMNS, "m1_retained", "m2_retained", "promo_type", *USAGE_COLUMNS)


def tenure_columns() -> list[Column]:
    """Tenure, tenure band, prospect or existing status and exposure-week cohort of a visitor row.

    The row carries ``exposure_date`` and the account's ``created_date``
    (null without an account). A person is existing when the account was
    created on or before the first exposure; tenure is the day count between.
    """
    e, c = F.col("exposure_date"), F.col("created_date")
    existing = c.isNotNull() & (c <= e)
    days = F.when(existing, F.datediff(e, c))
    band: Column | None = None
    for upper, label in TENURE_BANDS:
        band = F.when(days < upper, F.lit(label)) if band is None else band.when(days < upper, F.lit(label))
    band = band.when(days.isNotNull(), F.lit(TENURE_TOP_BAND))
    return [
        days.cast("int").alias("tenure_days"),
        band.alias("tenure_band"),
        F.when(existing, F.lit(EXISTING)).otherwise(F.lit(PROSPECT)).alias("customer_status"),
        week_monday(e).alias("cohort_week"),
    ]


def tenure_cohorts(stages: DataFrame) -> DataFrame:
    """Tenure, tenure band, exposure-week cohort and prospect or existing status per visitor."""
    return stages.select(*VISITOR_KEYS, *tenure_columns())


def subscription_months(subscriptions: DataFrame) -> DataFrame:
    """Distinct (person, month) with a paid plan; several plans in a month count once."""
    return (
        subscriptions.select("person_id", month_start("active_month").alias("month"))
        .groupBy("person_id", "month")
        .agg(F.lit(True).alias("subscribed"))
    )


def booker_months(
    bookers: DataFrame, subscriptions: DataFrame, offsets: Sequence[int], as_of: str
) -> DataFrame:
    """Bookers expanded to one row per month offset ``k`` after the booking month.

    ``bookers`` carries ``person_id`` and ``booking_date``. Adds
    ``booking_month``, ``month_offset``, ``observable`` (month ``B + k`` has
    ended by ``as_of``) and ``retained`` (a subscription in that month). The
    subscription lookup is an equi-join on (person, month).
    """
    expanded = (
        bookers.withColumn("booking_month", month_start("booking_date"))
        .withColumn("month_offset", F.explode(F.array(*[F.lit(k) for k in offsets])))
        .withColumn("_month", F.add_months(F.col("booking_month"), F.col("month_offset")))
        .withColumn("observable", F.last_day("_month") <= F.lit(as_of).cast("date"))
    )
    months = subscription_months(subscriptions).withColumnRenamed("month", "_month")
    return (
        expanded.join(months, ["person_id", "_month"], "left")
        .withColumn("retained", F.col("observable") & F.coalesce(F.col("subscribed"), F.lit(False)))
        .drop("_month", "subscribed")
    )


def retention_flags(
    stages: DataFrame, subscriptions: DataFrame, as_of: str, months: Sequence[int] = (1, 2)
) -> DataFrame:
    """Month-k retention of each new booker (``m<k>_retained``); churn is the negation.

    Null for visitors without a new booking and for months that end after
    ``as_of``.
    """
    bookers = stages.filter(F.col("booking_date").isNotNull()).select(*VISITOR_KEYS, "booking_date")
    expanded = booker_months(bookers, subscriptions, months, as_of)
    flags = expanded.groupBy(*VISITOR_KEYS).agg(
        *[
            F.max(F.when((F.col("month_offset") == k) & F.col("observable"), F.col("retained"))).alias(
                f"m{k}_retained"
            )
            for k in months
        ]
    )
    return stages.select(*VISITOR_KEYS).join(flags, list(VISITOR_KEYS), "left")


def usage_daily(usage_events: DataFrame) -> DataFrame:
    """Usage per person, day and adopted feature: emails sent and logins."""
    kind = F.col("kind")
    return (
        usage_events.withColumn("event_date", utc_date("event_ts"))
        .withColumn("feature_key", F.when(kind == F.lit("feature_use"), F.col("feature")))
        .groupBy("person_id", "event_date", "feature_key")
        .agg(
            F.sum(F.when(kind == F.lit("email_sent"), F.col("quantity"))).alias("emails"),
            F.count_if(kind == F.lit("login")).alias("logins"),
        )
    )


def usage_metrics(stages: DataFrame, usage_events: DataFrame, window_days: int = 30) -> DataFrame:
    """Emails sent, logins and distinct features adopted in ``[exposure, exposure + window_days)``."""
    visitors = stages.select(*VISITOR_KEYS, "exposure_date")
    days = usage_daily(usage_events)
    joined = visitors.join(
        days,
        (visitors["person_id"] == days["person_id"])
        & (days["event_date"] >= visitors["exposure_date"])
        & (days["event_date"] < F.date_add(visitors["exposure_date"], window_days)),
        "left",
    )
    return joined.groupBy(visitors["experiment_name"], visitors["person_id"]).agg(
        F.coalesce(F.sum("emails"), F.lit(0)).cast("bigint").alias("emails_sent"),
        F.coalesce(F.sum("logins"), F.lit(0)).cast("bigint").alias("logins"),
        F.countDistinct("feature_key").alias("features_adopted"),
    )


def experiment_details(
    stages: DataFrame,
    subscriptions: DataFrame,
    usage_events: DataFrame,
    as_of: str,
    window_days: int = 30,
    months: Sequence[int] = (1, 2),
) -> DataFrame:
    """Curated outcomes plus tenure, cohort, retention, promo type and usage; one row per visitor.

    The same values as :func:`tenure_cohorts`, :func:`retention_flags` and
    :func:`usage_metrics` joined to the curated rows, computed in one pass:
    the visitor columns are projected once, then every visitor meets its
    person's usage days and subscription months in a single left join keyed
    on the person, and window aggregates over the visitor fold them back,
    keeping one row per visitor. Visitor rows arrive partitioned by person
    and sorted by visitor, so when the facts side is broadcast neither the
    join nor the windows move or re-sort them, and the funnel behind
    ``stages`` runs once. A visitor's distinct features are a set bounded
    by the feature catalogue.
    """
    keys = list(VISITOR_KEYS)
    booking_month = month_start("booking_date")
    targets = {k: F.add_months(booking_month, k) for k in months}
    visitors = stages.select(
        *curated_columns(),
        "promo_type",
        *tenure_columns(),
        "exposure_date",
        *[targets[k].alias(f"_target_{k}") for k in months],
        *[(F.last_day(targets[k]) <= F.lit(as_of).cast("date")).alias(f"_observable_{k}") for k in months],
    )
    usage = usage_daily(usage_events).select(
        "person_id", F.col("event_date").alias("_fact_date"), F.lit(False).alias("_is_month"),
        "emails", "logins", "feature_key",
    )
    paid = subscription_months(subscriptions).select(
        "person_id", F.col("month").alias("_fact_date"), F.lit(True).alias("_is_month"),
        F.lit(None).cast("bigint").alias("emails"), F.lit(None).cast("bigint").alias("logins"),
        F.lit(None).cast("string").alias("feature_key"),
    )
    facts = usage.unionByName(paid)
    fact_date = facts["_fact_date"]
    in_usage_window = (~facts["_is_month"]) & (fact_date >= visitors["exposure_date"]) & (
        fact_date < F.date_add(visitors["exposure_date"], window_days)
    )
    retention_month = facts["_is_month"] & fact_date.isin(*[visitors[f"_target_{k}"] for k in months])
    joined = visitors.join(
        facts, (visitors["person_id"] == facts["person_id"]) & (in_usage_window | retention_month), "left"
    ).drop(facts["person_id"])
    # A visitor's matched facts are unique on this key, so the row holding
    # the smallest one stands for the visitor (the only row without facts).
    fact_key = F.struct(
        F.coalesce(F.col("_is_month"), F.lit(False)),
        F.coalesce(F.col("_fact_date"), F.to_date(F.lit("1970-01-01"))),
        F.col("feature_key").isNull(),
        F.coalesce(F.col("feature_key"), F.lit("")),
    )
    w = Window.partitionBy(*keys)
    folded = joined.withColumn("_key", fact_key).select(
        *[c for c in visitors.columns if not c.startswith("_")],
        *[
            F.when(
                F.col(f"_observable_{k}"),
                F.coalesce(
                    F.max(F.col("_is_month") & (F.col("_fact_date") == F.col(f"_target_{k}"))).over(w), F.lit(False)
                ),
            ).alias(f"m{k}_retained")
            for k in months
        ],
        F.coalesce(F.sum("emails").over(w), F.lit(0)).cast("bigint").alias("emails_sent"),
        F.coalesce(F.sum("logins").over(w), F.lit(0)).cast("bigint").alias("logins"),
        F.size(F.collect_set("feature_key").over(w)).cast("bigint").alias("features_adopted"),
        (F.col("_key") == F.min("_key").over(w)).alias("_representative"),
    )
    return folded.filter(F.col("_representative")).select(
        *CURATED_COLUMNS,
        *TENURE_COLUMNS,
        *[f"m{k}_retained" for k in months],
        "promo_type",
        *USAGE_COLUMNS,
    )


def clean_bookers(stages: DataFrame) -> DataFrame:
    """Uncontaminated new bookers with their variant and booking date."""
    return stages.filter(
        F.col("booking_date").isNotNull() & (F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
    ).select(*VISITOR_KEYS, "variant", "booking_date")


def retention_curve(stages: DataFrame, subscriptions: DataFrame, as_of: str, horizon: int = 6) -> DataFrame:
    """Share of observable new bookers still subscribed 1..``horizon`` months after booking."""
    rows = booker_months(clean_bookers(stages), subscriptions, range(1, horizon + 1), as_of)
    return (
        rows.groupBy("experiment_name", "variant", "month_offset")
        .agg(F.count_if("observable").alias("observable"), F.count_if("retained").alias("retained"))
        .withColumn(
            "retention_rate",
            F.try_divide(F.col("retained").cast("double"), F.col("observable").cast("double")),
        )
        .select("experiment_name", "variant", F.col("month_offset").cast("int"), "observable", "retained", "retention_rate")
    )


def cohort_retention_matrix(
    stages: DataFrame, subscriptions: DataFrame, as_of: str, horizon: int = 6
) -> DataFrame:
    """Bookers by booking-month cohort and months since booking (0..``horizon``)."""
    rows = booker_months(clean_bookers(stages), subscriptions, range(0, horizon + 1), as_of)
    return rows.groupBy("experiment_name", "variant", "booking_month", "month_offset").agg(
        F.count_if("observable").alias("observable"), F.count_if("retained").alias("retained")
    ).select(
        "experiment_name", "variant", "booking_month", F.col("month_offset").cast("int"), "observable", "retained"
    )


def segment_comparison(rows: DataFrame, dims: Sequence[str], distinct_users: bool = True) -> DataFrame:
    """Treatment against control inside each segment, one dimension at a time.

    Rows are unpivoted to (dimension, segment) pairs, dropping null segment
    values, then summarised per variant and paired with the same segment's
    control. ``distinct_users`` counts distinct ``user_id`` (user-level
    extracts with repeats); otherwise every row is a user.
    """
    pairs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dims]
    )
    long = (
        rows.filter(F.col("variant").isNotNull())
        .select("experiment_name", "variant", "user_id", "is_converted", "nb_mrr", F.inline(pairs))
        .filter(F.col("segment").isNotNull())
    )
    users = F.countDistinct("user_id") if distinct_users else F.count(F.lit(1))
    summary = long.groupBy("experiment_name", "dimension", "segment", "variant").agg(
        users.alias("users"),
        F.count_if(F.col("is_converted")).alias("conversions"),
        F.avg("nb_mrr").alias("mean_nb_mrr"),
    )
    paired = pair_with_control(summary, ("users", "conversions", "mean_nb_mrr"), ("dimension", "segment"), CONTROL)
    rate_c = F.try_divide(F.col("control_conversions").cast("double"), F.col("control_users").cast("double"))
    rate_t = F.try_divide(F.col("conversions").cast("double"), F.col("users").cast("double"))
    return paired.select(
        "experiment_name",
        "variant",
        "dimension",
        "segment",
        "control_users",
        "users",
        rate_c.alias("control_conversion_rate"),
        rate_t.alias("conversion_rate"),
        F.when(F.col("control_conversions") != 0, (rate_t - rate_c) / rate_c).alias("conversion_lift"),
        F.col("control_mean_nb_mrr").alias("control_mean_nb_mrr"),
        "mean_nb_mrr",
        (F.col("mean_nb_mrr") - F.col("control_mean_nb_mrr")).alias("nb_mrr_diff"),
    )


def with_usage_band(details: DataFrame) -> DataFrame:
    """Add ``usage_band``: ``none`` without logins, ``light`` below 5, else ``heavy``."""
    logins = F.col("logins")
    band = F.when(logins == 0, F.lit("none")).when(logins < 5, F.lit("light")).when(logins.isNotNull(), F.lit("heavy"))
    return details.withColumn("usage_band", band)


def details_segment_performance(details: DataFrame) -> DataFrame:
    """Treatment against control within tenure, status, promo and usage segments."""
    clean = with_usage_band(details).filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
    return segment_comparison(clean, DETAIL_DIMENSIONS, distinct_users=False)


def _sent_if_few(table: DataFrame, most: int = 10_000) -> DataFrame:
    """The table as a side of a join. It is run, and sent to every task if it has at most ``most`` rows."""
    rows = table.limit(most + 1).collect()
    return F.broadcast(table.sparkSession.createDataFrame(rows, table.schema)) if len(rows) <= most else table


def outlier_slice(rows: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Rows whose ``nb_mrr`` exceeds the experiment's ``quantile``, pooled over variants.

    Each gets its share of the variant's total ``nb_mrr``. The threshold is
    exact (see :func:`splitlens.operators.quantiles.exact_quantile`).
    Thresholds and totals are worked out first, one row per variant, and go
    to the rows, which are never shuffled on their few experiments.
    """
    population = rows.filter(F.col("variant").isNotNull() & F.col("nb_mrr").isNotNull())
    threshold = exact_quantile(population, ["experiment_name"], "nb_mrr", quantile, alias="threshold")
    totals = population.groupBy("experiment_name", "variant").agg(F.sum("nb_mrr").alias("_total"))
    limits = _sent_if_few(totals.join(threshold, "experiment_name"))
    outliers = population.join(limits, ["experiment_name", "variant"]).filter(F.col("nb_mrr") > F.col("threshold"))
    return outliers.select(
        "experiment_name",
        "variant",
        "user_id",
        "nb_mrr",
        "threshold",
        F.try_divide(F.col("nb_mrr"), F.col("_total")).alias("share_of_variant"),
    )


def outlier_threshold_approx(rows: DataFrame, quantile: float = 0.99, accuracy: int = 10_000) -> DataFrame:
    """Approximate ``quantile`` of ``nb_mrr`` per experiment from a mergeable sketch.

    Rank error at most ``n / accuracy``: one pass, no per-value exchange.
    """
    population = rows.filter(F.col("variant").isNotNull() & F.col("nb_mrr").isNotNull())
    return population.groupBy("experiment_name").agg(
        F.percentile_approx("nb_mrr", quantile, accuracy).alias("threshold")
    )
