"""Whether customers won by a treatment stay longer than those won by control."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.dates import month_start
from splitlens.functions.stats import normal_two_sided_p
from splitlens.operators.compare import CONTROL
from splitlens.operators.deepdive import clean_bookers, subscription_months
from splitlens.operators.funnel import VISITOR_KEYS


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def months_stayed(bookers: DataFrame, subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Per booker, the months watched after the booking month, up to the first without a subscription.

    ``months`` counts the month of the churn as well; ``churned`` is false for persons who were still
    subscribed in the last month that had ended by ``as_of``. Bookers without an ended month drop out.
    """
    booked = month_start("booking_date")
    ended = _month_number(F.date_add(F.lit(as_of).cast("date"), 1)) - _month_number(booked) - 1
    paid = subscription_months(subscriptions).select(F.col("person_id").alias("_payer"), F.col("month").alias("_paid"))
    seen = bookers.withColumn("_ended", ended).filter(F.col("_ended") > 0)
    later = (F.col("person_id") == F.col("_payer")) & (F.col("_paid") > booked)
    offset = _month_number(F.col("_paid")) - _month_number(booked)
    grouped = seen.join(paid, later, "left").groupBy(*VISITOR_KEYS, "variant", "_ended").agg(F.sort_array(F.collect_set(offset)).alias("_paid"))
    # Of the sorted months paid for, those without a gap before them equal their position.
    stayed = F.least(F.size(F.filter("_paid", lambda month, at: month == at + 1)), F.col("_ended"))
    churned = stayed < F.col("_ended")
    return grouped.select(*VISITOR_KEYS, "variant", (stayed + churned.cast("int")).alias("months"), churned.alias("churned"))


def churn_comparison(stages: DataFrame, subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Survival of new bookers by month since booking, and a log-rank test of each variant against control.

    A person still subscribed at the end counts as at risk for the months seen and never as churned
    (product-limit estimate). The test at month k uses all months up to k in which both arms have
    persons at risk; its p-value is null for control itself and where nothing can differ.
    """
    stayed = months_stayed(clean_bookers(stages), subscriptions, as_of)
    ends = stayed.groupBy("experiment_name", "variant", "months").agg(F.count("*").alias("persons"), F.count_if("churned").alias("left"))
    # From here on there is one row per variant and month.
    month = F.explode(F.sequence(F.lit(1), F.col("months"))).alias("month_offset")
    table = (
        ends.select("experiment_name", "variant", "months", "persons", "left", month)
        .groupBy("experiment_name", "variant", "month_offset")
        .agg(F.sum("persons").alias("at_risk"), F.sum(F.when(F.col("months") == F.col("month_offset"), F.col("left")).otherwise(0)).alias("churned"))
    )
    control = table.filter(F.col("variant") == CONTROL).select("experiment_name", "month_offset", F.col("at_risk").alias("_c"), F.col("churned").alias("_dc"))
    so_far = Window.partitionBy("experiment_name", "variant").orderBy("month_offset")
    n_t, d_t = F.col("at_risk").cast("double"), F.col("churned").cast("double")
    n, d = n_t + F.col("_c"), d_t + F.col("_dc")
    excess = F.sum(d_t - d * n_t / n).over(so_far)
    variance = F.sum(n_t * (n - n_t) * d * (n - d) / (n * n * (n - 1))).over(so_far)
    tested = table.join(control, ["experiment_name", "month_offset"], "left").select(
        "experiment_name",
        "variant",
        F.col("month_offset").cast("int"),
        "at_risk",
        "churned",
        F.product(1 - d_t / n_t).over(so_far).alias("survival"),
        F.when((F.col("variant") != CONTROL) & (variance > 0), excess / F.sqrt(variance)).alias("_z"),
    )
    return tested.withColumn("p_value", normal_two_sided_p(F.col("_z"))).drop("_z")
