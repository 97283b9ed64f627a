"""What each experiment earned: recurring revenue paid after exposure, treatment over control."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.functions.dates import month_start
from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.operators.compare import pair_with_control

#: Two-sided 95% point of the normal distribution.
Z_95 = 1.959964


def revenue_impact(outcomes: DataFrame, subscriptions: DataFrame, as_of: str, horizon: int = 6) -> DataFrame:
    """Revenue of treatment persons beyond that of as many control persons, 0 to ``horizon`` months on.

    A person's revenue at offset ``k`` is all they paid from the month of first exposure to ``k`` months
    later, on any plan. Only persons for whom that last month has ended by ``as_of`` count. The interval
    is the 95% normal one of the difference of means, and null where an arm has one person.
    """
    paid = subscriptions.groupBy("person_id", month_start("active_month").alias("month")).agg(F.sum("mrr").alias("mrr"))
    persons = outcomes.filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION)).select(
        "experiment_name", "variant", F.col("person_id").alias("visitor"), month_start("first_exposure_date").alias("exposed")
    )
    in_reach = F.col("month").between(F.col("exposed"), F.add_months("exposed", horizon))
    months_on = F.months_between("month", "exposed")
    sums = [F.sum(F.when(months_on <= k, F.col("mrr"))).alias(f"revenue_{k}") for k in range(horizon + 1)]
    revenue = (
        persons.join(paid, (F.col("visitor") == F.col("person_id")) & in_reach, "left")
        .groupBy("visitor", "experiment_name", "variant", "exposed")
        .agg(*sums)
    )
    offsets = F.array(*[F.struct(F.lit(k).alias("month_offset"), F.coalesce(f"revenue_{k}", F.lit(0.0)).alias("revenue")) for k in range(horizon + 1)])
    observed = revenue.select("experiment_name", "variant", "exposed", F.inline(offsets)).filter(
        F.last_day(F.add_months("exposed", F.col("month_offset"))) <= F.lit(as_of).cast("date")
    )
    arms = observed.groupBy("experiment_name", "variant", "month_offset").agg(
        F.count("revenue").alias("persons"),
        F.avg("revenue").alias("mean_revenue"),
        (F.var_samp("revenue") / F.count("revenue")).alias("error"),
    )
    paired = pair_with_control(arms, ["persons", "mean_revenue", "error"], by=["month_offset"])
    gain = F.col("mean_revenue") - F.col("control_mean_revenue")
    margin = Z_95 * F.sqrt(F.col("control_error") + F.col("error"))
    return paired.select(
        "experiment_name",
        "variant",
        "month_offset",
        "control_persons",
        "persons",
        "control_mean_revenue",
        "mean_revenue",
        (gain * F.col("persons")).alias("incremental_revenue"),
        ((gain - margin) * F.col("persons")).alias("incremental_low"),
        ((gain + margin) * F.col("persons")).alias("incremental_high"),
    )
