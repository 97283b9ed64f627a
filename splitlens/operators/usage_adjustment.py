"""Experiment readout with the noise removed that product usage before exposure explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.functions.dates import utc_date
from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.operators.compare import pair_with_control
from splitlens.operators.quasi_experiment import METRICS


def earlier_usage(outcomes: DataFrame, usage_events: DataFrame, window_days: int = 30) -> DataFrame:
    """Clean outcomes with ``usage``: the person's events in the ``window_days`` days before first exposure."""
    daily = usage_events.groupBy(F.col("person_id").alias("user"), utc_date("event_ts").alias("used")).agg(F.count("*").alias("events"))
    persons = outcomes.filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION)).select(
        "person_id", "experiment_name", "variant", "first_exposure_date", *METRICS.values()
    )
    before = (F.col("used") < F.col("first_exposure_date")) & (F.col("used") >= F.date_sub("first_exposure_date", window_days))
    return (
        persons.join(daily, (F.col("person_id") == F.col("user")) & before, "left")
        .groupBy(persons.columns)
        .agg(F.coalesce(F.sum("events"), F.lit(0)).cast("double").alias("usage"))
    )


def usage_adjusted_report(outcomes: DataFrame, usage_events: DataFrame, window_days: int = 30) -> DataFrame:
    """Difference of each treatment from its control per metric, plain and adjusted for earlier usage.

    The adjusted metric is ``y - slope * usage``, with the least-squares slope over both arms. Usage before
    exposure cannot depend on the arm, so the effect stays unbiased while its error shrinks. Everything
    follows from each arm's means, variances and covariance, so persons are aggregated once. Errors are
    null where an arm has one person; the slope is 0 where usage does not vary.
    """
    x, y = F.col("usage"), F.col("y")
    values = [F.struct(F.lit(name).alias("metric"), F.col(c).cast("double").alias("y")) for name, c in METRICS.items()]
    moments = {
        "n": F.count("y"),
        "x": F.avg(x),
        "y": F.avg(y),
        "xx": F.var_pop(x),
        "yy": F.var_pop(y),
        "xy": F.covar_pop(x, y),
        "least": F.min(x),
        "most": F.max(x),
    }
    arms = (
        earlier_usage(outcomes, usage_events, window_days)
        .select("experiment_name", "variant", "usage", F.inline(F.array(*values)))
        .groupBy("experiment_name", "variant", "metric")
        .agg(*[value.alias(f"_{name}") for name, value in moments.items()])
    )
    paired = pair_with_control(arms, [f"_{name}" for name in moments], by=["metric"])

    def arm(name: str) -> tuple[Column, Column]:
        return F.col(f"control__{name}"), F.col(f"_{name}")

    n_c, n_t = arm("n")

    def both(product: str, first: str, second: str) -> Column:
        """Sum of products of deviations over the persons of both arms."""
        inside = n_c * arm(product)[0] + n_t * arm(product)[1]
        return inside + n_c * n_t / (n_c + n_t) * (arm(first)[1] - arm(first)[0]) * (arm(second)[1] - arm(second)[0])

    varies = F.least(*arm("least")) < F.greatest(*arm("most"))
    slope = F.col("slope")

    def error(variances: tuple[Column, Column]) -> Column:
        (of_control, of_treatment) = variances
        return F.when((n_c > 1) & (n_t > 1), F.sqrt(F.greatest(F.lit(0.0), of_control) / (n_c - 1) + F.greatest(F.lit(0.0), of_treatment) / (n_t - 1)))

    adjusted = tuple(yy - 2 * slope * xy + slope * slope * xx for yy, xy, xx in zip(arm("yy"), arm("xy"), arm("xx"), strict=True))
    diff = arm("y")[1] - arm("y")[0]
    return paired.withColumn("slope", F.when(varies, both("xy", "x", "y") / both("xx", "x", "x")).otherwise(0.0)).select(
        "experiment_name",
        "variant",
        "metric",
        "slope",
        diff.alias("diff"),
        error(arm("yy")).alias("std_error"),
        (diff - slope * (arm("x")[1] - arm("x")[0])).alias("adjusted_diff"),
        error(adjusted).alias("adjusted_std_error"),
    )
