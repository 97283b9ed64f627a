"""Daily monitoring of running experiments that stays valid however often a team looks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.operators.compare import CONTROL


def sequential_monitoring(stages: DataFrame, tau: float = 0.02) -> DataFrame:
    """Running conversion of each treatment and its control, with an always-valid p-value per day.

    The p-value comes from a mixture sequential probability ratio test: the likelihood ratio of the
    difference so far against none is averaged over normal effects of deviation ``tau``, and the
    smallest inverse so far is the p-value, so it never rises and may be read every day. Days without
    a first exposure or conversion in either arm have no row.

    Persons are reduced to counts per arm and day first; all later steps handle only those.
    """
    clean = stages.filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
    moments = F.array(
        F.struct(F.col("exposure_date").alias("day"), F.lit(1).alias("exposed"), F.lit(0).alias("converted")),
        F.struct(F.col("conversion_date").alias("day"), F.lit(0).alias("exposed"), F.lit(1).alias("converted")),
    )
    daily = (
        clean.select("experiment_name", "variant", F.inline(moments))
        .filter(F.col("day").isNotNull())
        .groupBy("experiment_name", "variant", "day")
        .agg(F.sum("exposed").alias("exposed"), F.sum("converted").alias("converted"))
    )
    # A control's day counts for every treatment of its experiment.
    is_control = F.col("variant") == F.lit(CONTROL)
    arms = F.collect_set("variant").over(Window.partitionBy("experiment_name"))
    compared = F.when(is_control, F.array_remove("arms", CONTROL)).otherwise(F.array("variant"))
    shared = (
        daily.withColumn("arms", arms)
        .filter(F.array_contains("arms", CONTROL))
        .select("experiment_name", F.explode(compared).alias("treatment"), "day", is_control.alias("is_control"), "exposed", "converted")
        .groupBy("experiment_name", "treatment", "day")
        .agg(*[
            F.sum(F.when(F.col("is_control") == of_control, F.col(count)).otherwise(0)).alias(name)
            for name, of_control, count in (
                ("control_visitors", True, "exposed"),
                ("visitors", False, "exposed"),
                ("control_conversions", True, "converted"),
                ("conversions", False, "converted"),
            )
        ])
    )
    so_far = Window.partitionBy("experiment_name", "treatment").orderBy("day")
    counts = ["control_visitors", "visitors", "control_conversions", "conversions"]
    running = shared.select("experiment_name", F.col("treatment").alias("variant"), "treatment", "day", *[F.sum(c).over(so_far).alias(c) for c in counts])

    both = (F.col("visitors") > 0) & (F.col("control_visitors") > 0)
    diff = F.when(both, F.col("conversions") / F.col("visitors") - F.col("control_conversions") / F.col("control_visitors"))
    pooled = (F.col("conversions") + F.col("control_conversions")) / (F.col("visitors") + F.col("control_visitors"))
    variance = F.when(both, pooled * (1 - pooled) * (1 / F.col("control_visitors") + 1 / F.col("visitors")))
    v, effect = F.col("variance"), tau * tau
    # The inverse of the evidence, so that strong evidence runs to 0 and not beyond the largest double.
    inverse = F.sqrt((v + effect) / v) * F.exp(-effect * F.col("diff") * F.col("diff") / (2 * v * (v + effect)))
    return (
        running.withColumn("diff", diff)
        .withColumn("variance", variance)
        .withColumn("inverse", F.when(v > 0, inverse).otherwise(1.0))
        .select("experiment_name", "variant", "day", *counts, "diff", F.least(F.lit(1.0), F.min("inverse").over(so_far)).alias("p_value"))
    )
