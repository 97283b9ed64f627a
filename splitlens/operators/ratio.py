"""Was the planned traffic split kept? A broken randomisation shows here before any readout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.functions.stats import chi_square_p


def sample_ratio_check(assignments: DataFrame, plans: DataFrame) -> DataFrame:
    """Chi-square test per planned experiment of persons per variant against the planned shares.

    Each person counts once, in the variant of the rank-1 assignment. Shares are relative; a planned
    variant needs a finite share above 0, and shares of a variant listed twice add up. Persons in
    other variants are only counted. The test is null without persons or with fewer than two
    planned variants.
    """
    share = F.col("_plan.share")
    planned = (
        plans.select("experiment_name", F.explode("planned_split").alias("_plan"))
        .select("experiment_name", F.col("_plan.variant").alias("variant"), share.alias("share"))
        .filter(F.col("variant").isNotNull() & (F.col("share") > 0) & (F.col("share") < F.lit(float("inf"))))
        .groupBy("experiment_name", "variant")
        .agg(F.sum("share").alias("share"))
    )
    counted = assignments.filter(F.col("duplication_rank") == 1).groupBy("experiment_name", "variant").agg(F.count("*").alias("n"))
    arms = planned.join(counted, ["experiment_name", "variant"], "full").withColumn("n", F.coalesce("n", F.lit(0)))
    is_planned = F.col("share").isNotNull()
    totals = arms.groupBy("experiment_name").agg(
        F.sum(F.when(is_planned, F.col("n")).otherwise(0)).alias("persons"),
        F.sum(F.when(is_planned, F.lit(0)).otherwise(F.col("n"))).alias("unplanned_persons"),
        F.sum("share").alias("shares"),
        F.sum(F.col("n") * F.col("n") / F.col("share")).alias("squares"),
        F.count("share").alias("arms"),
    )
    persons, unplanned = (F.coalesce(c, F.lit(0)) for c in ("persons", "unplanned_persons"))
    tested = (persons > 0) & (F.col("arms") > 1)
    # sum((O - E)^2 / E) = sum(O^2 / E) - N, with E = N * share / shares
    chi_square = F.greatest(F.lit(0.0), F.col("squares") * F.col("shares") / persons - persons)
    freedom = (F.col("arms") - 1).cast("int")
    result = plans.select("experiment_name").join(totals, "experiment_name", "left").select(
        "experiment_name",
        persons.alias("persons"),
        unplanned.alias("unplanned_persons"),
        F.when(tested, chi_square).alias("chi_square"),
        F.when(tested, freedom).alias("degrees_of_freedom"),
    )
    return result.withColumn("p_value", chi_square_p(F.col("chi_square"), F.col("degrees_of_freedom")))
