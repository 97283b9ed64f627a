"""Experiments that disturb each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.operators.compare import CONTROL


def experiment_interactions(outcomes: DataFrame) -> DataFrame:
    """How a treatment's conversion lift differs for persons who also got another experiment's treatment.

    Persons in both experiments fall into four groups: treatment or control of the one, crossed with
    treatment or control of the other. Lifts that need an empty group are null. Each pair of experiments
    appears in both orders, as the conversion is that of the first one's row.

    A person's experiments are few, so pairing them within the person keeps the work near the number of
    outcomes; the pairs are counted per group of persons before anything else moves.
    """
    seen = F.struct("experiment_name", "variant", "is_converted")
    persons = (
        outcomes.filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
        .groupBy("person_id")
        .agg(F.collect_list(seen).alias("seen"))
        .filter(F.size("seen") > 1)
    )
    joint = (
        persons.select("seen", F.inline("seen"))
        .select("experiment_name", "variant", "is_converted", F.explode("seen").alias("other"))
        .filter(F.col("experiment_name") != F.col("other.experiment_name"))
    )
    groups = joint.groupBy(
        "experiment_name", "variant", F.col("other.experiment_name").alias("other_experiment"), F.col("other.variant").alias("other_variant")
    ).agg(F.struct(F.count("*").alias("n"), F.avg(F.col("is_converted").cast("double")).alias("rate")).alias("treated_with"))

    own, other = F.col("variant") == F.lit(CONTROL), F.col("other_variant") == F.lit(CONTROL)
    pair = ["experiment_name", "other_experiment"]
    group = F.col("treated_with")
    crossed = (
        groups.withColumn("control_with", F.max(F.when(own, group)).over(Window.partitionBy(*pair, "other_variant")))
        .withColumn("treated_without", F.max(F.when(other, group)).over(Window.partitionBy(*pair, "variant")))
        .withColumn("control_without", F.max(F.when(own & other, group)).over(Window.partitionBy(*pair)))
        .filter(~own & ~other)
    )
    names = ["treated_with", "control_with", "treated_without", "control_without"]
    rate = {name: F.col(f"{name}.rate") for name in names}
    size = {name: F.col(f"{name}.n") for name in names}
    noise = [rate[name] * (1 - rate[name]) / size[name] for name in names]
    lift_with = rate["treated_with"] - rate["control_with"]
    lift_without = rate["treated_without"] - rate["control_without"]
    return crossed.select(
        "experiment_name",
        "variant",
        "other_experiment",
        "other_variant",
        sum((F.coalesce(size[name], F.lit(0)) for name in names[1:]), size["treated_with"]).alias("persons"),
        lift_with.alias("lift_with_other"),
        lift_without.alias("lift_without_other"),
        (lift_with - lift_without).alias("interaction"),
        F.sqrt(noise[0] + noise[1] + noise[2] + noise[3]).alias("std_error"),
    )
