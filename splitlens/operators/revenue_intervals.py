"""Revenue effect of each treatment with resampled intervals, which assume no particular distribution."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.operators.compare import CONTROL, pair_with_control
from splitlens.sources.storage import checkpoint

AMOUNTS = ("nb_mrr", "total_revenue")
#: Times that each arm is drawn anew. The end of an interval then lies within 0.3 per cent of its quantile.
DRAWS = 3000
#: Paying persons that one task draws from at a time.
BLOCK = 2000
#: Fewer paying persons say too little about the largest amounts for an interval.
LEAST_PAYING = 20
ARM = ("experiment_name", "variant")


def _seed(*parts: object) -> np.random.Generator:
    return np.random.default_rng(crc32("\0".join(map(str, parts)).encode()))


def _deal_draws(draws: int):
    """How many of each new sample's persons come from each block of an arm."""

    def deal(arms: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arms:
            for arm in batch.to_pylist():
                # Block by block, from what the blocks before left over; the last share is that of all who paid nothing.
                rng, left, persons = _seed(arm["experiment_name"], arm["variant"]), np.full(draws, arm["persons"]), arm["persons"]
                for block in sorted(arm["blocks"], key=lambda b: b["block"]):
                    taken = rng.binomial(left, block["paying"] / persons)
                    left, persons = left - taken, persons - block["paying"]
                    yield pa.record_batch(
                        [pa.array([arm[c]]) for c in ARM] + [pa.array([block["block"]], pa.int64()), pa.array([taken.tolist()], pa.list_(pa.int64()))],
                        [*ARM, "block", "taken"],
                    )

    return deal


def _draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the amounts drawn from a block, for every new sample."""
    for batch in batches:
        for block in batch.to_pylist():
            amounts = np.array([[row[a] for a in AMOUNTS] for row in block["amounts"]], float)
            rng, sums = _seed(block["experiment_name"], block["variant"], block["block"]), []
            for taken in np.array_split(np.array(block["taken"]), 30):
                sums.append(rng.multinomial(taken, np.full(len(amounts), 1 / len(amounts))) @ amounts)
            total = np.concatenate(sums)
            yield pa.record_batch(
                [*(pa.array([block[c]] * len(total), pa.string()) for c in ARM), np.arange(len(total), dtype=np.int32), *total.T], [*ARM, "draw", *AMOUNTS]
            )


def resampled_means(persons: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Mean amounts of each arm drawn anew ``draws`` times, with replacement and at its own size.

    Persons who paid are dealt into blocks by their id. Each new sample first decides how many of its
    persons come from which block, then which ones, so no task holds an arm. All random numbers follow
    from names and ids: reruns give the same samples, however the rows are partitioned.
    """
    paying = (F.col("nb_mrr") != 0) | (F.col("total_revenue") != 0)
    sizes = checkpoint(persons.groupBy(*ARM).agg(F.count("*").alias("persons"), F.count_if(paying).alias("_paying")))
    block = F.pmod(F.xxhash64("person_id"), F.ceil(F.col("_paying") / BLOCK))
    dealt = persons.filter(paying).join(sizes, list(ARM)).select(*ARM, "person_id", *AMOUNTS, block.alias("block"))
    blocks = dealt.groupBy(*ARM, "block").agg(F.sort_array(F.collect_list(F.struct("person_id", *AMOUNTS))).alias("amounts"))
    blocks = checkpoint(blocks.withColumn("paying", F.size("amounts").cast("long")))
    arms = sizes.drop("_paying").join(blocks.groupBy(*ARM).agg(F.collect_list(F.struct("block", "paying")).alias("blocks")), list(ARM))
    taken = arms.mapInArrow(_deal_draws(draws), "experiment_name string, variant string, block long, taken array<long>")
    sums = blocks.join(taken, [*ARM, "block"]).select(*ARM, "block", "taken", "amounts").mapInArrow(
        _draw, "experiment_name string, variant string, draw int, nb_mrr double, total_revenue double"
    )
    exact = [F.sum(F.col(a).cast("decimal(38,6)")).cast("double").alias(a) for a in AMOUNTS]  # the same in any order
    total = sums.groupBy(*ARM, "draw").agg(*exact).join(sizes, list(ARM))
    return total.select(*ARM, "draw", *((F.col(a) / F.col("persons")).alias(a) for a in AMOUNTS))


def revenue_lift_intervals(outcomes: DataFrame, draws: int = DRAWS) -> DataFrame:
    """Difference and lift of mean revenue per treatment, each with a 95% interval from drawing both arms anew.

    Lift is null unless the control mean is above 0. Intervals are null where an arm has under
    LEAST_PAYING persons with an amount.
    """
    persons = outcomes.filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION)).select(*ARM, "person_id", *AMOUNTS)

    def long(table: DataFrame, *columns: str) -> DataFrame:
        return table.select(*ARM, *columns, F.inline(F.array(*(F.struct(F.lit(a).alias("metric"), F.col(a).alias("amount")) for a in AMOUNTS))))

    arms = long(persons).groupBy(*ARM, "metric").agg(F.avg("amount").alias("mean"), F.count_if(F.col("amount") != 0).alias("paying"))
    means = pair_with_control(arms, ("mean", "paying"), ("metric",))
    drawn = checkpoint(long(resampled_means(persons, draws), "draw"))
    control = drawn.filter(F.col("variant") == CONTROL).select("experiment_name", "metric", "draw", F.col("amount").alias("control"))
    diff = F.col("amount") - F.col("control")
    ends = F.array(F.lit(0.025), F.lit(0.975))
    intervals = (
        drawn.filter(F.col("variant") != CONTROL)
        .join(control, ["experiment_name", "metric", "draw"])
        .groupBy(*ARM, "metric")
        .agg(F.percentile(diff, ends).alias("_diff"), F.percentile(F.when(F.col("control") > 0, diff / F.col("control")), ends).alias("_lift"))
    )
    enough = F.least("paying", "control_paying") >= LEAST_PAYING
    diff, positive = F.col("mean") - F.col("control_mean"), F.col("control_mean") > 0
    return means.join(intervals, [*ARM, "metric"], "left").select(
        *ARM,
        "metric",
        diff.alias("diff"),
        *(F.when(enough, F.col("_diff")[i]).alias(f"diff_{end}") for i, end in enumerate(("low", "high"))),
        F.when(positive, diff / F.col("control_mean")).alias("lift"),
        *(F.when(enough & positive, F.col("_lift")[i]).alias(f"lift_{end}") for i, end in enumerate(("low", "high"))),
    )
