"""Exact grouped quantiles without gathering a group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation buffer, which
does not scale when one group holds a large share of the rows. Here rows are first counted per
distinct value, combined before the shuffle and spread by value, so a hot group is as well divided
as any. Values then fall into narrow buckets; a running sum over the counts of a group's buckets
finds the one or two that hold the target ranks, and only the values in those are ranked.

The result interpolates linearly between the order statistics at ``q * (n - 1)``, as
``numpy.percentile`` does by default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets per factor of e in the size of a value.
DEFAULT_ACCURACY = 10_000


def exact_quantile(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    q: float,
    accuracy: int = DEFAULT_ACCURACY,
    alias: str = "quantile",
) -> DataFrame:
    """One row per group with the exact ``q`` quantile of the non-null ``value_col``.

    ``accuracy`` sets how narrow the buckets are, about ``1 / accuracy`` of a value's size (and that
    much absolutely below 1). It decides how many values are ranked in one task, never the result.
    """
    keys = list(group_cols)
    values = df.select(*keys, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    # Rises with the value, so that equal values share a bucket and buckets are in order.
    bucket = F.floor(F.signum("_v") * F.log1p(F.abs("_v")) * accuracy)
    counts = values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", bucket)

    def ranked(rows: DataFrame, within: Sequence[str], order: str, before: Column) -> DataFrame:
        """Add the first and last rank, from 0, of the ``_n`` values that each row stands for."""
        so_far = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        last = before + F.sum("_n").over(so_far) - 1
        return rows.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)

    def holds(rank: str) -> Column:
        return F.col(rank).between(F.col("_first"), F.col("_last"))

    target = F.lit(q) * (F.sum("_n").over(Window.partitionBy(*keys)) - 1).cast("double")
    buckets = counts.groupBy(*keys, "_bucket").agg(F.sum("_n").alias("_n")).withColumn("_target", target)
    buckets = buckets.withColumn("_low", F.floor("_target")).withColumn("_high", F.ceil("_target"))
    chosen = ranked(buckets, keys, "_bucket", F.lit(0)).filter(holds("_low") | holds("_high"))
    chosen = chosen.select(*keys, "_bucket", F.col("_first").alias("_before"), "_target", "_low", "_high")
    inside = ranked(counts.join(chosen, [*keys, "_bucket"]), [*keys, "_bucket"], "_v", F.col("_before"))
    picked = inside.groupBy(*keys).agg(
        F.max(F.when(holds("_low"), F.col("_v"))).alias("_v_low"),
        F.max(F.when(holds("_high"), F.col("_v"))).alias("_v_high"),
        F.max(F.col("_target") - F.col("_low")).alias("_part"),
    )
    return picked.select(*keys, (F.col("_v_low") + F.col("_part") * (F.col("_v_high") - F.col("_v_low"))).alias(alias))
