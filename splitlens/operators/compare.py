"""Pairing each treatment with its experiment's control.

Treatments are only ever compared with the control, never with each other.
Arms are already rolled up to one row per variant (and segment), so a window
over each experiment's few arms attaches the control, and the rows behind the
rollup are read and aggregated once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTROL = "control"


class MissingControlError(ValueError):
    """Raised when a named experiment has no control arm after cleaning."""


def pair_with_control(
    arms: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    control: str = CONTROL,
) -> DataFrame:
    """Put every non-control arm next to its control of the same ``experiment_name`` and ``by``.

    The control's ``measures`` come first, prefixed ``control_``; the
    treatment keeps the plain names. Experiments without a control give no
    rows. The variant must equal ``control`` exactly: ``Control`` is a
    treatment arm of its own.
    """
    keys = ["experiment_name", *by]
    own = F.when(F.col("variant") == F.lit(control), F.struct(*measures))
    paired = arms.withColumn("_control", F.max(own).over(Window.partitionBy(*keys)))
    return paired.filter((F.col("variant") != F.lit(control)) & F.col("_control").isNotNull()).select(
        *keys, "variant", *[F.col(f"_control.{m}").alias(f"control_{m}") for m in measures], *measures
    )


def missing_control_experiments(arms: DataFrame, control: str = CONTROL) -> DataFrame:
    """Experiments that have arms but no arm named exactly ``control``.

    ``arms`` is a per-variant rollup such as :func:`variant_counts`. One
    aggregation, no join. The reports skip these experiments.
    """
    return (
        arms.filter(F.col("variant").isNotNull())
        .groupBy("experiment_name")
        .agg(F.bool_or(F.col("variant") == F.lit(control)).alias("has_control"))
        .filter(~F.col("has_control"))
        .select("experiment_name")
    )


def require_control(arms: DataFrame, experiment_name: str, control: str = CONTROL) -> None:
    """Raise :class:`MissingControlError` when ``experiment_name`` has no control arm."""
    hit = arms.filter(
        (F.col("experiment_name") == F.lit(experiment_name)) & (F.col("variant") == F.lit(control))
    ).limit(1)
    if hit.isEmpty():
        raise MissingControlError(f"no {control!r} variant in experiment {experiment_name!r}")
