"""Typed outcomes and the clean analysis cohort.

The staging extract carries funnel flags as integers. ``typed_outcomes``
casts them (any non-zero value is true, as a SQL cast to boolean does) and
``clean_cohort`` keeps the rows an analysis may count: eligible visitors,
uncontaminated, primary representation of the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.sources import schemas

CLEAN_CONTAMINATION = "Not Contaminated"
PRIMARY_RANK = 1


class UnknownExperimentError(ValueError):
    """Raised when a named experiment has no rows."""


def typed_outcomes(staging: DataFrame) -> DataFrame:
    """Project the sixteen staging columns; flags become boolean, amounts double.

    No row is dropped. Null stays null.
    """
    cols = []
    for f in schemas.STAGING.fields:
        c = F.col(f.name)
        if f.name in schemas.FLAG_COLUMNS:
            c = c.cast("boolean")
        elif f.name in schemas.AMOUNT_COLUMNS:
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return staging.select(*cols)


def is_clean() -> F.Column:
    """Eligible, exactly ``Not Contaminated`` and of rank 1; null in any of them is not clean."""
    return (
        F.col("is_eligible_visitor")
        & (F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
        & (F.col("duplication_rank") == F.lit(PRIMARY_RANK))
    )


def clean_cohort(outcomes: DataFrame) -> DataFrame:
    """Rows of the typed outcomes that an analysis counts. Repeated rows stay repeated."""
    return outcomes.filter(is_clean())


def require_experiment(outcomes: DataFrame, experiment_name: str) -> None:
    """Raise :class:`UnknownExperimentError` when no row carries ``experiment_name``.

    Runs a small job that stops at the first matching row.
    """
    hit = outcomes.filter(F.col("experiment_name") == F.lit(experiment_name)).limit(1)
    if hit.isEmpty():
        raise UnknownExperimentError(f"no rows for experiment {experiment_name!r}")


def experiment_cohort(outcomes: DataFrame, experiment_name: str) -> DataFrame:
    """The clean cohort of one experiment, matched exactly by name.

    Raises when the experiment has no rows at all, so a typo is an error and
    not an empty readout.
    """
    require_experiment(outcomes, experiment_name)
    return clean_cohort(outcomes).filter(F.col("experiment_name") == F.lit(experiment_name))
