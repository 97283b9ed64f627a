"""The one-pass deep-dive table equals the join of its separately checked parts."""

from __future__ import annotations

import os

import pytest
from helpers import assert_rows_match

from splitlens.operators import deepdive, funnel
from splitlens.plans.raw_queries import DEFAULT_AS_OF
from splitlens.sources.raw import RawSources


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_details_equal_joined_parts(spark, data_root, folder):
    src = RawSources.load(spark, os.path.join(data_root, folder))
    stages = funnel.outcome_stages(src)
    keys = list(funnel.VISITOR_KEYS)
    joined = (
        funnel.curated_from_stages(stages)
        .join(stages.select(*keys, "promo_type"), keys)
        .join(deepdive.tenure_cohorts(stages), keys, "left")
        .join(deepdive.retention_flags(stages, src.subscriptions, DEFAULT_AS_OF), keys, "left")
        .join(deepdive.usage_metrics(stages, src.usage_events), keys, "left")
        .select(*funnel.CURATED_COLUMNS, *deepdive.DETAIL_EXTRA_COLUMNS)
    )
    details = deepdive.experiment_details(stages, src.subscriptions, src.usage_events, DEFAULT_AS_OF)
    assert details.columns == joined.columns
    assert_rows_match(details, joined.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_base_table_agrees_with_the_funnel(spark, data_root, folder):
    """One row per assignment; the eligible rows carry exactly the funnel
    stages, every other row null dates and zero money."""
    from pyspark.sql import functions as F

    from splitlens.operators import assignments

    src = RawSources.load(spark, os.path.join(data_root, folder))
    base = funnel.base_experiment_table(src)
    assert base.count() == assignments.assignments(src.web_hits, src.id_links).count()
    staged = ["activation_date", "conversion_date", "booking_date", "booking_finance_id", "nb_mrr", "total_revenue"]
    eligible = base.filter(F.col("is_eligible_visitor")).select(*assignments.ASSIGNMENT_KEYS, *staged)
    stages = funnel.outcome_stages(src).select(*assignments.ASSIGNMENT_KEYS, *staged)
    assert_rows_match(eligible, stages.collect())
    others = base.filter(~F.col("is_eligible_visitor")).select(*staged).distinct().collect()
    assert [tuple(r) for r in others] in ([], [(None, None, None, None, 0.0, 0.0)])
