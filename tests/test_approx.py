"""Sketch-based queries against exact brute force, within their stated error."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitlens.plans import staging_queries


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_approximate_users_are_close_to_exact(spark, folder):
    keys = ["experiment_name", "variant", "region"]
    exact = {
        tuple(r[k] for k in keys): r["users"]
        for r in staging_queries.clean_cohort(spark, folder).groupBy(*keys).agg(F.countDistinct("user_id").alias("users")).collect()
    }
    approx = {tuple(r[k] for k in keys): r["users"] for r in staging_queries.segment_users_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        # rsd 0.01: four standard deviations, and never more than a couple of users on tiny groups.
        assert abs(approx[key] - n) <= max(2, 0.04 * n), (key, approx[key], n)


def test_approximate_threshold_rank_error_is_bounded(spark, folder):
    """The sketch answer sits within ``n / accuracy`` ranks of the 99th percentile."""
    clean = staging_queries.clean_cohort(spark, folder).filter(F.col("variant").isNotNull() & F.col("nb_mrr").isNotNull())
    values: dict[str, list[float]] = {}
    for r in clean.select("experiment_name", "nb_mrr").collect():
        values.setdefault(r.experiment_name, []).append(r.nb_mrr)
    got = {r.experiment_name: r.threshold for r in staging_queries.outlier_threshold_approx(spark, folder).collect()}
    assert got.keys() == values.keys()
    for exp, vs in values.items():
        arr = np.sort(np.asarray(vs))
        n = len(arr)
        target = 0.99 * n
        below = int(np.searchsorted(arr, got[exp], side="left"))
        upto = int(np.searchsorted(arr, got[exp], side="right"))
        slack = n / 10_000 + 1
        assert below - slack <= target <= upto + slack, (exp, got[exp], below, upto, target)
