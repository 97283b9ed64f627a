"""Exact grouped quantiles against NumPy on the same values.

A small ``accuracy`` makes each bucket hold many distinct values, as the
buckets of very large groups do.
"""

from __future__ import annotations

import numpy as np
import pytest

from splitlens.operators.quantiles import exact_quantile


def _groups(seed: int) -> dict[str, list[float | None]]:
    rng = np.random.default_rng(seed)
    return {
        # A hot group, heavy-tailed and with ties.
        "hot": list(np.round(rng.lognormal(3.0, 1.2, 30_000), 1)),
        "ties": [5.0] * 2_000 + [7.0] * 3 + [1.0] * 2,
        "few": [3.0, 1.0, 2.0],
        "one": [42.0],
        "with_nulls": [None, 10.0, None, 20.0, 30.0],
        "only_nulls": [None, None],
        "negative": list(rng.normal(-50.0, 10.0, 5_000)),
    }


@pytest.mark.parametrize("q", [0.0, 0.5, 0.9, 0.99, 1.0])
def test_matches_numpy(spark, q):
    groups = _groups(7)
    rows = [(g, None if v is None else float(v)) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: r.quantile for r in exact_quantile(df, ["g"], "v", q, accuracy=100).collect()}
    for g, values in groups.items():
        present = [v for v in values if v is not None]
        if not present:
            assert g not in got
            continue
        assert got[g] == pytest.approx(float(np.percentile(present, q * 100)), rel=1e-12, abs=1e-12), g


def test_default_accuracy(spark):
    values = [float(v) for v in range(1, 1001)]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    (r,) = exact_quantile(df, ["g"], "v", 0.99).collect()
    assert r.quantile == pytest.approx(float(np.percentile(values, 99)))


@pytest.mark.parametrize("q", [0.01, 0.37, 0.5, 0.99])
def test_target_ranks_split_across_buckets(spark, q):
    """Buckets hold a few values each, so the two order statistics around the
    target often sit in different buckets."""
    rng = np.random.default_rng(11)
    groups = {f"g{i}": list(rng.integers(0, 60, int(rng.integers(21, 300))).astype(float)) for i in range(12)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double").repartition(4)
    got = {r.g: r.quantile for r in exact_quantile(df, ["g"], "v", q, accuracy=2).collect()}
    for g, values in groups.items():
        assert got[g] == pytest.approx(float(np.percentile(values, q * 100)), rel=1e-12, abs=1e-12), g
