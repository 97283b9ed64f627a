"""Survival, drivers of a lift, matching and resampled intervals against plain computations of the same figures."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import variance

import numpy as np
import pytest

from splitlens.operators import survival

CLEAN = "Not Contaminated"


def test_survival_counts_persons_who_stay_and_tests_against_control(spark):
    """Bookers of September 2025; ended months up to October 2026. Person 4 leaves in month 2 and comes back."""
    booked, cut = dt.date(2025, 9, 15), "2026-01-31"
    paid = {1: [1, 2, 3, 4], 2: [1], 3: [], 4: [1, 3, 4], 5: [1, 2, 3, 4], 6: [0, 1, 2], 7: [1]}
    variant = {1: "control", 2: "control", 3: "control", 4: "t", 5: "t", 6: "t", 7: "alone"}
    rows = [("other" if v == "alone" else "e", p, v, booked, CLEAN) for p, v in variant.items()]
    rows += [("e", 8, "t", dt.date(2026, 1, 2), CLEAN), ("e", 9, "t", booked, "Contaminated"), ("e", 10, "t", None, CLEAN)]
    stages = spark.createDataFrame(rows, "experiment_name string, person_id long, variant string, booking_date date, contamination_flag string")
    months = [(p, dt.date(2025 + (8 + k) // 12, (8 + k) % 12 + 1, 1)) for p, ks in paid.items() for k in ks] * 2
    found = survival.churn_comparison(stages, spark.createDataFrame(months, "person_id long, active_month date"), cut).collect()
    table = {(r.variant, r.month_offset): r for r in found}
    counts = {key: (r.at_risk, r.churned) for key, r in table.items()}
    assert counts == {
        ("control", 1): (3, 1), ("control", 2): (2, 1), ("control", 3): (1, 0), ("control", 4): (1, 0),
        ("t", 1): (3, 0), ("t", 2): (3, 1), ("t", 3): (2, 1), ("t", 4): (1, 0), ("alone", 1): (1, 0), ("alone", 2): (1, 1),
    }
    assert table["control", 4].survival == pytest.approx(1 / 3) and table["t", 4].survival == pytest.approx(1 / 3)
    excess = (0 - 1 * 3 / 6) + (1 - 2 * 3 / 5)
    spread = 3 * 3 * 1 * 5 / (36 * 5) + 3 * 2 * 2 * 3 / (25 * 4)
    assert table["t", 2].p_value == pytest.approx(math.erfc(abs(excess) / math.sqrt(2 * spread)))
    assert all(r.p_value is None for r in found if r.variant != "t")
