"""Random cohorts: the Spark readout equals a plain-Python computation of the same formulas."""

from __future__ import annotations

import math
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_frequentist import clean, row

from splitlens.operators import frequentist

USER = st.tuples(
    st.sampled_from(["control", "treatment"]),
    st.integers(0, 1),
    st.integers(0, 1),
    st.sampled_from([0.0, 0.0, 10.0, 25.0, 99.5]),
)


def brute_z(x_c, n_c, x_t, n_t):
    pooled = (x_c + x_t) / (n_c + n_t)
    var = pooled * (1 - pooled) * (1 / n_c + 1 / n_t)
    if not (0 < pooled < 1) or var <= 0:
        return None
    z = (x_t / n_t - x_c / n_c) / math.sqrt(var)
    return z, math.erfc(abs(z) / math.sqrt(2))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(USER, min_size=2, max_size=40))
def test_report_equals_brute_force(spark, users):
    rows = [row(i, v, act=a, conv=a * c, mrr=m if a * c else 0.0) for i, (v, a, c, m) in enumerate(users)]
    got = {r.metric: r for r in frequentist.frequentist_report(clean(spark, rows)).collect()}
    arms = {v: [u for u in users if u[0] == v] for v in ("control", "treatment")}
    if not arms["control"] or not arms["treatment"]:
        assert got == {}
        return
    n_c, n_t = len(arms["control"]), len(arms["treatment"])
    for metric, pick in (("activation_rate", lambda u: u[1]), ("conversion_rate", lambda u: u[1] * u[2])):
        x_c, x_t = sum(map(pick, arms["control"])), sum(map(pick, arms["treatment"]))
        expected = brute_z(x_c, n_c, x_t, n_t)
        if expected is None:
            assert metric not in got
        else:
            assert got[metric].statistic == pytest.approx(expected[0], rel=1e-9, abs=1e-12)
            assert got[metric].p_value == pytest.approx(expected[1], rel=1e-6, abs=1e-15)
    money = {v: [u[3] if u[1] * u[2] else 0.0 for u in arms[v]] for v in arms}
    sd_c = statistics.stdev(money["control"]) if n_c > 1 else None
    sd_t = statistics.stdev(money["treatment"]) if n_t > 1 else None
    welch = got.get("average_nb_mrr_per_user")
    if n_c < 2 or n_t < 2 or (sd_c == 0 and sd_t == 0):
        assert welch is None
    else:
        v_c, v_t = sd_c**2 / n_c, sd_t**2 / n_t
        t = (statistics.fmean(money["treatment"]) - statistics.fmean(money["control"])) / math.sqrt(v_c + v_t)
        assert welch.statistic == pytest.approx(t, rel=1e-9, abs=1e-12)
