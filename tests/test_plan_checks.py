"""Planned-split check, launch effects, the far Student tail and emptied experiments, by hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest
from pyspark.sql import functions as F

from splitlens.functions import stats
from splitlens.operators import bayesian, ratio
from splitlens.operators.frequentist import RATE_METRICS
from splitlens.sources import schemas, sinks


def test_split_is_compared_with_planned_shares(spark):
    split = [("control", 50.0), ("a", 25.0), ("a", 25.0), ("dropped", 0.0), (None, 9.0)]
    plans = spark.createDataFrame([("x", None, split), ("none", None, None), ("one", None, [("control", 1.0)])], schemas.EXPERIMENT_PLANS)
    people = [("x", "control", 1)] * 60 + [("x", "a", 1)] * 40 + [("x", " a", 1)] * 3 + [("x", "a", 2)] * 50 + [("one", "control", 1)]
    assigned = spark.createDataFrame(people, "experiment_name string, variant string, duplication_rank int")
    got = {r.experiment_name: r for r in ratio.sample_ratio_check(assigned, plans).collect()}
    assert (got["x"].persons, got["x"].unplanned_persons, got["x"].degrees_of_freedom) == (100, 3, 1)
    assert got["x"].chi_square == pytest.approx(4.0)
    assert got["x"].p_value == pytest.approx(math.erfc(math.sqrt(2.0)), rel=1e-9)
    assert (got["none"].persons, got["none"].p_value, got["one"].persons, got["one"].chi_square) == (0, None, 1, None)


def test_student_p_value_does_not_jump_between_its_two_forms(spark):
    rows = spark.createDataFrame([(t, df) for t in (0.5, 2.0, 5.0, 8.0) for df in (0.9999e8, 1.0001e8)], "t double, df double")
    got = {(r.t, r.df): r.p for r in rows.withColumn("p", stats.student_two_sided_p(F.col("t"), F.col("df"))).collect()}
    for t in (0.5, 2.0, 5.0, 8.0):
        assert got[t, 0.9999e8] == pytest.approx(got[t, 1.0001e8], rel=1e-7)


def test_an_experiment_can_be_emptied_and_others_keep_their_files(spark, scratch):
    path = f"{scratch}/published-{uuid.uuid4().hex[:8]}"
    table = spark.createDataFrame([("a/b: 50%", 1), ("b", 2)], "experiment_name string, n int")
    sinks.publish_by_experiment(table, path, replace_all=True)
    before = sinks.read_published(spark, path, table.schema).filter("n = 2").select(F.input_file_name()).collect()
    sinks.empty_experiments(spark, path, table.schema, ["a/b: 50%"])
    left = sinks.read_published(spark, path, table.schema)
    assert [tuple(r) for r in left.collect()] == [("b", 2)]
    assert left.select(F.input_file_name()).collect() == before


def test_prior_is_the_control_posterior_of_the_last_experiment_that_ended_before(spark):
    day = lambda d: dt.date(2024, 1, d)
    dates = [("a", 1, 5), ("b", 1, 5), ("c", 5, 9), ("d", 6, 9), ("no_control", 1, 6), ("e", 20, 30)]
    catalogue = spark.createDataFrame([(n, day(s), day(e)) for n, s, e in dates], "experiment_name string, start_date date, end_date date")
    controls = spark.createDataFrame([(n,) for n in "abcde"], "experiment_name string")
    found = {r[0]: r[1] for r in bayesian.earlier_experiments(catalogue, controls).collect()}
    assert found == {"a": None, "b": None, "c": None, "d": "a", "no_control": None, "e": "c"}
    rates = [(n, "control", m, 30, 100) for n in "ad" for m in ("activation_rate", "conversion_rate", "new_booking_rate")]
    rates = spark.createDataFrame(rates, "experiment_name string, variant string, metric string, successes long, trials long")
    names = [successes for _, successes in RATE_METRICS]
    row = {"experiment_name": "d", "variant": "t", "users": 100, "control_users": 100} | {n: 50 for n in names} | {f"control_{n}": 30 for n in names}
    got = bayesian.earlier_prior_report(spark.createDataFrame([row]), rates, catalogue).collect()
    assert len(got) == 3
    for r in got:
        assert (r.prior_experiment, r.prior_a, r.prior_b) == ("a", 31.0, 71.0)
        assert r.posterior_mean_control == pytest.approx(61 / 202, abs=0.002)
        assert r.posterior_mean_treatment == pytest.approx(81 / 202, abs=0.002)
