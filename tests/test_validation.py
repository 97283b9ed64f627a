"""Raw rows the build sets aside, each with its reason, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from helpers import assert_rows_match

from splitlens.plans import jobs
from splitlens.sources import schemas

UTC = dt.timezone.utc


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, tzinfo=UTC)


def hit(hit_id, user_id, exp, variant, day=12, hit_type="exposure"):
    return (hit_id, at(day), at(day), user_id, hit_id, hit_type, exp, variant, "/p", "mobile", "search", "EU", "ua")


def fin(fid, kind, mrr):
    return (fid, 1, at(12), kind, mrr, "billing", at(12))


def test_every_reason(spark):
    hits = [
        hit(1, 10, "exp", "control"),  # clean
        hit(2, None, "exp", "control"),  # anonymous
        hit(3, 11, None, "control"),  # no experiment
        hit(4, 12, "exp", None),  # no variant
        hit(5, 13, "other", "control"),  # unknown experiment
        hit(6, 14, "exp", "Control"),  # variant spelt differently
        hit(7, 15, "exp", "control", day=25),  # after the end
        hit(8, 16, "exp", "treatment", day=9),  # before the start
        hit(9, 17, "exp", "control"),  # delivered twice
        hit(9, 17, "exp", "control"),
        hit(10, None, None, None, hit_type="pageview"),  # not an exposure: never checked
    ]
    finance = [
        fin(1, "booking", 30.0),  # clean
        fin(2, "refund", None),  # unknown kind
        fin(3, "booking", None),  # booking without an amount
        fin(4, "activation", 5.0),  # amount on a non-booking row
        fin(5, "conversion", None),  # clean, delivered twice
        fin(5, "conversion", None),
    ]
    experiments = [("exp", dt.date(2024, 1, 10), dt.date(2024, 1, 20), ["control", "treatment"], "growth", "made-up", at(1))]
    out = jobs.raw_outcomes_validation(
        spark.createDataFrame(hits, schemas.WEB_HITS),
        spark.createDataFrame(finance, schemas.FINANCE_EVENTS),
        spark.createDataFrame(experiments, schemas.EXPERIMENTS),
    )
    assert out.columns == ["source", "record_id", "experiment_name", "reason"]
    assert_rows_match(
        out,
        [
            ("web_hits", 2, "exp", "anonymous_exposure"),
            ("web_hits", 3, None, "missing_experiment_or_variant"),
            ("web_hits", 4, "exp", "missing_experiment_or_variant"),
            ("web_hits", 5, "other", "unknown_experiment"),
            ("web_hits", 6, "exp", "variant_not_configured"),
            ("web_hits", 7, "exp", "outside_window"),
            ("web_hits", 8, "exp", "outside_window"),
            ("web_hits", 9, "exp", "redelivered"),
            ("finance_events", 2, None, "unknown_kind"),
            ("finance_events", 3, None, "booking_without_amount"),
            ("finance_events", 4, None, "amount_on_non_booking"),
            ("finance_events", 5, None, "redelivered"),
        ],
    )
