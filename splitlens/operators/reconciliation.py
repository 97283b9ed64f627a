"""Which experiment readout counts each booked amount, so that finance and experiment teams agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.functions.dates import month_start, utc_date
from splitlens.operators.cohort import CLEAN_CONTAMINATION


def person_progress(base: DataFrame) -> DataFrame:
    """How far each exposed person got in any experiment, from the base table's rows per assignment."""
    counted = F.col("is_eligible_visitor") & (F.col("duplication_rank") == 1)
    clean = F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION)

    def reached(column: str) -> Column:
        return F.coalesce(F.bool_or(counted & F.col(column).isNotNull()), F.lit(False))

    return base.groupBy("person_id").agg(
        F.collect_set(F.when(counted & clean, F.col("booking_finance_id"))).alias("new_bookings"),  # one per experiment at most
        F.min(F.when(counted & clean, F.col("booking_date"))).alias("booked_from"),
        F.min(F.when(counted & ~clean, F.col("booking_date"))).alias("contaminated_from"),
        reached("conversion_date").alias("converted"),
        reached("activation_date").alias("activated"),
        reached("person_id").alias("eligible"),
    )


def booking_reconciliation(finance_events: DataFrame, base: DataFrame) -> DataFrame:
    """Bookings, persons and booked recurring revenue per month and status.

    A booking is the new booking that a readout counts, a later one in its total revenue, or one that
    either would count if the person had seen one variant only. Otherwise the status tells how far the
    person got. Bookings sent twice count once; amounts that are not finite add nothing.
    """
    bookings = (
        finance_events.filter(F.col("kind") == "booking")
        .groupBy("finance_id")
        .agg(F.first(F.struct("person_id", "event_ts", "mrr")).alias("b"))
        .select("finance_id", "b.person_id", utc_date(F.col("b.event_ts")).alias("day"), F.col("b.mrr").alias("amount"))
    )
    status = (
        F.when(F.array_contains("new_bookings", F.col("finance_id")), "new_booking")
        .when(F.col("day") >= F.col("booked_from"), "follow_on")
        .when(F.col("day") >= F.col("contaminated_from"), "contaminated")
        .when(F.col("converted"), "converted")
        .when(F.col("activated"), "activated")
        .when(F.col("eligible"), "eligible")
        .when(F.col("eligible").isNotNull(), "exposed")
        .otherwise("not_exposed")
    )
    finite = F.when(F.abs("amount") < float("inf"), F.col("amount"))
    return (
        bookings.join(person_progress(base), "person_id", "left")
        .groupBy(month_start("day").alias("booking_month"), status.alias("status"))
        .agg(F.count("*").alias("bookings"), F.countDistinct("person_id").alias("persons"), F.coalesce(F.sum(finite), F.lit(0.0)).alias("mrr"))
    )
