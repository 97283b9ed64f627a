"""Credit for booked revenue by the traffic source that last brought the person to the site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.functions.dates import month_start, utc_date
from splitlens.operators.assignments import identity_map


def new_bookings(finance_events: DataFrame) -> DataFrame:
    """Bookings of a finite amount above 0, each ``finance_id`` once."""
    mrr = F.col("mrr")
    booked = finance_events.filter((F.col("kind") == F.lit("booking")) & (mrr > 0) & (mrr < float("inf")))
    return booked.select("finance_id", "person_id", "event_ts", "mrr").distinct()


def last_touches(bookings: DataFrame, web_hits: DataFrame, id_links: DataFrame) -> DataFrame:
    """``traffic_source`` of the latest hit at or before each booking, under any id of its person.

    Bookings are looked up under each of the person's ids, so the hits need no identity join. They meet
    within one id and hour, which splits an id that holds a large share of all hits; only each hour's last
    row and the bookings then go on to the search across hours. Bookings without an earlier hit have no row.
    """
    links = identity_map(id_links)
    unlinked = bookings.select(F.col("person_id").alias("user_id")).distinct().join(links, "user_id", "left_anti")
    ids = links.unionByName(unlinked.withColumn("person_id", F.col("user_id")))
    hit = F.struct("ts", "hit_id", "traffic_source")
    hits = web_hits.filter(F.col("user_id").isNotNull() & F.col("traffic_source").isNotNull()).select("user_id", "ts", hit.alias("hit"))
    asked = bookings.join(ids, "person_id").select("user_id", F.col("event_ts").alias("ts"), "finance_id")
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000))
    rows = hits.unionByName(asked, allowMissingColumns=True).withColumn("hour", hour)

    # Ordered by time alone, a window's running maximum includes hits of the same instant.
    within = Window.partitionBy("user_id", "hour").orderBy("ts")
    reduced = rows.select(
        "user_id", "ts", "finance_id", F.max("hit").over(within).alias("hit"), F.lead("ts").over(within).isNull().alias("is_last")
    ).filter(F.col("is_last") | F.col("finance_id").isNotNull())
    across = Window.partitionBy("user_id").orderBy("ts")
    found = reduced.select("finance_id", F.max("hit").over(across).alias("hit")).filter(F.col("finance_id").isNotNull())
    return found.groupBy("finance_id").agg(F.max("hit").alias("hit")).select("finance_id", "hit.traffic_source")


def booking_source_attribution(finance_events: DataFrame, web_hits: DataFrame, id_links: DataFrame) -> DataFrame:
    """Bookings and booked recurring revenue per month and credited source; null where nothing led to them."""
    bookings = new_bookings(finance_events)
    credited = bookings.join(last_touches(bookings, web_hits, id_links), "finance_id", "left")
    return credited.groupBy(month_start(utc_date("event_ts")).alias("booking_month"), "traffic_source").agg(
        F.count("*").alias("bookings"), F.sum("mrr").alias("booked_mrr")
    )
