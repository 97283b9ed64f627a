"""Declared schemas of every table the engine reads.

Reading with a declared schema (never inference) keeps types stable from run
to run and lets a CSV header be matched by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# User-level outcomes extract, as loaded from an upstream warehouse.
STAGING = _schema(
    ("user_id", LongType()),
    ("experiment_name", StringType()),
    ("variant", StringType()),
    ("first_exposure_date", DateType()),
    ("region", StringType()),
    ("device_type", StringType()),
    ("package_group", StringType()),
    ("list_size_group", StringType()),
    ("is_eligible_visitor", IntegerType()),
    ("is_activated", IntegerType()),
    ("is_converted", IntegerType()),
    ("new_booking_flag", IntegerType()),
    ("nb_mrr", DoubleType()),
    ("total_revenue", DoubleType()),
    ("contamination_flag", StringType()),
    ("duplication_rank", IntegerType()),
)

STAGING_COLUMNS = tuple(f.name for f in STAGING.fields)

FLAG_COLUMNS = ("is_eligible_visitor", "is_activated", "is_converted", "new_booking_flag")
AMOUNT_COLUMNS = ("nb_mrr", "total_revenue")

EXPERIMENTS = _schema(
    ("experiment_name", StringType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("variants", ArrayType(StringType())),
    ("owner_team", StringType()),
    ("hypothesis", StringType()),
    ("created_ts", TimestampType()),
)

WEB_HITS = _schema(
    ("hit_id", LongType()),
    ("ts", TimestampType()),
    ("ingest_ts", TimestampType()),
    ("user_id", LongType()),
    ("session_id", LongType()),
    ("hit_type", StringType()),
    ("experiment_name", StringType()),
    ("variant", StringType()),
    ("page_url", StringType()),
    ("device_type", StringType()),
    ("traffic_source", StringType()),
    ("region", StringType()),
    ("user_agent", StringType()),
)

ID_LINKS = _schema(
    ("user_id", LongType()),
    ("person_id", LongType()),
    ("link_method", StringType()),
    ("linked_ts", TimestampType()),
)

ACCOUNTS = _schema(
    ("person_id", LongType()),
    ("user_type", StringType()),
    ("home_region", StringType()),
    ("package_group", StringType()),
    ("list_size_group", StringType()),
    ("created_date", DateType()),
    ("promo_type", StringType()),
    ("is_fraud", BooleanType()),
    ("is_closed", BooleanType()),
    ("updated_ts", TimestampType()),
)

FINANCE_EVENTS = _schema(
    ("finance_id", LongType()),
    ("person_id", LongType()),
    ("event_ts", TimestampType()),
    ("kind", StringType()),
    ("mrr", DoubleType()),
    ("source_system", StringType()),
    ("loaded_ts", TimestampType()),
)

STEP_EVENTS = _schema(
    ("step_event_id", LongType()),
    ("person_id", LongType()),
    ("event_ts", TimestampType()),
    ("step", StringType()),
    ("phase", StringType()),
)

USAGE_EVENTS = _schema(
    ("usage_id", LongType()),
    ("person_id", LongType()),
    ("event_ts", TimestampType()),
    ("kind", StringType()),
    ("feature", StringType()),
    ("quantity", IntegerType()),
)

SUBSCRIPTIONS = _schema(
    ("person_id", LongType()),
    ("active_month", DateType()),
    ("plan", StringType()),
    ("mrr", DoubleType()),
)

EXPERIMENT_PLANS = StructType(
    [
        StructField("experiment_name", StringType(), True),
        StructField("launch_date", DateType(), True),
        StructField(
            "planned_split",
            ArrayType(StructType([StructField("variant", StringType(), True), StructField("share", DoubleType(), True)])),
            True,
        ),
    ]
)

RAW_TABLES: dict[str, StructType] = {
    "experiments": EXPERIMENTS,
    "experiment_plans": EXPERIMENT_PLANS,
    "web_hits": WEB_HITS,
    "id_links": ID_LINKS,
    "accounts": ACCOUNTS,
    "finance_events": FINANCE_EVENTS,
    "step_events": STEP_EVENTS,
    "usage_events": USAGE_EVENTS,
    "subscriptions": SUBSCRIPTIONS,
    "outcomes_staging": STAGING,
}
