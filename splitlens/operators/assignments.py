"""From raw web hits to experiment assignments.

Web hits are the largest input and carry a hot key: a shared pseudo-user id
can hold a large share of all rows, in every arm. Each step here therefore
reduces before it joins. Exposures are deduplicated with a hash
aggregation over their projected columns (re-sent copies are identical, and
the key includes ``hit_id``, so a hot id spreads over all tasks), grouped to
one row per (experiment, logged id, variant) with map-side partial
aggregation (so a hot id collapses before the exchange), and only that small
assignment table meets the identity map. Assignments are then partitioned by
person once; the rank window and every later join on the person reuse that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from splitlens.operators.cohort import CLEAN_CONTAMINATION

CONTAMINATED = "Contaminated"
EXPOSURE = "exposure"

ASSIGNMENT_KEYS = ("experiment_name", "user_id", "variant")

#: 64-bit words of the bitmap that marks re-delivered hits: at most 2**20 short rows, whatever the input.
_BITMAP_WORDS = 1 << 20


def dedupe_web_hits(web_hits: DataFrame) -> DataFrame:
    """One row per ``hit_id``: re-delivered copies are identical, so any copy will do.

    Late and anonymous hits are kept. Idempotent.

    Only ids are shuffled to find the re-delivered ones. Their hashes are
    marked in a bitmap of bounded size that goes to every task. Hits without
    a mark are the only ones of their id and stay where they are; only the
    others, among them a few that share a mark by chance, are shuffled whole.
    """
    place = F.pmod(F.xxhash64("hit_id"), F.lit(_BITMAP_WORDS * 64))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    redelivered = web_hits.groupBy("hit_id").agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1)
    marks = redelivered.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_marks"))
    hits = web_hits.withColumn("_word", word).join(F.broadcast(marks), "_word", "left")
    marked = F.coalesce(F.getbit("_marks", bit), F.lit(0)) == 1
    once = hits.filter(~marked).select(*web_hits.columns)
    return once.unionByName(hits.filter(marked).select(*web_hits.columns).dropDuplicates(["hit_id"]))


def identity_map(id_links: DataFrame) -> DataFrame:
    """``user_id -> person_id`` with re-sent links collapsed (one person per id)."""
    return (
        id_links.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("person_id").alias("person_id"))
    )


def with_person(rows: DataFrame, id_links: DataFrame) -> DataFrame:
    """Add ``person_id``: the linked person of ``user_id``, else the id itself.

    A left join that never multiplies rows, because the map has one row per
    id. Callers reduce ``rows`` first (see :func:`first_exposure`), so a hot
    logged id is a handful of rows by the time it reaches this join.
    """
    links = identity_map(id_links).withColumnRenamed("person_id", "_linked_person")
    return rows.join(links, "user_id", "left").withColumn(
        "person_id", F.coalesce(F.col("_linked_person"), F.col("user_id"))
    ).drop("_linked_person")


def resolve_identity(web_hits: DataFrame, id_links: DataFrame) -> DataFrame:
    """Person of every logged hit: one row per distinct ``hit_id`` with a ``user_id``.

    This lookup must keep every hit, so it cannot reduce first, and a hot
    logged id sends all its hits to one join partition. That partition is
    left to adaptive execution's skew join, which measures the shuffled hit
    side, splits an oversized partition into tasks of the advisory size and
    copies only the matching partition of the identity map to each. A fixed
    salt would instead copy the whole map once per salt value and still
    leave each salted slice of a hot id growing with the data.
    """
    hits = web_hits.filter(F.col("user_id").isNotNull()).select("hit_id", "user_id").dropDuplicates(["hit_id"])
    # Grouping the links by user_id would let the join reuse that shuffle, and a shared shuffle cannot be split.
    links = id_links.filter(F.col("user_id").isNotNull()).select("user_id", "person_id").distinct()
    return hits.join(links, "user_id", "left").select(
        "hit_id", "user_id", F.coalesce(F.col("person_id"), F.col("user_id")).alias("person_id")
    )


def logged_exposures(web_hits: DataFrame) -> DataFrame:
    """Exposure hits with a logged id, experiment and variant, re-sent copies included."""
    return web_hits.filter(
        (F.col("hit_type") == F.lit(EXPOSURE))
        & F.col("user_id").isNotNull()
        & F.col("experiment_name").isNotNull()
        & F.col("variant").isNotNull()
    ).select("hit_id", "ts", "user_id", "experiment_name", "variant", "device_type", "traffic_source", "region")


def exposures(web_hits: DataFrame) -> DataFrame:
    """:func:`logged_exposures` with each ``hit_id`` once.

    The filter runs before the deduplication so it reaches the Parquet scan.
    Copies of a hit are identical rows, so ``distinct`` over the projected
    columns keeps each hit once; unlike ``dropDuplicates`` on the id alone it
    runs as a code-generated hash aggregation rather than a sort.
    """
    return logged_exposures(web_hits).distinct()


def first_exposure(exposure_hits: DataFrame, id_links: DataFrame) -> DataFrame:
    """One assignment per (experiment, logged id, variant), variant spelt as stored.

    ``first_exposure_ts`` is the earliest exposure; device, traffic source
    and region come from that exposure (ties by smallest ``hit_id``);
    ``exposures`` counts distinct hits. ``exposure_hits`` must already hold
    each ``hit_id`` once (see :func:`exposures`). Where a caller does not use
    ``exposures``, only minima are left, and Spark drops the deduplication.
    """
    reduced = exposure_hits.groupBy(*ASSIGNMENT_KEYS).agg(
        F.min("ts").alias("first_exposure_ts"),
        F.min(F.struct("ts", "hit_id", "device_type", "traffic_source", "region")).alias("_attrs"),
        F.count(F.lit(1)).alias("exposures"),
    )
    return with_person(reduced, id_links).select(
        *ASSIGNMENT_KEYS,
        "person_id",
        "first_exposure_ts",
        F.col("_attrs.device_type").alias("device_type"),
        F.col("_attrs.traffic_source").alias("traffic_source"),
        F.col("_attrs.region").alias("region"),
        "exposures",
    )


def rank_and_flag(assignments: DataFrame) -> DataFrame:
    """Add ``duplication_rank`` and ``contamination_flag`` in one window pass.

    Within (experiment, person), assignments are ordered by first exposure,
    logged id and variant; rank 1 is the primary row. A person is
    uncontaminated when all their assignments carry one variant string
    (case and spaces count), judged before any duplicate is dropped.
    """
    ordered = Window.partitionBy("experiment_name", "person_id").orderBy(
        "first_exposure_ts", "user_id", "variant"
    )
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    single_variant = F.min("variant").over(whole) == F.max("variant").over(whole)
    # Hash partitioning on the person satisfies this window and the later
    # joins on person_id; a person holds few assignments, so it is not skewed.
    by_person = assignments.repartition("person_id")
    return by_person.withColumn("duplication_rank", F.row_number().over(ordered)).withColumn(
        "contamination_flag",
        F.when(single_variant, F.lit(CLEAN_CONTAMINATION)).otherwise(F.lit(CONTAMINATED)),
    )


def assignments(web_hits: DataFrame, id_links: DataFrame) -> DataFrame:
    """Every assignment with person, first exposure, attributes, rank and contamination."""
    return rank_and_flag(first_exposure(exposures(web_hits), id_links))
