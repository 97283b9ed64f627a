"""End-to-end jobs: table builds, CSV readouts, the raw outcomes build and its refresh.

Writes go through :mod:`splitlens.sources.sinks`; every job returns what it
wrote as read back from storage, which also cuts the lineage of the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from splitlens.functions.dates import utc_date
from splitlens.operators import aggregate, assignments, bayesian, cohort, compare, deepdive, frequentist, funnel
from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.sources import readers, sinks
from splitlens.sources.raw import RawSources


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the three tables built from the staging extract."""

    outcomes: str = "experiment_outcomes"
    clean: str = "experiment_outcomes_clean"
    aggregated: str = "experiment_aggregated"


def build_experiment_tables(
    staging: DataFrame, names: TableNames = TableNames(), location: str | None = None
) -> DataFrame:
    """Build and replace the typed outcomes, clean cohort and segment rollup tables, in that order.

    Each stage reads the table the previous one wrote, as the warehouse
    build does. ``location`` keeps the three tables' files under that folder
    rather than the warehouse. Rerunning on the same input leaves all three
    unchanged. Returns the segment rollup as stored.
    """

    def path(name: str) -> str | None:
        return None if location is None else f"{location.rstrip('/')}/{name}"

    outcomes = sinks.replace_table(cohort.typed_outcomes(staging), names.outcomes, path(names.outcomes))
    clean = sinks.replace_table(cohort.clean_cohort(outcomes), names.clean, path(names.clean))
    return sinks.replace_table(aggregate.segment_aggregate(clean), names.aggregated, path(names.aggregated))


def experiment_rollup(spark: SparkSession, aggregated_table: str, experiment_name: str) -> DataFrame:
    """One experiment's rows of a stored segment rollup."""
    return spark.table(aggregated_table).filter(F.col("experiment_name") == F.lit(experiment_name))


def _single_experiment_cohort(outcomes: DataFrame, experiment_name: str) -> DataFrame:
    clean = cohort.experiment_cohort(outcomes, experiment_name)
    compare.require_control(aggregate.variant_counts(clean), experiment_name)
    return clean


def frequentist_report_from_csv(spark: SparkSession, path: str, experiment_name: str) -> DataFrame:
    """CSV extract in, frequentist readout of one experiment out.

    Fails when the experiment is unknown or has no control after cleaning.
    """
    outcomes = cohort.typed_outcomes(readers.scan_outcomes_csv(spark, path))
    clean = _single_experiment_cohort(outcomes, experiment_name)
    return frequentist.frequentist_report(clean).orderBy("variant", "metric")


def bayesian_report_from_csv(
    spark: SparkSession,
    path: str,
    experiment_name: str,
    a_prior: float = 1.0,
    b_prior: float = 1.0,
    n_draws: int = bayesian.DEFAULT_DRAWS,
    seed: int = bayesian.DEFAULT_SEED,
) -> DataFrame:
    """CSV extract in, Bayesian readout of one experiment out.

    Fails when the experiment is unknown or has no control after cleaning.
    """
    outcomes = cohort.typed_outcomes(readers.scan_outcomes_csv(spark, path))
    clean = _single_experiment_cohort(outcomes, experiment_name)
    pairs = frequentist.count_pairs(clean)
    return bayesian.bayesian_report(pairs, a_prior, b_prior, n_draws, seed).orderBy("variant", "metric")


def _schema_of(df: DataFrame) -> StructType:
    return df.schema


@dataclass(frozen=True)
class PublishedFolders:
    """Folders of the per-experiment outputs of the raw outcomes build."""

    root: str

    @property
    def stages(self) -> str:
        return f"{self.root.rstrip('/')}/stages"

    @property
    def outcomes(self) -> str:
        return f"{self.root.rstrip('/')}/outcomes"

    @property
    def aggregated(self) -> str:
        return f"{self.root.rstrip('/')}/aggregated"

    @property
    def details(self) -> str:
        return f"{self.root.rstrip('/')}/details"


def raw_outcomes_build(sources: RawSources, root: str, as_of: str) -> DataFrame:
    """From raw sources to published stages, outcomes, aggregated and details folders.

    All four are partitioned by experiment and fully replaced, so a rerun
    never appends. The funnel runs once: its per-visitor stages are
    published first and read back, which cuts the lineage to the raw
    sources, and both the outcomes and the details table are derived from
    that written table. The aggregated folder rolls up uncontaminated
    outcomes by variant and segment. Returns the outcomes folder read back.
    """
    folders = PublishedFolders(root)
    spark = sources.web_hits.sparkSession
    computed = funnel.outcome_stages(sources)
    sinks.publish_by_experiment(computed, folders.stages, replace_all=True)
    stages = sinks.read_published(spark, folders.stages, _schema_of(computed))
    curated = funnel.curated_from_stages(stages)
    sinks.publish_by_experiment(curated, folders.outcomes, replace_all=True)
    outcomes = sinks.read_published(spark, folders.outcomes, _schema_of(curated))
    clean = outcomes.filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
    sinks.publish_by_experiment(aggregate.segment_aggregate(clean), folders.aggregated, replace_all=True)
    details = deepdive.experiment_details(stages, sources.subscriptions, sources.usage_events, as_of)
    sinks.publish_by_experiment(details, folders.details, replace_all=True)
    return outcomes


def affected_experiments(
    published: DataFrame, id_links: DataFrame, new_web_hits: DataFrame, new_finance: DataFrame
) -> DataFrame:
    """Experiments whose outcomes new rows can change, one ``experiment_name`` each.

    New exposures touch their own experiment. New finance rows touch the experiments in which their
    person has a published outcome: someone without one was not exposed, was exposed outside the
    window or had converted before, and more finance rows change none of that. So earlier web hits
    are not read. A person is also found under the logged ids linked to them, as an outcome may have
    been published before the link was known.
    """
    exposed = new_web_hits.filter(F.col("hit_type") == F.lit(assignments.EXPOSURE)).select("experiment_name")
    persons = new_finance.select("person_id")
    logged = id_links.join(persons, "person_id", "left_semi").select("user_id")
    ids = persons.union(logged).toDF("id").distinct()
    outcomes = published.select("experiment_name", F.explode(F.array("person_id", "user_id")).alias("id"))
    via_finance = outcomes.join(ids, "id", "left_semi").select("experiment_name")
    return exposed.filter(F.col("experiment_name").isNotNull()).union(via_finance).distinct()


def incremental_outcomes_refresh(
    sources: RawSources, new_web_hits: DataFrame, new_finance: DataFrame, outcomes_path: str
) -> DataFrame:
    """Fold late rows into published outcomes, rewriting only the experiments they touch.

    ``sources`` holds all rows, old and new. Only affected experiments are
    recomputed (the experiment filter is pushed to the web-hit scan) and
    their partitions replaced; other partitions keep their files. An
    experiment that has no eligible visitor left is emptied. A run that stops
    while partitions are swapped can leave one missing; the next run also
    computes every configured experiment without a partition, which gives
    the full table.
    Returns the whole published folder read back.
    """
    spark = sources.web_hits.sparkSession
    schema = _schema_of(funnel.curated_outcomes(sources))
    published = sinks.read_published(spark, outcomes_path, schema)
    touched = {row[0] for row in affected_experiments(published, sources.id_links, new_web_hits, new_finance).collect()}
    configured = {row[0] for row in sources.experiments.select("experiment_name").distinct().collect()}
    touched |= configured - {None} - sinks.published_experiments(published)
    if touched:
        scoped = sources.replace(web_hits=sources.web_hits.filter(F.col("experiment_name").isin(sorted(touched))))
        refreshed = funnel.curated_outcomes(scoped).persist()
        sinks.publish_by_experiment(refreshed, outcomes_path)
        left = {row[0] for row in refreshed.select("experiment_name").distinct().collect()}  # bounded like touched
        refreshed.unpersist()
        sinks.empty_experiments(spark, outcomes_path, schema, sorted(touched - left))
    return sinks.read_published(spark, outcomes_path, schema)


def _rejections(rows: DataFrame, source: str, record_id: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return rows.select(
        F.lit(source).alias("source"),
        F.col(record_id).alias("record_id"),
        F.col("experiment_name") if "experiment_name" in rows.columns else F.lit(None).cast("string").alias("experiment_name"),
        F.explode(reasons).alias("reason"),
    )


def raw_outcomes_validation(web_hits: DataFrame, finance_events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Raw exposures and finance rows set aside before the build, with the reason.

    One row per (source, record, reason). Exposures: anonymous, missing
    experiment or variant, unknown experiment, variant not configured for
    the experiment (other case or spacing), outside the window. Finance:
    unknown kind, booking without an amount, amount on a non-booking row.
    Both: identical re-deliveries (one row per record id delivered more than
    once). Nothing here changes the build; it explains what the build skips.
    """
    config = experiments.select(
        "experiment_name", "start_date", "end_date", F.col("variants").alias("_variants"), F.lit(True).alias("_known")
    )
    exposures = web_hits.filter(F.col("hit_type") == F.lit(assignments.EXPOSURE)).join(config, "experiment_name", "left")
    exposure_date = utc_date("ts")
    exposure_checks = [
        ("anonymous_exposure", F.col("user_id").isNull()),
        ("missing_experiment_or_variant", F.col("experiment_name").isNull() | F.col("variant").isNull()),
        ("unknown_experiment", F.col("experiment_name").isNotNull() & F.col("_known").isNull()),
        (
            "variant_not_configured",
            F.col("_known") & F.col("variant").isNotNull() & ~F.array_contains(F.col("_variants"), F.col("variant")),
        ),
        ("outside_window", F.col("_known") & ((exposure_date < F.col("start_date")) | (exposure_date > F.col("end_date")))),
    ]
    kinds = F.col("kind").isin("activation", "conversion", "booking")
    finance_checks = [
        ("unknown_kind", ~kinds),
        ("booking_without_amount", (F.col("kind") == F.lit("booking")) & F.col("mrr").isNull()),
        ("amount_on_non_booking", kinds & (F.col("kind") != F.lit("booking")) & F.col("mrr").isNotNull()),
    ]
    redelivered_hits = (
        web_hits.groupBy("hit_id")
        .agg(F.count(F.lit(1)).alias("_copies"), F.first("experiment_name").alias("experiment_name"))
        .filter(F.col("_copies") > 1)
        .select(F.lit("web_hits").alias("source"), F.col("hit_id").alias("record_id"), "experiment_name", F.lit("redelivered").alias("reason"))
    )
    redelivered_finance = (
        finance_events.groupBy("finance_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter(F.col("_copies") > 1)
        .select(
            F.lit("finance_events").alias("source"),
            F.col("finance_id").alias("record_id"),
            F.lit(None).cast("string").alias("experiment_name"),
            F.lit("redelivered").alias("reason"),
        )
    )
    return (
        _rejections(exposures.dropDuplicates(["hit_id"]), "web_hits", "hit_id", exposure_checks)
        .unionByName(_rejections(finance_events.dropDuplicates(["finance_id"]), "finance_events", "finance_id", finance_checks))
        .unionByName(redelivered_hits)
        .unionByName(redelivered_finance)
    )
