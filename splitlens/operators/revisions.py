"""How an experiment's results still change after its end, as late rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.functions.dates import utc_date
from splitlens.operators import assignments, funnel
from splitlens.operators.cohort import CLEAN_CONTAMINATION
from splitlens.sources.raw import RawSources

_BETWEEN = "\0"


def _as_known(experiments: DataFrame, weeks: int) -> DataFrame:
    """Each experiment once per week after its end, under a name of its own, with the first day whose rows are unknown then."""
    dated = experiments.select("experiment_name", "start_date", "end_date", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week"))
    name = F.concat("experiment_name", F.lit(_BETWEEN), F.col("week").cast("string"))
    return dated.select(F.col("experiment_name").alias("own_name"), name.alias("experiment_name"), "start_date", "end_date", F.date_add("end_date", 1 + 7 * F.col("week")).alias("unknown_from"))


def readout_revisions(sources: RawSources, weeks: int = 8) -> DataFrame:
    """Funnel counts and money per experiment and variant, as they stood 0 to ``weeks`` weeks after the end.

    Web hits count by their arrival and finance rows by their load time; links, accounts and
    experiments are taken as they are today. All states are worked out in one pass of the funnel, in
    which every state of an experiment is an experiment of its own: exposures are copied once per week
    after they arrived, finance rows only for persons exposed and the states that knew them.
    """
    config = _as_known(sources.experiments, weeks)
    names = config.select(F.col("own_name").alias("_own"), F.col("experiment_name").alias("_name"), "unknown_from")
    exposures = sources.web_hits.filter(F.col("hit_type") == F.lit(assignments.EXPOSURE))
    known = exposures.join(names, (F.col("experiment_name") == F.col("_own")) & (utc_date("ingest_ts") < F.col("unknown_from")))
    hits = known.withColumn("experiment_name", F.col("_name")).select(*sources.web_hits.columns)

    rows = funnel.primary_visitors(sources.replace(web_hits=hits, experiments=config))
    rows = rows.join(config.select("experiment_name", "unknown_from"), "experiment_name")
    persons = rows.select("person_id", "unknown_from").distinct()
    finance = sources.finance_events.join(persons, "person_id").filter(utc_date("loaded_ts") < F.col("unknown_from"))
    person = F.struct("person_id", "unknown_from")  # a person as known on one day
    daily = funnel.finance_daily(finance.withColumn("person_id", person))
    curated = funnel.curated_from_stages(funnel.funnel_stages(rows.withColumn("person_id", person), daily))

    name = F.split("experiment_name", _BETWEEN)
    return (
        curated.filter(F.col("contamination_flag") == F.lit(CLEAN_CONTAMINATION))
        .groupBy(name[0].alias("experiment_name"), "variant", name[1].cast("int").alias("weeks_after_end"))
        .agg(
            F.count("*").alias("persons"),
            F.count_if("is_activated").alias("activations"),
            F.count_if("is_converted").alias("conversions"),
            F.count_if("new_booking_flag").alias("new_bookings"),
            F.sum("nb_mrr").alias("nb_mrr"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )
