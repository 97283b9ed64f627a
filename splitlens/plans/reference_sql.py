"""DuckDB SQL that states what each query returns, over the same tables.

The SQL is an independent formulation of the rules (correlated subqueries
and row numbers rather than the Spark plans' day rollups and chained
windows), used to test the Spark queries. Tables are referenced by name,
so the caller registers each table as a view first. Shared CTE blocks live
in their own files and are spliced in where a file says ``{staging_ctes}``
or ``{funnel_ctes}``.
"""

from __future__ import annotations

from importlib import resources

_BLOCKS = ("staging_ctes", "funnel_ctes")

# Query name -> file holding the SQL of what it returns.
QUERY_FILES = {
    "scan_outcomes_csv": "staging_table",
    "scan_staging_table": "staging_table",
    "typed_outcomes": "typed_outcomes",
    "clean_cohort": "clean_cohort",
    "experiment_cohort": "experiment_cohort",
    "experiment_rollup": "experiment_rollup",
    "replace_outcomes_table": "typed_outcomes",
    "publish_outcomes_by_experiment": "typed_outcomes",
    "missing_control_experiments": "missing_control_experiments",
    "build_experiment_tables": "segment_rollup",
    "segment_aggregate": "segment_rollup",
    "variant_summary": "variant_summary",
    "variant_counts": "variant_counts",
    "rate_metrics": "rate_metrics",
    "rollup_from_segments": "rollup_from_segments",
    "pair_with_control": "pair_with_control",
    "variant_kpis": "variant_kpis",
    "relative_lift": "relative_lift",
    "mean_difference": "mean_difference",
    "beta_posterior": "beta_posterior",
    "segment_performance": "segment_performance",
    "outlier_slice": "outlier_slice",
    "dedupe_web_hits": "dedupe_web_hits",
    "resolve_identity": "resolve_identity",
    "first_exposure": "first_exposure",
    "exposure_stream_first_exposure": "first_exposure",
    "duplication_rank": "duplication_rank",
    "contamination_flag": "contamination_flag",
    "exposure_window": "exposure_window",
    "prior_activity_exclusion": "prior_activity_exclusion",
    "activation_web": "activation_web",
    "activation_hybrid": "activation_hybrid",
    "pre_exposure_conversion_veto": "pre_exposure_conversion_veto",
    "funnel_conversion": "funnel_conversion",
    "new_booking": "new_booking",
    "revenue_attribution": "revenue_attribution",
    "step_funnel": "step_funnel",
    "curated_outcomes": "curated_outcomes",
    "raw_outcomes_build": "curated_outcomes",
    "incremental_outcomes_refresh": "curated_outcomes",
    "tenure_cohorts": "tenure_cohorts",
    "retention_flags": "retention_flags",
    "usage_metrics": "usage_metrics",
    "retention_curve": "retention_curve",
    "cohort_retention_matrix": "cohort_retention_matrix",
    "funnel_stage_counts": "funnel_stage_counts",
    "finance_stream_person_dates": "person_finance_dates",
    "revenue_impact_report": "revenue_impact_report",
    "sequential_monitoring": "sequential_monitoring",
    "usage_adjusted_report": "usage_adjusted_report",
    "experiment_interactions": "experiment_interactions",
    "booking_source_attribution": "booking_source_attribution",
    "booking_reconciliation": "booking_reconciliation",
}


def _read(name: str) -> str:
    return resources.files("splitlens.plans").joinpath("sql", f"{name}.sql").read_text()


def load(file_name: str) -> str:
    """The SQL of one file with its shared blocks spliced in."""
    sql = _read(file_name)
    for block in _BLOCKS:
        marker = "{" + block + "}"
        if marker in sql:
            sql = sql.replace(marker, _read(block).strip())
    return sql.strip()


def for_query(query: str) -> str | None:
    """The SQL of what ``query`` returns, or None when no SQL states it."""
    file_name = QUERY_FILES.get(query)
    return None if file_name is None else load(file_name)


def all_queries() -> dict[str, str]:
    return {query: load(file_name) for query, file_name in QUERY_FILES.items()}
