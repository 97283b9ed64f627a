WITH {funnel_ctes}
SELECT experiment_name, user_id, variant, person_id, duplication_rank FROM ranked
