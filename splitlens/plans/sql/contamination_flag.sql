WITH {funnel_ctes}
SELECT experiment_name, user_id, variant, person_id, contamination_flag FROM ranked
