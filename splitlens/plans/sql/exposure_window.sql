WITH {funnel_ctes}
SELECT experiment_name, person_id, exposure_date, in_window FROM judged
