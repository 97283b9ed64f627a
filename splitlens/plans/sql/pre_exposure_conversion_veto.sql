WITH {funnel_ctes}
SELECT experiment_name, person_id, activation_date, activation_date IS NOT NULL AS is_activated FROM converted
