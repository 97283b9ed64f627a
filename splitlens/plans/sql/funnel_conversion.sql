WITH {funnel_ctes}
SELECT experiment_name, person_id, activation_date, conversion_date, conversion_date IS NOT NULL AS is_converted
FROM converted2
