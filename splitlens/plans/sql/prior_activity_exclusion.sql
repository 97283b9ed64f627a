WITH {funnel_ctes}
SELECT experiment_name, person_id, in_window AND prior_conversion_date IS NULL AS is_eligible_visitor,
       prior_conversion_date
FROM judged
