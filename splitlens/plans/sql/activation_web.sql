WITH {funnel_ctes}
SELECT experiment_name, person_id, exposure_date, web_activation AS activation_date FROM activated
