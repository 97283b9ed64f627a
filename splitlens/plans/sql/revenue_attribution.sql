WITH {funnel_ctes}
SELECT experiment_name, person_id, nb_mrr, total_revenue FROM outcomes
