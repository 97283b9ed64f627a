WITH {staging_ctes}
SELECT experiment_name, variant, metric,
       CASE WHEN n_c <> 0 THEN x_c / n_c END AS control_rate,
       CASE WHEN n_t <> 0 THEN x_t / n_t END AS treatment_rate,
       CASE WHEN x_c <> 0 AND n_c <> 0 AND n_t <> 0 THEN (x_t / n_t - x_c / n_c) / (x_c / n_c) END AS lift
FROM rates
