WITH {staging_ctes}
SELECT experiment_name, variant, c_avg AS control_mean, t_avg AS treatment_mean, t_avg - c_avg AS diff
FROM paired
