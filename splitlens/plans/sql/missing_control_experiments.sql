WITH {staging_ctes}
SELECT experiment_name FROM clean WHERE variant IS NOT NULL
GROUP BY experiment_name HAVING NOT bool_or(variant = 'control')
