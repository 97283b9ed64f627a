WITH {staging_ctes}
SELECT * FROM clean WHERE experiment_name = 'pricing_table_annual'
