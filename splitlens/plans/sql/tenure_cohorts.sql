WITH {funnel_ctes}
SELECT experiment_name, person_id,
       CASE WHEN created_date <= exposure_date THEN CAST(exposure_date - created_date AS INTEGER) END AS tenure_days,
       CASE WHEN created_date <= exposure_date THEN
           CASE WHEN exposure_date - created_date < 90 THEN '0-89'
                WHEN exposure_date - created_date < 365 THEN '90-364' ELSE '365+' END END AS tenure_band,
       CASE WHEN created_date <= exposure_date THEN 'existing' ELSE 'prospect' END AS customer_status,
       CAST(date_trunc('week', exposure_date) AS DATE) AS cohort_week
FROM outcomes
