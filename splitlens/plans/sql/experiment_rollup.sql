WITH {staging_ctes}
SELECT experiment_name, variant, region, package_group, list_size_group,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE is_activated) AS BIGINT) AS activations,
       CAST(count(*) FILTER (WHERE is_converted) AS BIGINT) AS conversions,
       CAST(count(*) FILTER (WHERE new_booking_flag) AS BIGINT) AS new_bookings,
       sum(nb_mrr) AS total_new_mrr,
       sum(total_revenue) AS total_revenue
FROM clean
WHERE experiment_name = 'pricing_table_annual'
GROUP BY experiment_name, variant, region, package_group, list_size_group
