WITH {staging_ctes},
segments AS (
    SELECT experiment_name, variant, region, package_group, list_size_group,
           count(DISTINCT user_id) AS users,
           count(*) FILTER (WHERE is_activated) AS activations,
           count(*) FILTER (WHERE is_converted) AS conversions,
           count(*) FILTER (WHERE new_booking_flag) AS new_bookings,
           sum(nb_mrr) AS total_new_mrr, sum(total_revenue) AS total_revenue
    FROM clean GROUP BY ALL
)
SELECT experiment_name, variant,
       CAST(sum(users) AS BIGINT) AS users, CAST(sum(activations) AS BIGINT) AS activations,
       CAST(sum(conversions) AS BIGINT) AS conversions, CAST(sum(new_bookings) AS BIGINT) AS new_bookings,
       sum(total_new_mrr) AS total_new_mrr, sum(total_revenue) AS total_revenue
FROM segments GROUP BY experiment_name, variant
