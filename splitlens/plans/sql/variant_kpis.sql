WITH {staging_ctes},
mobile AS (
    SELECT experiment_name, variant,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           count(*) FILTER (WHERE is_activated) AS activations,
           count(*) FILTER (WHERE is_converted) AS conversions,
           count(*) FILTER (WHERE new_booking_flag) AS new_bookings,
           coalesce(sum(nb_mrr), 0.0) AS total_new_mrr,
           coalesce(sum(total_revenue), 0.0) AS total_revenue
    FROM clean WHERE variant IS NOT NULL AND device_type = 'mobile'
    GROUP BY experiment_name, variant
)
SELECT experiment_name, variant, users,
       activations / users AS activation_rate, conversions / users AS conversion_rate,
       new_bookings / users AS new_booking_rate, total_new_mrr, total_revenue,
       total_new_mrr / users AS new_mrr_per_user
FROM mobile
