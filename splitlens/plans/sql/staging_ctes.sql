typed AS (
    SELECT user_id, experiment_name, variant, first_exposure_date, region, device_type,
           package_group, list_size_group,
           CAST(is_eligible_visitor AS BOOLEAN) AS is_eligible_visitor,
           CAST(is_activated AS BOOLEAN) AS is_activated,
           CAST(is_converted AS BOOLEAN) AS is_converted,
           CAST(new_booking_flag AS BOOLEAN) AS new_booking_flag,
           CAST(nb_mrr AS DOUBLE) AS nb_mrr,
           CAST(total_revenue AS DOUBLE) AS total_revenue,
           contamination_flag, duplication_rank
    FROM outcomes_staging
),
clean AS (
    SELECT * FROM typed
    WHERE is_eligible_visitor AND contamination_flag = 'Not Contaminated' AND duplication_rank = 1
),
arms AS (
    SELECT experiment_name, variant,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           CAST(count(*) FILTER (WHERE is_activated) AS BIGINT) AS activations,
           CAST(count(*) FILTER (WHERE is_converted) AS BIGINT) AS conversions,
           CAST(count(*) FILTER (WHERE new_booking_flag) AS BIGINT) AS new_bookings,
           coalesce(sum(nb_mrr), 0.0) AS total_new_mrr,
           coalesce(sum(total_revenue), 0.0) AS total_revenue,
           avg(nb_mrr) AS avg_nb_mrr,
           stddev_samp(nb_mrr) AS sd_nb_mrr,
           CAST(count(*) AS BIGINT) AS n_nb_mrr
    FROM clean WHERE variant IS NOT NULL
    GROUP BY experiment_name, variant
),
paired AS (
    SELECT t.experiment_name, t.variant,
           c.users AS c_users, c.activations AS c_activations, c.conversions AS c_conversions,
           c.new_bookings AS c_new_bookings, c.avg_nb_mrr AS c_avg, c.sd_nb_mrr AS c_sd, c.n_nb_mrr AS c_n,
           t.users, t.activations, t.conversions, t.new_bookings, t.avg_nb_mrr AS t_avg,
           t.sd_nb_mrr AS t_sd, t.n_nb_mrr AS t_n
    FROM arms t JOIN arms c ON c.experiment_name = t.experiment_name AND c.variant = 'control'
    WHERE t.variant <> 'control'
),
rates AS (
    SELECT experiment_name, variant, 'activation_rate' AS metric,
           CAST(c_activations AS DOUBLE) AS x_c, CAST(c_users AS DOUBLE) AS n_c,
           CAST(activations AS DOUBLE) AS x_t, CAST(users AS DOUBLE) AS n_t FROM paired
    UNION ALL
    SELECT experiment_name, variant, 'conversion_rate', c_conversions, c_users, conversions, users FROM paired
    UNION ALL
    SELECT experiment_name, variant, 'new_booking_rate', c_new_bookings, c_users, new_bookings, users FROM paired
)
