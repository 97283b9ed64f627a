WITH {funnel_ctes}
SELECT experiment_name, variant, CAST(count(*) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE is_activated) AS BIGINT) AS activated,
       CAST(count(*) FILTER (WHERE is_converted) AS BIGINT) AS converted,
       CAST(count(*) FILTER (WHERE new_booking_flag) AS BIGINT) AS booked,
       sum(nb_mrr) AS total_new_mrr, sum(total_revenue) AS total_revenue
FROM curated WHERE contamination_flag = 'Not Contaminated'
GROUP BY experiment_name, variant
