WITH {funnel_ctes},
persons AS (
    SELECT c.*, (SELECT count(*) FROM usage_events u
                  WHERE u.person_id = c.person_id AND CAST(u.event_ts AS DATE) < c.first_exposure_date
                    AND CAST(u.event_ts AS DATE) >= c.first_exposure_date - 30) AS x
    FROM curated c WHERE contamination_flag = 'Not Contaminated'
),
long AS (
    SELECT experiment_name, variant, x, 'activation_rate' AS metric, CAST(is_activated AS DOUBLE) AS y FROM persons
    UNION ALL SELECT experiment_name, variant, x, 'conversion_rate', CAST(is_converted AS DOUBLE) FROM persons
    UNION ALL SELECT experiment_name, variant, x, 'new_booking_rate', CAST(new_booking_flag AS DOUBLE) FROM persons
    UNION ALL SELECT experiment_name, variant, x, 'average_nb_mrr_per_user', nb_mrr FROM persons
),
pairs AS (
    SELECT DISTINCT t.experiment_name, t.variant
    FROM persons t JOIN persons c USING (experiment_name)
    WHERE t.variant <> 'control' AND c.variant = 'control'
),
both_arms AS (
    SELECT p.experiment_name, p.variant, l.metric, l.variant = 'control' AS is_control, l.x, l.y
    FROM pairs p JOIN long l ON l.experiment_name = p.experiment_name AND l.variant IN (p.variant, 'control')
),
slopes AS (
    SELECT experiment_name, variant, metric, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) ELSE 0.0 END AS slope
    FROM both_arms GROUP BY ALL
),
adjusted AS (SELECT b.*, s.slope, b.y - s.slope * b.x AS z FROM both_arms b JOIN slopes s USING (experiment_name, variant, metric))
SELECT experiment_name, variant, metric, any_value(slope) AS slope,
       avg(y) FILTER (NOT is_control) - avg(y) FILTER (is_control) AS diff,
       sqrt(var_samp(y) FILTER (is_control) / count(*) FILTER (is_control)
            + var_samp(y) FILTER (NOT is_control) / count(*) FILTER (NOT is_control)) AS std_error,
       avg(z) FILTER (NOT is_control) - avg(z) FILTER (is_control) AS adjusted_diff,
       sqrt(var_samp(z) FILTER (is_control) / count(*) FILTER (is_control)
            + var_samp(z) FILTER (NOT is_control) / count(*) FILTER (NOT is_control)) AS adjusted_std_error
FROM adjusted GROUP BY ALL
