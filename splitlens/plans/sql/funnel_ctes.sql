links AS (SELECT user_id, min(person_id) AS person_id FROM id_links GROUP BY user_id),
exposure_hits AS (
    SELECT DISTINCT hit_id, ts, user_id, experiment_name, variant, device_type, traffic_source, region
    FROM web_hits
    WHERE hit_type = 'exposure' AND user_id IS NOT NULL AND experiment_name IS NOT NULL AND variant IS NOT NULL
),
ordered_hits AS (
    SELECT *,
           row_number() OVER (PARTITION BY experiment_name, user_id, variant ORDER BY ts, hit_id) AS hit_order,
           count(*) OVER (PARTITION BY experiment_name, user_id, variant) AS hit_count
    FROM exposure_hits
),
first_hits AS (
    SELECT h.experiment_name, h.user_id, h.variant, coalesce(l.person_id, h.user_id) AS person_id,
           h.ts AS first_exposure_ts, h.device_type, h.traffic_source, h.region,
           CAST(h.hit_count AS BIGINT) AS exposures
    FROM ordered_hits h LEFT JOIN links l ON l.user_id = h.user_id
    WHERE h.hit_order = 1
),
ranked AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY experiment_name, person_id
                                   ORDER BY first_exposure_ts, user_id, variant) AS INTEGER) AS duplication_rank,
           CASE WHEN count(DISTINCT variant) OVER (PARTITION BY experiment_name, person_id) = 1
                THEN 'Not Contaminated' ELSE 'Contaminated' END AS contamination_flag
    FROM first_hits
),
fin AS (
    SELECT DISTINCT finance_id, person_id, event_ts, kind, mrr,
           CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_ts) / 86400000000.0) AS INTEGER) AS DATE) AS d
    FROM finance_events
),
visitor_rows AS (
    SELECT r.*, e.start_date, e.end_date,
           CAST(DATE '1970-01-01' + CAST(floor(epoch_us(r.first_exposure_ts) / 86400000000.0) AS INTEGER) AS DATE)
               AS exposure_date
    FROM ranked r JOIN experiments e USING (experiment_name)
    WHERE r.duplication_rank = 1
),
judged AS (
    SELECT v.*,
           (v.exposure_date >= v.start_date AND v.exposure_date <= v.end_date) AS in_window,
           (SELECT min(f.d) FROM fin f
             WHERE f.person_id = v.person_id AND f.kind = 'conversion' AND f.d < v.start_date) AS prior_conversion_date
    FROM visitor_rows v
),
eligible AS (
    SELECT j.*, a.user_type, a.package_group, a.list_size_group, a.created_date, a.promo_type,
           a.is_fraud, a.is_closed
    FROM judged j LEFT JOIN accounts a USING (person_id)
    WHERE j.in_window AND j.prior_conversion_date IS NULL
),
activated AS (
    SELECT e.*,
           (SELECT min(f.d) FROM fin f
             WHERE f.person_id = e.person_id AND f.kind = 'activation'
               AND f.d >= e.exposure_date - CASE WHEN e.user_type = 'hybrid' THEN 90 ELSE 0 END) AS hybrid_activation,
           (SELECT min(f.d) FROM fin f
             WHERE f.person_id = e.person_id AND f.kind = 'activation' AND f.d >= e.exposure_date) AS web_activation,
           EXISTS (SELECT 1 FROM fin f
                    WHERE f.person_id = e.person_id AND f.kind = 'conversion' AND f.d < e.exposure_date) AS vetoed
    FROM eligible e
),
converted AS (
    SELECT a.*, CASE WHEN NOT a.vetoed THEN a.hybrid_activation END AS activation_date
    FROM activated a
),
converted2 AS (
    SELECT c.*,
           CASE WHEN c.activation_date IS NOT NULL THEN
               (SELECT min(f.d) FROM fin f
                 WHERE f.person_id = c.person_id AND f.kind = 'conversion'
                   AND f.d >= c.activation_date AND f.d >= c.exposure_date AND f.d < c.end_date)
           END AS conversion_date
    FROM converted c
),
booking_candidates AS (
    SELECT c.experiment_name, c.person_id, f.finance_id, f.d, f.mrr,
           row_number() OVER (PARTITION BY c.experiment_name, c.person_id ORDER BY f.event_ts, f.finance_id) AS pick
    FROM converted2 c JOIN fin f
      ON f.person_id = c.person_id AND f.kind = 'booking' AND f.mrr > 0 AND f.d >= c.conversion_date
),
booked AS (
    SELECT c.*, b.d AS booking_date, b.finance_id AS booking_finance_id, coalesce(b.mrr, 0.0) AS nb_mrr
    FROM converted2 c
    LEFT JOIN booking_candidates b
      ON b.experiment_name = c.experiment_name AND b.person_id = c.person_id AND b.pick = 1
),
outcomes AS (
    SELECT b.*,
           CASE WHEN b.booking_date IS NULL THEN 0.0 ELSE
               coalesce((SELECT sum(f.mrr) FROM fin f
                          WHERE f.person_id = b.person_id AND f.kind = 'booking' AND f.d >= b.booking_date), 0.0)
           END AS total_revenue
    FROM booked b
),
curated AS (
    SELECT experiment_name, person_id, user_id, variant, exposure_date AS first_exposure_date, region,
           device_type, traffic_source, package_group, list_size_group,
           activation_date IS NOT NULL AS is_activated, conversion_date IS NOT NULL AS is_converted,
           booking_date IS NOT NULL AS new_booking_flag, nb_mrr, total_revenue, contamination_flag,
           is_fraud, is_closed
    FROM outcomes
)
