WITH {funnel_ctes},
months AS (SELECT DISTINCT person_id, CAST(date_trunc('month', active_month) AS DATE) AS m FROM subscriptions),
b AS (SELECT experiment_name, person_id, CAST(date_trunc('month', booking_date) AS DATE) AS bm FROM outcomes)
SELECT b.experiment_name, b.person_id,
       CASE WHEN b.bm IS NOT NULL AND last_day(b.bm + INTERVAL 1 MONTH) <= DATE '2026-10-31'
            THEN EXISTS (SELECT 1 FROM months s WHERE s.person_id = b.person_id AND s.m = CAST(b.bm + INTERVAL 1 MONTH AS DATE))
       END AS m1_retained,
       CASE WHEN b.bm IS NOT NULL AND last_day(b.bm + INTERVAL 2 MONTH) <= DATE '2026-10-31'
            THEN EXISTS (SELECT 1 FROM months s WHERE s.person_id = b.person_id AND s.m = CAST(b.bm + INTERVAL 2 MONTH AS DATE))
       END AS m2_retained
FROM b
