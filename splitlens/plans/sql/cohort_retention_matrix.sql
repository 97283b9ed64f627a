WITH {funnel_ctes},
months AS (SELECT DISTINCT person_id, CAST(date_trunc('month', active_month) AS DATE) AS m FROM subscriptions),
bookers AS (
    SELECT experiment_name, variant, person_id, CAST(date_trunc('month', booking_date) AS DATE) AS bm
    FROM outcomes WHERE booking_date IS NOT NULL AND contamination_flag = 'Not Contaminated'
),
k AS (SELECT unnest([0, 1, 2, 3, 4, 5, 6]) AS month_offset),
grid AS (
    SELECT b.*, k.month_offset, CAST(b.bm + to_months(k.month_offset) AS DATE) AS target
    FROM bookers b CROSS JOIN k
),
flags AS (
    SELECT g.*, last_day(g.target) <= DATE '2026-10-31' AS observable,
           EXISTS (SELECT 1 FROM months s WHERE s.person_id = g.person_id AND s.m = g.target) AS subscribed
    FROM grid g
)
SELECT experiment_name, variant, bm AS booking_month, CAST(month_offset AS INTEGER) AS month_offset,
       CAST(count(*) FILTER (WHERE observable) AS BIGINT) AS observable,
       CAST(count(*) FILTER (WHERE observable AND subscribed) AS BIGINT) AS retained
FROM flags GROUP BY experiment_name, variant, bm, month_offset
