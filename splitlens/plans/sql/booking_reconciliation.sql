WITH {funnel_ctes},
bookings AS (SELECT * FROM fin WHERE kind = 'booking'),
judged_bookings AS (
    SELECT b.*,
           CASE
               WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.person_id = b.person_id AND o.contamination_flag = 'Not Contaminated'
                             AND o.booking_finance_id = b.finance_id) THEN 'new_booking'
               WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.person_id = b.person_id AND o.contamination_flag = 'Not Contaminated'
                             AND b.d >= o.booking_date) THEN 'follow_on'
               WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.person_id = b.person_id AND b.d >= o.booking_date) THEN 'contaminated'
               WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.person_id = b.person_id AND o.conversion_date IS NOT NULL) THEN 'converted'
               WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.person_id = b.person_id AND o.activation_date IS NOT NULL) THEN 'activated'
               WHEN EXISTS (SELECT 1 FROM outcomes o WHERE o.person_id = b.person_id) THEN 'eligible'
               WHEN EXISTS (SELECT 1 FROM first_hits h WHERE h.person_id = b.person_id) THEN 'exposed'
               ELSE 'not_exposed'
           END AS status
    FROM bookings b
)
SELECT CAST(date_trunc('month', d) AS DATE) AS booking_month, status, count(*) AS bookings,
       count(DISTINCT person_id) AS persons, coalesce(sum(mrr) FILTER (isfinite(mrr)), 0.0) AS mrr
FROM judged_bookings GROUP BY ALL
