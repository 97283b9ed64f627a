WITH links AS (SELECT DISTINCT user_id, person_id FROM id_links),
touches AS (
    SELECT DISTINCT h.hit_id, h.ts, h.traffic_source, coalesce(l.person_id, h.user_id) AS person_id
    FROM web_hits h LEFT JOIN links l USING (user_id)
    WHERE h.user_id IS NOT NULL AND h.traffic_source IS NOT NULL
),
bookings AS (
    SELECT DISTINCT finance_id, person_id, event_ts, mrr
    FROM finance_events WHERE kind = 'booking' AND mrr > 0 AND isfinite(mrr)
),
credited AS (
    SELECT b.finance_id, any_value(b.event_ts) AS event_ts, any_value(b.mrr) AS mrr,
           arg_max(t.traffic_source, (t.ts, t.hit_id)) AS traffic_source
    FROM bookings b LEFT JOIN touches t ON t.person_id = b.person_id AND t.ts <= b.event_ts
    GROUP BY b.finance_id
)
SELECT CAST(date_trunc('month', event_ts) AS DATE) AS booking_month, traffic_source,
       count(*) AS bookings, sum(mrr) AS booked_mrr
FROM credited GROUP BY ALL
