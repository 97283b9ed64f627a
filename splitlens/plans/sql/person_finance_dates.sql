WITH fin AS (SELECT DISTINCT finance_id, person_id, event_ts, kind, mrr FROM finance_events),
first_booking AS (
    SELECT person_id, event_ts, mrr,
           row_number() OVER (PARTITION BY person_id ORDER BY event_ts, finance_id) AS pick
    FROM fin WHERE kind = 'booking' AND mrr > 0
)
SELECT f.person_id,
       min(f.event_ts) FILTER (WHERE f.kind = 'activation') AS first_activation_ts,
       min(f.event_ts) FILTER (WHERE f.kind = 'conversion') AS first_conversion_ts,
       any_value(b.event_ts) AS first_booking_ts,
       any_value(b.mrr) AS first_booking_mrr,
       sum(f.mrr) FILTER (WHERE f.kind = 'booking') AS total_booking_mrr,
       CAST(count(*) FILTER (WHERE f.kind = 'booking') AS BIGINT) AS bookings
FROM fin f LEFT JOIN first_booking b ON b.person_id = f.person_id AND b.pick = 1
GROUP BY f.person_id
