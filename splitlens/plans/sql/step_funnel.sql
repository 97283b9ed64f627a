WITH {funnel_ctes},
steps AS (SELECT unnest(['onboarding', 'checkout']) AS step),
step_days AS (
    SELECT DISTINCT person_id, step, phase,
           CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_ts) / 86400000000.0) AS INTEGER) AS DATE) AS d
    FROM step_events
),
windowed AS (
    SELECT o.experiment_name, o.person_id, s.step, greatest(o.activation_date, o.exposure_date) AS lo, o.end_date
    FROM outcomes o CROSS JOIN steps s
    WHERE o.activation_date IS NOT NULL
),
started AS (
    SELECT w.*,
           (SELECT min(x.d) FROM step_days x WHERE x.person_id = w.person_id AND x.step = w.step
              AND x.phase = 'start' AND x.d >= w.lo AND x.d < w.end_date) AS start_date
    FROM windowed w
)
SELECT s.experiment_name, s.person_id, s.step, s.start_date,
       (SELECT min(x.d) FROM step_days x WHERE x.person_id = s.person_id AND x.step = s.step
          AND x.phase = 'complete' AND x.d >= s.lo AND x.d < s.end_date
          AND (s.start_date IS NULL OR x.d >= s.start_date)) AS complete_date
FROM started s
