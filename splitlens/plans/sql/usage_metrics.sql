WITH {funnel_ctes},
u AS (
    SELECT person_id, kind, feature, quantity,
           CAST(DATE '1970-01-01' + CAST(floor(epoch_us(event_ts) / 86400000000.0) AS INTEGER) AS DATE) AS d
    FROM usage_events
)
SELECT o.experiment_name, o.person_id,
       CAST(coalesce((SELECT sum(u.quantity) FROM u WHERE u.person_id = o.person_id AND u.kind = 'email_sent'
                        AND u.d >= o.exposure_date AND u.d < o.exposure_date + 30), 0) AS BIGINT) AS emails_sent,
       CAST((SELECT count(*) FROM u WHERE u.person_id = o.person_id AND u.kind = 'login'
               AND u.d >= o.exposure_date AND u.d < o.exposure_date + 30) AS BIGINT) AS logins,
       CAST((SELECT count(DISTINCT u.feature) FROM u WHERE u.person_id = o.person_id AND u.kind = 'feature_use'
               AND u.d >= o.exposure_date AND u.d < o.exposure_date + 30) AS BIGINT) AS features_adopted
FROM outcomes o
