WITH {funnel_ctes},
clean AS (SELECT * FROM outcomes WHERE contamination_flag = 'Not Contaminated'),
pairs AS (
    SELECT DISTINCT t.experiment_name, t.variant
    FROM clean t JOIN clean c USING (experiment_name)
    WHERE t.variant <> 'control' AND c.variant = 'control'
),
days AS (
    SELECT DISTINCT p.experiment_name, p.variant, unnest([c.exposure_date, c.conversion_date]) AS day
    FROM pairs p JOIN clean c ON c.experiment_name = p.experiment_name AND c.variant IN (p.variant, 'control')
),
counts AS (
    SELECT d.experiment_name, d.variant, d.day,
           count(*) FILTER (c.variant = 'control' AND c.exposure_date <= d.day) AS control_visitors,
           count(*) FILTER (c.variant <> 'control' AND c.exposure_date <= d.day) AS visitors,
           count(*) FILTER (c.variant = 'control' AND c.conversion_date <= d.day) AS control_conversions,
           count(*) FILTER (c.variant <> 'control' AND c.conversion_date <= d.day) AS conversions
    FROM days d JOIN clean c ON c.experiment_name = d.experiment_name AND c.variant IN (d.variant, 'control')
    WHERE d.day IS NOT NULL
    GROUP BY ALL
),
rates AS (
    SELECT *, CASE WHEN visitors > 0 AND control_visitors > 0
                   THEN conversions / visitors - control_conversions / control_visitors END AS diff,
           (conversions + control_conversions) / (visitors + control_visitors) AS p
    FROM counts
),
spread AS (
    SELECT *, CASE WHEN diff IS NOT NULL THEN p * (1 - p) * (1 / control_visitors + 1 / visitors) END AS v FROM rates
),
evidence AS (
    SELECT *, CASE WHEN v > 0 THEN sqrt(v / (v + 0.0004)) * exp(0.0004 * diff * diff / (2 * v * (v + 0.0004)))
                   ELSE 1.0 END AS l
    FROM spread
)
SELECT experiment_name, variant, day, control_visitors, visitors, control_conversions, conversions, diff,
       least(1.0, min(1 / l) OVER (PARTITION BY experiment_name, variant ORDER BY day)) AS p_value
FROM evidence
