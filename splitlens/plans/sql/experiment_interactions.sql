WITH {funnel_ctes},
clean AS (SELECT * FROM curated WHERE contamination_flag = 'Not Contaminated'),
cells AS (
    SELECT a.experiment_name, a.variant, b.experiment_name AS other_experiment, b.variant AS other_variant,
           count(*) AS n, avg(CAST(a.is_converted AS DOUBLE)) AS r
    FROM clean a JOIN clean b ON a.person_id = b.person_id AND a.experiment_name <> b.experiment_name
    GROUP BY ALL
)
SELECT t.experiment_name, t.variant, t.other_experiment, t.other_variant,
       CAST(t.n + coalesce(c.n, 0) + coalesce(o.n, 0) + coalesce(cc.n, 0) AS BIGINT) AS persons,
       t.r - c.r AS lift_with_other, o.r - cc.r AS lift_without_other,
       (t.r - c.r) - (o.r - cc.r) AS interaction,
       sqrt(t.r * (1 - t.r) / t.n + c.r * (1 - c.r) / c.n + o.r * (1 - o.r) / o.n + cc.r * (1 - cc.r) / cc.n) AS std_error
FROM cells t
LEFT JOIN cells c ON c.experiment_name = t.experiment_name AND c.other_experiment = t.other_experiment
                 AND c.variant = 'control' AND c.other_variant = t.other_variant
LEFT JOIN cells o ON o.experiment_name = t.experiment_name AND o.other_experiment = t.other_experiment
                 AND o.variant = t.variant AND o.other_variant = 'control'
LEFT JOIN cells cc ON cc.experiment_name = t.experiment_name AND cc.other_experiment = t.other_experiment
                  AND cc.variant = 'control' AND cc.other_variant = 'control'
WHERE t.variant <> 'control' AND t.other_variant <> 'control'
