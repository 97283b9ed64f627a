WITH {funnel_ctes},
persons AS (
    SELECT experiment_name, variant, person_id, CAST(k AS INTEGER) AS month_offset,
           CAST(date_trunc('month', first_exposure_date) AS DATE) AS m
    FROM curated CROSS JOIN range(7) AS offsets(k)
    WHERE contamination_flag = 'Not Contaminated'
),
observable AS (
    SELECT p.*, coalesce((SELECT sum(s.mrr) FROM subscriptions s
                           WHERE s.person_id = p.person_id AND s.active_month >= p.m
                             AND s.active_month <= p.m + to_months(p.month_offset)), 0.0) AS revenue
    FROM persons p
    WHERE last_day(p.m + to_months(p.month_offset)) <= DATE '2026-10-31'
),
arms AS (
    SELECT experiment_name, variant, month_offset, count(*) AS n, avg(revenue) AS mean, var_samp(revenue) AS s2
    FROM observable GROUP BY ALL
),
pairs AS (
    SELECT t.*, c.n AS c_n, c.mean AS c_mean, t.mean - c.mean AS gain, 1.959964 * sqrt(c.s2 / c.n + t.s2 / t.n) AS margin
    FROM arms t JOIN arms c USING (experiment_name, month_offset)
    WHERE c.variant = 'control' AND t.variant <> 'control'
)
SELECT experiment_name, variant, month_offset, c_n AS control_persons, n AS persons,
       c_mean AS control_mean_revenue, mean AS mean_revenue, gain * n AS incremental_revenue,
       (gain - margin) * n AS incremental_low, (gain + margin) * n AS incremental_high
FROM pairs
