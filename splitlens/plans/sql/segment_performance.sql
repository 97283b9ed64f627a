WITH {staging_ctes},
long AS (
    SELECT experiment_name, variant, user_id, is_converted, nb_mrr, 'region' AS dimension, region AS segment FROM clean
    UNION ALL SELECT experiment_name, variant, user_id, is_converted, nb_mrr, 'device_type', device_type FROM clean
    UNION ALL SELECT experiment_name, variant, user_id, is_converted, nb_mrr, 'package_group', package_group FROM clean
    UNION ALL SELECT experiment_name, variant, user_id, is_converted, nb_mrr, 'list_size_group', list_size_group FROM clean
),
seg AS (
    SELECT experiment_name, dimension, segment, variant,
           CAST(count(DISTINCT user_id) AS BIGINT) AS users,
           count(*) FILTER (WHERE is_converted) AS conversions,
           avg(nb_mrr) AS mean_nb_mrr
    FROM long WHERE variant IS NOT NULL AND segment IS NOT NULL
    GROUP BY ALL
)
SELECT t.experiment_name, t.variant, t.dimension, t.segment, c.users AS control_users, t.users,
       c.conversions / c.users AS control_conversion_rate,
       t.conversions / t.users AS conversion_rate,
       CASE WHEN c.conversions <> 0 THEN (t.conversions / t.users - c.conversions / c.users) / (c.conversions / c.users) END
           AS conversion_lift,
       c.mean_nb_mrr AS control_mean_nb_mrr, t.mean_nb_mrr, t.mean_nb_mrr - c.mean_nb_mrr AS nb_mrr_diff
FROM seg t JOIN seg c
  ON c.experiment_name = t.experiment_name AND c.dimension = t.dimension AND c.segment = t.segment
 AND c.variant = 'control'
WHERE t.variant <> 'control'
