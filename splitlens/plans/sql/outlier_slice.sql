WITH {staging_ctes},
pop AS (SELECT * FROM clean WHERE variant IS NOT NULL AND nb_mrr IS NOT NULL),
cut AS (SELECT experiment_name, quantile_cont(nb_mrr, 0.99) AS threshold FROM pop GROUP BY experiment_name),
tot AS (SELECT experiment_name, variant, sum(nb_mrr) AS total FROM pop GROUP BY ALL)
SELECT p.experiment_name, p.variant, p.user_id, p.nb_mrr, c.threshold,
       p.nb_mrr / nullif(t.total, 0) AS share_of_variant
FROM pop p JOIN cut c USING (experiment_name) JOIN tot t USING (experiment_name, variant)
WHERE p.nb_mrr > c.threshold
