WITH links AS (SELECT user_id, min(person_id) AS person_id FROM id_links GROUP BY user_id),
logged AS (SELECT DISTINCT hit_id, user_id FROM web_hits WHERE user_id IS NOT NULL)
SELECT h.hit_id, h.user_id, coalesce(l.person_id, h.user_id) AS person_id
FROM logged h LEFT JOIN links l USING (user_id)
