-- Attribute keys stored more than once per entity.
SELECT 'user' AS source, user_id AS entity_id, meta_key, count(*)::BIGINT AS copies,
       (count(DISTINCT meta_value) + max(CASE WHEN meta_value IS NULL THEN 1 ELSE 0 END))::BIGINT AS values,
       max(meta_value) AS chosen
FROM wp_usermeta GROUP BY user_id, meta_key HAVING count(*) > 1
UNION ALL
SELECT 'post', post_id, meta_key, count(*),
       count(DISTINCT meta_value) + max(CASE WHEN meta_value IS NULL THEN 1 ELSE 0 END), max(meta_value)
FROM wp_postmeta GROUP BY post_id, meta_key HAVING count(*) > 1
