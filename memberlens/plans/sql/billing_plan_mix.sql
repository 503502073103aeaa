-- Subscriptions and distinct resolved owners per (billing period, status).
WITH period AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_billing_period' AND meta_value IS NOT NULL GROUP BY post_id
), owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
), resolved AS (
  SELECT o.post_id, u.ID AS user_id FROM owner o
  JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
)
SELECT CASE WHEN b.v IS NULL OR b.v IN ('', 'NULL') THEN '' ELSE b.v END AS billing_period,
       p.post_status, count(*)::BIGINT AS subscriptions, count(DISTINCT r.user_id)::BIGINT AS owners
FROM wp_posts p
LEFT JOIN period b ON b.post_id = p.ID
LEFT JOIN resolved r ON r.post_id = p.ID
WHERE p.post_type = 'shop_subscription'
GROUP BY 1, 2
