-- Cancelled owned subscriptions per account.
WITH owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
)
SELECT u.ID AS user_id, count(DISTINCT p.ID)::BIGINT AS cancels
FROM wp_posts p JOIN owner o ON o.post_id = p.ID
JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
WHERE p.post_type = 'shop_subscription' AND p.post_status = 'wc-cancelled'
GROUP BY u.ID
