-- Accounts with a non-pending subscription whose parent is a completed shop order.
WITH owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
), owned AS (
  SELECT p.ID AS subscription_id, u.ID AS user_id, p.post_status, p.post_parent
  FROM wp_posts p JOIN owner o ON o.post_id = p.ID
  JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
  WHERE p.post_type = 'shop_subscription'
)
SELECT user_id, count(*)::BIGINT AS paid_subscriptions
FROM owned s
WHERE s.post_status <> 'wc-pending' AND s.post_parent > 0
  AND EXISTS (SELECT 1 FROM wp_posts o WHERE o.ID = s.post_parent
              AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed')
GROUP BY user_id
