-- Earliest non-pending owned subscription per account, ties to the lower id.
WITH owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
), owned AS (
  SELECT p.ID AS subscription_id, u.ID AS user_id, p.post_date, p.post_status
  FROM wp_posts p JOIN owner o ON o.post_id = p.ID
  JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
  WHERE p.post_type = 'shop_subscription' AND p.post_status <> 'wc-pending'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY post_date, subscription_id) AS rn
  FROM owned
), period AS (
  SELECT post_id, max(meta_value) AS billing_period FROM wp_postmeta
  WHERE meta_key = '_billing_period' AND meta_value IS NOT NULL GROUP BY post_id
)
SELECT r.user_id, r.subscription_id, r.post_date, r.post_status, b.billing_period
FROM ranked r LEFT JOIN period b ON b.post_id = r.subscription_id
WHERE rn = 1
