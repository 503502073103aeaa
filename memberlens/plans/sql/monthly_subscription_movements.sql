-- New subscriptions, completed renewals and renewal revenue per month.
WITH totals AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_order_total' AND meta_value IS NOT NULL GROUP BY post_id
), renewal AS (SELECT DISTINCT post_id FROM wp_postmeta WHERE meta_key = '_subscription_renewal'),
moves AS (
  SELECT date_trunc('month', post_date)::DATE AS month, 1 AS new, 0 AS ren, NULL::DECIMAL(18,2) AS amount
  FROM wp_posts WHERE post_type = 'shop_subscription' AND post_status <> 'wc-pending'
  UNION ALL
  SELECT date_trunc('month', p.post_date)::DATE, 0, 1, TRY_CAST(trim(t.v) AS DECIMAL(18,2))
  FROM wp_posts p JOIN renewal r ON r.post_id = p.ID LEFT JOIN totals t ON t.post_id = p.ID
  WHERE p.post_type = 'shop_order' AND p.post_status = 'wc-completed'
)
SELECT month, sum(new)::BIGINT AS new_subscriptions, sum(ren)::BIGINT AS completed_renewals,
       coalesce(sum(amount), 0)::DECIMAL(18,2) AS renewal_revenue
FROM moves GROUP BY month
