-- Orders, gross amount, refunds and net amount per account.
WITH attrs AS (
  SELECT post_id, TRY_CAST(trim(max(meta_value) FILTER (WHERE meta_key = '_order_total')) AS DECIMAL(12,2)) AS total,
         TRY_CAST(trim(max(meta_value) FILTER (WHERE meta_key = '_refund_amount')) AS DECIMAL(12,2)) AS refund
  FROM wp_postmeta GROUP BY post_id
), refunds AS (
  SELECT p.post_parent AS ID, sum(a.refund) AS refunded FROM wp_posts p JOIN attrs a ON a.post_id = p.ID
  WHERE p.post_type = 'shop_order_refund' GROUP BY 1
), named AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta WHERE meta_key = '_customer_user' GROUP BY 1
), owner AS (
  SELECT n.post_id, u.ID AS user_id FROM named n JOIN wp_users u ON regexp_full_match(n.v, '[0-9]+') AND TRY_CAST(n.v AS BIGINT) = u.ID
)
SELECT o.user_id, count(*)::BIGINT AS orders, coalesce(sum(a.total), 0)::DECIMAL(18,2) AS gross,
       coalesce(sum(r.refunded), 0)::DECIMAL(18,2) AS refunded,
       (coalesce(sum(a.total), 0) - coalesce(sum(r.refunded), 0))::DECIMAL(18,2) AS net,
       min(p.post_date) AS first_order, max(p.post_date) AS last_order
FROM wp_posts p JOIN owner o ON o.post_id = p.ID LEFT JOIN attrs a ON a.post_id = p.ID LEFT JOIN refunds r ON r.ID = p.ID
WHERE p.post_type = 'shop_order' AND p.post_status IN ('wc-completed', 'wc-refunded') GROUP BY 1
