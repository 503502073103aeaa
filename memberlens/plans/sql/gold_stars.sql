-- Emails of live members whose distinct unlocked modules equal the required count,
-- one row per (live subscription, matching line).
WITH required AS (
  SELECT count(*) AS n FROM wp_wlpoints_point_rules
  WHERE trigger_slug = 'wlm_add_to_membership' AND trigger_points IS NOT NULL
    AND id NOT IN (5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107)
), unlocked AS (
  SELECT user_id, count(DISTINCT module_id) AS n FROM wp_wlpoints_user_points
  WHERE points_flag = 'redeemed' AND module_id IS NOT NULL
    AND module_id NOT IN (5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107)
  GROUP BY user_id
), owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
), live AS (
  SELECT p.ID AS subscription_id, u.ID AS user_id, lower(u.user_email) AS email
  FROM wp_posts p JOIN owner o ON o.post_id = p.ID
  JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
  WHERE p.post_type = 'shop_subscription'
    AND p.post_status IN ('wc-active', 'wc-on-hold', 'wc-pending-cancel')
)
SELECT l.user_id, l.email
FROM live l
JOIN wp_woocommerce_order_items i ON i.order_id = l.subscription_id
JOIN unlocked k ON k.user_id = l.user_id
JOIN required r ON r.n = k.n AND r.n > 0
WHERE EXISTS (SELECT 1 FROM wp_woocommerce_order_itemmeta m
              WHERE m.order_item_id = i.order_item_id AND m.meta_key = '_product_id'
                AND m.meta_value IN ('52101','52102','52110','52111','52112','52120','52121','52130','60007'))
