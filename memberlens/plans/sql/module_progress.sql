-- Required modules done and missing per live member.
WITH owner AS (
  SELECT post_id, max(meta_value) AS v FROM wp_postmeta
  WHERE meta_key = '_customer_user' AND meta_value IS NOT NULL GROUP BY post_id
), owned AS (
  SELECT p.ID AS subscription_id, u.ID AS user_id, p.post_date, p.post_status, p.post_parent
  FROM wp_posts p JOIN owner o ON o.post_id = p.ID
  JOIN wp_users u ON regexp_full_match(o.v, '[0-9]+') AND u.ID = TRY_CAST(o.v AS BIGINT)
  WHERE p.post_type = 'shop_subscription'
), first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY post_date, subscription_id) AS rn
    FROM owned WHERE post_status <> 'wc-pending') WHERE rn = 1
), paying AS (
  SELECT DISTINCT user_id FROM owned s
  WHERE s.post_status <> 'wc-pending' AND s.post_parent > 0
    AND EXISTS (SELECT 1 FROM wp_posts o WHERE o.ID = s.post_parent
                AND o.post_type = 'shop_order' AND o.post_status = 'wc-completed')
), live AS (
  SELECT DISTINCT user_id FROM owned WHERE post_status IN ('wc-active', 'wc-on-hold', 'wc-pending-cancel')
)
, req AS (
  SELECT id FROM wp_wlpoints_point_rules
  WHERE trigger_slug = 'wlm_add_to_membership' AND trigger_points IS NOT NULL
    AND id NOT IN (5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107)
), red AS (
  SELECT DISTINCT user_id, module_id FROM wp_wlpoints_user_points
  WHERE points_flag = 'redeemed' AND module_id IS NOT NULL
    AND module_id NOT IN (5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107)
), per AS (
  SELECT user_id, count(*) FILTER (WHERE module_id IN (SELECT id FROM req)) AS done,
         count(*) FILTER (WHERE module_id NOT IN (SELECT id FROM req)) AS extra
  FROM red GROUP BY user_id
), n AS (SELECT count(*) AS r FROM req)
SELECT l.user_id, coalesce(p.done, 0)::BIGINT AS done, coalesce(p.extra, 0)::BIGINT AS extra,
       (n.r - coalesce(p.done, 0))::BIGINT AS missing,
       coalesce(p.done, 0) + coalesce(p.extra, 0) = n.r AS complete_by_count,
       coalesce(p.done, 0) = n.r AS complete_by_set
FROM live l CROSS JOIN n LEFT JOIN per p ON p.user_id = l.user_id
