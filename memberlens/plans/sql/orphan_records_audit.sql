-- Rows pointing at missing accounts, posts or lines.
SELECT 'usermeta.user_id' AS check_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT ID FROM wp_users))::BIGINT AS orphans FROM wp_usermeta
UNION ALL
SELECT 'postmeta.post_id', count(*), count(*) FILTER (WHERE post_id IS NULL OR post_id NOT IN (SELECT ID FROM wp_posts)) FROM wp_postmeta
UNION ALL
SELECT 'order_items.order_id', count(*), count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT ID FROM wp_posts)) FROM wp_woocommerce_order_items
UNION ALL
SELECT 'itemmeta.order_item_id', count(*), count(*) FILTER (WHERE order_item_id IS NULL OR order_item_id NOT IN (SELECT order_item_id FROM wp_woocommerce_order_items)) FROM wp_woocommerce_order_itemmeta
UNION ALL
SELECT 'login_log.uid', count(*), count(*) FILTER (WHERE uid IS NULL OR (uid <> 0 AND uid NOT IN (SELECT ID FROM wp_users))) FROM wp_simple_login_log
UNION ALL
SELECT 'points.user_id', count(*), count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT ID FROM wp_users)) FROM wp_wlpoints_user_points
UNION ALL
SELECT 'posts.post_parent', count(*), count(*) FILTER (WHERE post_parent IS NULL OR (post_parent <> 0 AND post_parent NOT IN (SELECT ID FROM wp_posts))) FROM wp_posts
UNION ALL
SELECT 'postmeta._customer_user', count(*),
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(meta_value, '[0-9]+'), false)
                           OR (TRY_CAST(meta_value AS BIGINT) IS DISTINCT FROM 0
                               AND coalesce(TRY_CAST(meta_value AS BIGINT) NOT IN (SELECT ID FROM wp_users), true)))
FROM wp_postmeta WHERE meta_key = '_customer_user'
