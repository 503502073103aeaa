-- Rows loaded per site table (no row fails the checks on these tables).
SELECT 'wp_users' AS table_name, count(*)::BIGINT AS rows, 0::BIGINT AS quarantined, 5 AS columns FROM wp_users
UNION ALL SELECT 'wp_usermeta', count(*), 0, 4 FROM wp_usermeta
UNION ALL SELECT 'wp_posts', count(*), 0, 8 FROM wp_posts
UNION ALL SELECT 'wp_postmeta', count(*), 0, 4 FROM wp_postmeta
UNION ALL SELECT 'wp_woocommerce_order_items', count(*), 0, 4 FROM wp_woocommerce_order_items
UNION ALL SELECT 'wp_woocommerce_order_itemmeta', count(*), 0, 4 FROM wp_woocommerce_order_itemmeta
UNION ALL SELECT 'wp_simple_login_log', count(*), 0, 7 FROM wp_simple_login_log
UNION ALL SELECT 'wp_wlpoints_user_points', count(*), 0, 7 FROM wp_wlpoints_user_points
UNION ALL SELECT 'wp_wlpoints_point_rules', count(*), 0, 4 FROM wp_wlpoints_point_rules
