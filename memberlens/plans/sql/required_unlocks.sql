-- Number of qualifying unlock rules.
SELECT count(*)::BIGINT AS required
FROM wp_wlpoints_point_rules
WHERE trigger_slug = 'wlm_add_to_membership' AND trigger_points IS NOT NULL
  AND id NOT IN (5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107)
