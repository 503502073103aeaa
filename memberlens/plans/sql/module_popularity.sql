-- Members and redemptions per redeemed module.
SELECT p.module_id, r.rule_name, count(DISTINCT p.user_id)::BIGINT AS members,
       count(*)::BIGINT AS redemptions,
       coalesce(bool_or(r.trigger_slug = 'wlm_add_to_membership' AND r.trigger_points IS NOT NULL
                AND r.id NOT IN (5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107)),
                false) AS required
FROM wp_wlpoints_user_points p
LEFT JOIN wp_wlpoints_point_rules r ON r.id = p.module_id
WHERE p.points_flag = 'redeemed' AND p.module_id IS NOT NULL
GROUP BY p.module_id, r.rule_name
