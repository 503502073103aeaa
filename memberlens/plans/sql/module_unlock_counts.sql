-- Distinct non-excluded redeemed modules per account.
SELECT user_id, count(DISTINCT module_id)::BIGINT AS unlocked
FROM wp_wlpoints_user_points
WHERE points_flag = 'redeemed' AND module_id IS NOT NULL
  AND module_id NOT IN (5, 6, 10, 16, 21, 25, 31, 39, 48, 65, 66, 67, 68, 69, 70, 71, 72, 73, 74, 75, 104, 107)
GROUP BY user_id
