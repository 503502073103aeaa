-- Points per UTC day by status, with rows and members.
SELECT CAST(to_timestamp(transaction_date) AT TIME ZONE 'UTC' AS DATE) AS day,
       sum(CASE WHEN points_status = 'added' THEN coalesce(user_points, 0) ELSE 0 END)::BIGINT AS added,
       sum(CASE WHEN points_status = 'deducted' THEN coalesce(user_points, 0) ELSE 0 END)::BIGINT AS deducted,
       sum(CASE WHEN points_status = 'expired' THEN coalesce(user_points, 0) ELSE 0 END)::BIGINT AS expired,
       count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS members
FROM wp_wlpoints_user_points
GROUP BY 1
