-- Points added, deducted, expired and balance per account.
SELECT user_id,
       sum(CASE WHEN points_status = 'added' THEN coalesce(user_points, 0) ELSE 0 END)::BIGINT AS added,
       sum(CASE WHEN points_status = 'deducted' THEN coalesce(user_points, 0) ELSE 0 END)::BIGINT AS deducted,
       sum(CASE WHEN points_status = 'expired' THEN coalesce(user_points, 0) ELSE 0 END)::BIGINT AS expired,
       (sum(CASE WHEN points_status = 'added' THEN coalesce(user_points, 0) ELSE 0 END)
        - sum(CASE WHEN points_status = 'deducted' THEN coalesce(user_points, 0) ELSE 0 END)
        - sum(CASE WHEN points_status = 'expired' THEN coalesce(user_points, 0) ELSE 0 END))::BIGINT AS balance,
       count(*)::BIGINT AS transactions,
       to_timestamp(max(transaction_date)) AS last_transaction
FROM wp_wlpoints_user_points
GROUP BY user_id
