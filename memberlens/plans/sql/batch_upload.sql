-- The points ledger cut into sheet batches of 50,000 rows, header first.
WITH known AS (
  SELECT p.transaction_date, lower(u.user_email) AS email, coalesce(p.user_points, 0) AS points,
         CASE WHEN p.points_status IS NULL OR p.points_status IN ('', 'NULL') THEN ''
              WHEN p.points_status = 'added' THEN 'Added'
              WHEN p.points_status = 'deducted' THEN 'Unlocked'
              ELSE p.points_status END AS status
  FROM wp_wlpoints_user_points p JOIN wp_users u ON u.ID = p.user_id
), kept AS (
  SELECT * FROM known
  ORDER BY transaction_date DESC, email, points, status
  LIMIT 1499999
), ledger AS (
SELECT row_number() OVER (ORDER BY transaction_date, email, points, status)::BIGINT AS position,
       CAST(to_timestamp(transaction_date) AT TIME ZONE 'UTC' AS DATE) AS date,
       email, points::BIGINT AS points, status
FROM kept
)
SELECT position, position + 1 AS sheet_row, (position // 50000)::BIGINT AS batch,
       ((position // 50000) * 50000 + 1)::BIGINT AS start_row
FROM ledger
