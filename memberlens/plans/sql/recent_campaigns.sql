-- The 6 most recent sent email newsletters.
WITH cand AS (
  SELECT *, CASE WHEN send_time IS NOT NULL AND send_time <> '' THEN send_time
                 WHEN created_at IS NOT NULL AND created_at <> '' THEN created_at
                 ELSE '' END AS sort_text
  FROM campaigns
  WHERE channel = 'email' AND status = 'Sent' AND contains(name, 'Newsletter')
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY sort_text DESC, id) AS INTEGER) AS rank, id, name, sort_text
  FROM cand)
WHERE rank <= 6
