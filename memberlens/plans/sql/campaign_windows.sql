-- Attribution window of every campaign.
WITH a AS (
  SELECT id,
         CASE WHEN send_time IS NULL OR send_time = '' THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
              WHEN TRY_CAST(send_time AS TIMESTAMPTZ) IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 60 DAY
              ELSE date_trunc('second', TRY_CAST(send_time AS TIMESTAMPTZ)) END AS anchor,
         CASE WHEN send_time IS NULL OR send_time = '' THEN 'missing'
              WHEN TRY_CAST(send_time AS TIMESTAMPTZ) IS NULL THEN 'invalid' ELSE 'sent' END AS anchor_kind
  FROM campaigns
)
SELECT id, anchor, anchor_kind, anchor - INTERVAL 1 DAY AS window_start, anchor + INTERVAL 60 DAY AS window_end FROM a
