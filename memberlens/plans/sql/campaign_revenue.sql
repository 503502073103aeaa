-- Orders and revenue per sent email campaign, by the buyer's last click while its window was open.
WITH win AS (
  SELECT id, name, CASE WHEN len(message_ids) > 0 THEN message_ids ELSE [id] END AS messages,
         CASE WHEN send_time IS NULL OR send_time = '' THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
              WHEN TRY_CAST(send_time AS TIMESTAMPTZ) IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 60 DAY
              ELSE date_trunc('second', TRY_CAST(send_time AS TIMESTAMPTZ)) END AS anchor
  FROM campaigns WHERE channel = 'email' AND status = 'Sent'
), ev AS (
  SELECT DISTINCT ON (event_id) event_id, profile_id, datetime,
         coalesce(nullif(event_properties['$message'], ''), nullif(event_properties['$attributed_message'], ''),
                  nullif(event_properties['Message ID'], ''), nullif(event_properties['message_id'], '')) AS msg,
         coalesce(nullif(event_properties['Campaign Name'], ''), nullif(event_properties['Campaign Name '], '')) AS cname
  FROM email_events
  WHERE metric_id = (SELECT max(metric_id) FROM email_events WHERE metric_name = 'Clicked Email')
), clicks AS (
  SELECT w.id, w.anchor, e.profile_id, e.datetime, coalesce(list_contains(w.messages, e.msg), false) AS by_message
  FROM win w JOIN ev e ON e.datetime >= w.anchor - INTERVAL 1 DAY AND e.datetime < w.anchor + INTERVAL 60 DAY
  WHERE coalesce(list_contains(w.messages, e.msg), false)
     OR coalesce(e.cname <> '' AND w.name <> '' AND (contains(e.cname, w.name) OR contains(w.name, e.cname)), false)
), people AS (
  SELECT DISTINCT profile_id, lower(email) AS buyer FROM audience_members WHERE profile_id <> '' AND email <> ''
), attrs AS (
  SELECT post_id, max(meta_value) FILTER (WHERE meta_key = '_billing_email') AS email,
         max(meta_value) FILTER (WHERE meta_key = '_order_total') AS total,
         bool_or(meta_key = '_subscription_renewal') AS renewal
  FROM wp_postmeta GROUP BY post_id
), orders AS (
  SELECT p.ID, lower(a.email) AS buyer, p.post_date AT TIME ZONE 'UTC' AS at, TRY_CAST(trim(a.total) AS DECIMAL(12,2)) AS total
  FROM wp_posts p JOIN attrs a ON a.post_id = p.ID
  WHERE p.post_type = 'shop_order' AND p.post_status = 'wc-completed' AND a.email <> '' AND NOT a.renewal
), credited AS (
  SELECT DISTINCT ON (o.ID) o.ID, o.buyer, o.total, c.id AS campaign_id
  FROM orders o JOIN people USING (buyer) JOIN clicks c USING (profile_id)
  WHERE c.datetime <= o.at AND o.at < c.anchor + INTERVAL 60 DAY
  ORDER BY o.ID, c.datetime DESC, c.by_message DESC, c.anchor DESC, c.id
)
SELECT w.id AS campaign_id, w.name, count(c.ID)::BIGINT AS orders, count(DISTINCT c.buyer)::BIGINT AS buyers,
       coalesce(sum(c.total), 0)::DECIMAL(18,2) AS revenue
FROM win w LEFT JOIN credited c ON c.campaign_id = w.id GROUP BY ALL
