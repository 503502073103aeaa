-- Delivery events per sent email campaign, matched by message id or name.
WITH cand AS (
  SELECT *, CASE WHEN send_time IS NOT NULL AND send_time <> '' THEN send_time
                 WHEN created_at IS NOT NULL AND created_at <> '' THEN created_at
                 ELSE '' END AS sort_text
  FROM campaigns
  WHERE channel = 'email' AND status = 'Sent'
), chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY sort_text DESC, id) AS rk FROM cand)
  WHERE true
), win AS (
  SELECT c.*,
         CASE WHEN send_time IS NULL OR send_time = '' THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
              WHEN TRY_CAST(send_time AS TIMESTAMPTZ) IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 60 DAY
              ELSE date_trunc('second', TRY_CAST(send_time AS TIMESTAMPTZ)) END AS anchor
  FROM chosen c
), metric AS (
  SELECT max(metric_id) FILTER (WHERE metric_name = 'Received Email') AS r,
         max(metric_id) FILTER (WHERE metric_name = 'Bounced Email') AS b,
         max(metric_id) FILTER (WHERE metric_name = 'Unsubscribed') AS u,
         max(metric_id) FILTER (WHERE metric_name = 'Marked Email as Spam') AS s
  FROM email_events
), ev AS (
  SELECT DISTINCT ON (event_id) event_id,
         CASE metric_id WHEN m.r THEN 'received' WHEN m.b THEN 'bounced'
                        WHEN m.u THEN 'unsubscribed' ELSE 'marked_spam' END AS label,
         datetime,
         coalesce(nullif(event_properties['$message'], ''), nullif(event_properties['$attributed_message'], ''),
                  nullif(event_properties['Message ID'], ''), nullif(event_properties['message_id'], '')) AS msg,
         coalesce(nullif(event_properties['Campaign Name'], ''), nullif(event_properties['Campaign Name '], '')) AS cname
  FROM email_events, metric m
  WHERE metric_id IN (m.r, m.b, m.u, m.s)
), matched AS (
  SELECT w.id AS campaign_id, e.label
  FROM win w JOIN ev e
    ON e.datetime >= w.anchor - INTERVAL 1 DAY AND e.datetime < w.anchor + INTERVAL 60 DAY
  WHERE coalesce(list_contains(CASE WHEN len(w.message_ids) > 0 THEN w.message_ids ELSE [w.id] END, e.msg), false)
     OR (e.cname IS NOT NULL AND e.cname <> '' AND w.name <> ''
         AND (contains(e.cname, w.name) OR contains(w.name, e.cname)))
), counts AS (
  SELECT campaign_id, count(*) FILTER (WHERE label = 'received') AS received,
         count(*) FILTER (WHERE label = 'bounced') AS bounced,
         count(*) FILTER (WHERE label = 'unsubscribed') AS unsubscribed,
         count(*) FILTER (WHERE label = 'marked_spam') AS marked_spam
  FROM matched GROUP BY 1
), kinds AS (
  SELECT audience_id,
         CASE WHEN bool_or(kind = 'segment') THEN 'segment' WHEN bool_or(kind = 'list') THEN 'list' END AS kind
  FROM audience_members GROUP BY 1
), reach AS (
  SELECT a.campaign_id, count(DISTINCT lower(m.email)) AS recipients
  FROM (SELECT id AS campaign_id, unnest(audiences) AS audience_id FROM win) a
  JOIN kinds k ON k.audience_id = a.audience_id
  JOIN audience_members m ON m.audience_id = a.audience_id AND m.kind = k.kind
  WHERE m.profile_id IS NOT NULL AND m.profile_id <> '' AND m.email IS NOT NULL AND m.email <> ''
  GROUP BY 1
), base AS (
  SELECT w.id AS campaign_id, w.name, coalesce(r.recipients, 0)::BIGINT AS recipients,
         coalesce(c.received, 0)::BIGINT AS received, coalesce(c.bounced, 0)::BIGINT AS bounced,
         coalesce(c.unsubscribed, 0)::BIGINT AS unsubscribed, coalesce(c.marked_spam, 0)::BIGINT AS marked_spam
  FROM win w LEFT JOIN reach r ON r.campaign_id = w.id LEFT JOIN counts c ON c.campaign_id = w.id
)
SELECT *, CASE WHEN recipients > 0 THEN bounced / recipients END::DOUBLE AS bounced_rate,
       CASE WHEN recipients > 0 THEN unsubscribed / recipients END::DOUBLE AS unsubscribed_rate,
       CASE WHEN recipients > 0 THEN marked_spam / recipients END::DOUBLE AS marked_spam_rate
FROM base
