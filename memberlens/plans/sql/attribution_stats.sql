-- Events in the window and matched, per chosen campaign and label.
WITH cand AS (
  SELECT *, CASE WHEN send_time IS NOT NULL AND send_time <> '' THEN send_time
                 WHEN created_at IS NOT NULL AND created_at <> '' THEN created_at
                 ELSE '' END AS sort_text
  FROM campaigns
  WHERE channel = 'email' AND status = 'Sent' AND contains(name, 'Newsletter')
), chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY sort_text DESC, id) AS rk FROM cand)
  WHERE rk <= 6
), win AS (
  SELECT c.*,
         CASE WHEN send_time IS NULL OR send_time = '' THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
              WHEN TRY_CAST(send_time AS TIMESTAMPTZ) IS NULL THEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 60 DAY
              ELSE date_trunc('second', TRY_CAST(send_time AS TIMESTAMPTZ)) END AS anchor
  FROM chosen c
), metric AS (
  SELECT max(metric_id) FILTER (WHERE metric_name = 'Opened Email') AS o,
         max(metric_id) FILTER (WHERE metric_name = 'Clicked Email') AS k
  FROM email_events
), ev AS (
  SELECT DISTINCT ON (event_id) event_id,
         CASE WHEN metric_id = m.o THEN 'opened' ELSE 'clicked' END AS label,
         profile_id, datetime,
         coalesce(nullif(event_properties['$message'], ''), nullif(event_properties['$attributed_message'], ''),
                  nullif(event_properties['Message ID'], ''), nullif(event_properties['message_id'], '')) AS msg,
         coalesce(nullif(event_properties['Campaign Name'], ''), nullif(event_properties['Campaign Name '], '')) AS cname
  FROM email_events, metric m
  WHERE metric_id = m.o OR metric_id = m.k
), pairs AS (
  SELECT w.id AS campaign_id, e.event_id, e.label, e.profile_id, e.datetime,
         CASE WHEN coalesce(list_contains(CASE WHEN len(w.message_ids) > 0 THEN w.message_ids ELSE [w.id] END, e.msg), false)
              THEN 'message'
              WHEN e.cname IS NOT NULL AND e.cname <> '' AND w.name <> ''
                   AND (contains(e.cname, w.name) OR contains(w.name, e.cname)) THEN 'name'
         END AS how
  FROM win w JOIN ev e
    ON e.datetime >= w.anchor - INTERVAL 1 DAY AND e.datetime < w.anchor + INTERVAL 60 DAY
), stats AS (
  SELECT w.id AS campaign_id, l.label, count(p.event_id)::BIGINT AS in_window,
         count(p.how)::BIGINT AS matched, count(p.how) = 0 AS fallback
  FROM win w CROSS JOIN (VALUES ('opened'), ('clicked')) l(label)
  LEFT JOIN pairs p ON p.campaign_id = w.id AND p.label = l.label
  GROUP BY 1, 2
), attributed AS (
  SELECT p.campaign_id, p.event_id, p.label, p.profile_id, p.datetime,
         coalesce(p.how, CASE WHEN s.fallback THEN 'fallback' END) AS matched_by
  FROM pairs p JOIN stats s USING (campaign_id, label)
  WHERE p.how IS NOT NULL OR s.fallback
), pe AS (
  SELECT campaign_id, profile_id,
         count(*) FILTER (WHERE label = 'opened')::BIGINT AS opened,
         count(*) FILTER (WHERE label = 'clicked')::BIGINT AS clicked
  FROM attributed WHERE profile_id IS NOT NULL AND profile_id <> ''
  GROUP BY 1, 2
), kinds AS (
  SELECT audience_id,
         CASE WHEN bool_or(kind = 'segment') THEN 'segment' WHEN bool_or(kind = 'list') THEN 'list' END AS kind
  FROM audience_members GROUP BY 1
), rec AS (
  SELECT DISTINCT a.campaign_id, m.profile_id, m.email
  FROM (SELECT id AS campaign_id, unnest(audiences) AS audience_id FROM win) a
  JOIN kinds k ON k.audience_id = a.audience_id
  JOIN audience_members m ON m.audience_id = a.audience_id AND m.kind = k.kind
  WHERE m.profile_id IS NOT NULL AND m.profile_id <> '' AND m.email IS NOT NULL AND m.email <> ''
), rc AS (
  SELECT r.campaign_id, r.profile_id, r.email,
         CASE WHEN row_number() OVER (PARTITION BY r.campaign_id, r.profile_id ORDER BY r.email DESC) = 1
              THEN coalesce(pe.opened, 0) ELSE 0 END::BIGINT AS opened,
         CASE WHEN row_number() OVER (PARTITION BY r.campaign_id, r.profile_id ORDER BY r.email DESC) = 1
              THEN coalesce(pe.clicked, 0) ELSE 0 END::BIGINT AS clicked
  FROM rec r LEFT JOIN pe USING (campaign_id, profile_id)
)
SELECT campaign_id, label, in_window, matched, fallback FROM stats
