-- Opens and clicks per UTC day, message id and label.
WITH metric AS (
  SELECT max(metric_id) FILTER (WHERE metric_name = 'Opened Email') AS o,
         max(metric_id) FILTER (WHERE metric_name = 'Clicked Email') AS k
  FROM email_events
), ev AS (
  SELECT DISTINCT ON (event_id) event_id, CASE WHEN metric_id = m.o THEN 'opened' ELSE 'clicked' END AS label,
         profile_id, CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS day,
         coalesce(nullif(event_properties['$message'], ''), nullif(event_properties['$attributed_message'], ''),
                  nullif(event_properties['Message ID'], ''), nullif(event_properties['message_id'], ''), '') AS message_id
  FROM email_events, metric m WHERE metric_id = m.o OR metric_id = m.k
)
SELECT day, message_id, label, count(*)::BIGINT AS events, count(DISTINCT profile_id)::BIGINT AS profiles
FROM ev GROUP BY 1, 2, 3
