-- Opens and clicks by UTC ISO weekday and hour.
WITH metric AS (
  SELECT max(metric_id) FILTER (WHERE metric_name = 'Opened Email') AS o,
         max(metric_id) FILTER (WHERE metric_name = 'Clicked Email') AS k
  FROM email_events
), ev AS (
  SELECT DISTINCT ON (event_id) event_id, metric_id = m.o AS is_open, profile_id,
         datetime AT TIME ZONE 'UTC' AS t
  FROM email_events, metric m WHERE metric_id = m.o OR metric_id = m.k
)
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour,
       count(*) FILTER (WHERE is_open)::BIGINT AS opens,
       count(*) FILTER (WHERE NOT is_open)::BIGINT AS clicks,
       count(DISTINCT profile_id)::BIGINT AS profiles
FROM ev GROUP BY 1, 2
