-- Addresses in audiences whose mail bounced, or that unsubscribed or complained.
WITH signals AS (
  SELECT DISTINCT ON (event_id) event_id, metric_name, profile_id, datetime FROM email_events
  WHERE metric_name IN ('Bounced Email', 'Unsubscribed', 'Marked Email as Spam') AND profile_id <> ''
), people AS (
  SELECT DISTINCT profile_id, lower(email) AS email FROM audience_members WHERE email <> ''
), sizes AS (
  SELECT lower(email) AS email, count(DISTINCT (kind, audience_id)) AS audiences FROM audience_members WHERE email <> '' GROUP BY 1
)
SELECT p.email, count(*) FILTER (WHERE metric_name = 'Bounced Email')::BIGINT AS bounces,
       count(*) FILTER (WHERE metric_name = 'Unsubscribed')::BIGINT AS unsubscribes,
       count(*) FILTER (WHERE metric_name = 'Marked Email as Spam')::BIGINT AS complaints,
       max(datetime) AS last_signal, any_value(s.audiences)::BIGINT AS audiences
FROM people p JOIN signals USING (profile_id) JOIN sizes s USING (email) GROUP BY p.email
