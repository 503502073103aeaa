-- The event store after loading every batch: each event id once.
SELECT DISTINCT ON (event_id) event_id, metric_id, profile_id, datetime FROM email_events
