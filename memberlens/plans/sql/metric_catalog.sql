-- Metrics with event counts and the opened/clicked label.
SELECT metric_id, metric_name, count(DISTINCT event_id)::BIGINT AS events,
       CASE WHEN metric_name = 'Opened Email'
                 AND metric_id = max(metric_id) OVER (PARTITION BY metric_name) THEN 'opened'
            WHEN metric_name = 'Clicked Email'
                 AND metric_id = max(metric_id) OVER (PARTITION BY metric_name) THEN 'clicked' END AS label
FROM email_events
GROUP BY metric_id, metric_name
