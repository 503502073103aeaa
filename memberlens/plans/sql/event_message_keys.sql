-- Message id, campaign name and flow flag per distinct event.
SELECT DISTINCT ON (event_id) event_id,
       coalesce(nullif(event_properties['$message'], ''), nullif(event_properties['$attributed_message'], ''),
                nullif(event_properties['Message ID'], ''), nullif(event_properties['message_id'], '')) AS message_id,
       coalesce(nullif(event_properties['Campaign Name'], ''), nullif(event_properties['Campaign Name '], '')) AS campaign_name,
       coalesce(map_contains(event_properties, '$flow'), false) AS is_flow
FROM email_events
