-- The distinct events that open or resolve a case.
SELECT DISTINCT * EXCLUDE (note), event_type <> 'RESOLVED' AS is_open
FROM case_events
WHERE event_time IS NOT NULL AND event_type IN ('OPENED', 'REOPENED', 'RESOLVED')
