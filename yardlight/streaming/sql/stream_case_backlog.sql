-- The backlog once all events have arrived.
-- uses: case_state_events
SELECT queue_name, facility_code, count(*) AS open_cases, count(*) FILTER (event_type = 'REOPENED') AS reopened_cases,
       min(event_time) AS oldest_event_time
FROM (SELECT DISTINCT ON (case_id) * FROM case_state_events ORDER BY event_time DESC, event_id DESC)
WHERE is_open
GROUP BY ALL
