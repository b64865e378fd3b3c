-- The visits once all events have arrived.
-- uses: yard_time_events
SELECT equipment_visit_id, equipment_number,
       min(yard_time) FILTER (event_type = 'CHECK_IN') AS checkin_time,
       max(yard_time) FILTER (is_exit) AS checkout_time,
       count(*) FILTER (event_type = 'LOCATION_AUDIT') AS location_changes
FROM yard_time_events
WHERE received_at <= event_time + INTERVAL 8 DAY
GROUP BY ALL
