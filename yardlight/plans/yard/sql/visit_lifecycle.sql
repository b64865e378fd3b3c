-- Check-in, check-out and moves from the last eight days of events.
-- uses: yard_time_events
SELECT equipment_visit_id, equipment_number,
       min(yard_time) FILTER (event_type = 'CHECK_IN') AS checkin_time,
       max(yard_time) FILTER (is_exit) AS checkout_time,
       count(*) FILTER (event_type = 'LOCATION_AUDIT') AS location_changes
FROM yard_time_events
WHERE event_time > TIMESTAMP '2026-03-04 20:30:00'
GROUP BY ALL
