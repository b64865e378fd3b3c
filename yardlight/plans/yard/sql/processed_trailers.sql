-- The trailers that have left, in yard time.
-- uses: yard_time_events
SELECT equipment_visit_id, equipment_number,
       first(facility_code ORDER BY yard_time DESC, facility_code) FILTER (is_exit) AS facility_code,
       (max(yard_time) FILTER (is_exit))::DATE AS checkout_date,
       min(yard_time) FILTER (event_type = 'CHECK_IN') AS checkin_time,
       max(yard_time) FILTER (is_exit) AS checkout_time,
       round(date_diff('second', checkin_time, checkout_time) / 36) / 100 AS dwell_hours
FROM yard_time_events
WHERE equipment_visit_id IS NOT NULL
GROUP BY equipment_visit_id, equipment_number
HAVING checkout_time IS NOT NULL
