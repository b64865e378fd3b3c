-- First check-in, its facility and last check-out of every visit, in UTC.
WITH checkins AS (
    SELECT DISTINCT ON (equipment_visit_id) equipment_visit_id, facility_code, event_time AS checkin_time
    FROM yard_gate_events
    WHERE event_type = 'CHECK_IN' AND equipment_visit_id IS NOT NULL AND event_time IS NOT NULL
    ORDER BY event_time, facility_code
), checkouts AS (
    SELECT equipment_visit_id, max(event_time) AS checkout_time
    FROM yard_gate_events
    WHERE event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')
    GROUP BY ALL
)
SELECT *, (epoch_us(checkout_time) - epoch_us(checkin_time)) / 3.6e9 AS hours,
       checkin_time < TIMESTAMP '2025-03-12 20:30:00' AS stale
FROM checkins LEFT JOIN checkouts USING (equipment_visit_id)
