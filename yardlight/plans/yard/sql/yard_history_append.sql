-- The snapshot at the close of every day.
-- uses: placed_positions, yard_time_events
WITH closes AS (
    SELECT DISTINCT snapshot_date, least(snapshot_date + TIME '23:59:59', TIMESTAMP '2026-03-12 20:30:00') AS closed_at
    FROM placed_positions
), lifecycles AS (
    SELECT snapshot_date, equipment_visit_id, equipment_number,
           min(yard_time) FILTER (event_type = 'CHECK_IN') AS checkin_time,
           max(yard_time) FILTER (is_exit) AS checkout_time,
           count(*) FILTER (event_type = 'LOCATION_AUDIT') AS location_changes
    FROM closes JOIN yard_time_events ON event_time > closed_at - INTERVAL 8 DAY AND event_time <= closed_at
    GROUP BY ALL
)
SELECT p.* EXCLUDE (detail, inbound_check), checkin_time, checkout_time, location_changes,
       round(date_diff('second', checkin_time, ifnull(checkout_time, closed_at)) / 36) / 100 AS yard_dwell_hours,
       inbound_check
FROM placed_positions p
JOIN closes c ON c.snapshot_date = p.snapshot_date
LEFT JOIN lifecycles v ON v.snapshot_date = p.snapshot_date AND v.equipment_visit_id = p.equipment_visit_id
