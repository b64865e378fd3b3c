-- The newest day's placed positions with their gate times and dwell.
-- uses: placed_positions, visit_lifecycle
SELECT p.* EXCLUDE (inbound_check), checkin_time, checkout_time, location_changes,
       round(date_diff('second', checkin_time, ifnull(checkout_time, TIMESTAMP '2026-03-12 20:30:00')) / 36) / 100
           AS yard_dwell_hours,
       inbound_check
FROM placed_positions p
LEFT JOIN visit_lifecycle v ON v.equipment_visit_id = p.equipment_visit_id
WHERE snapshot_date = (SELECT max(updated_timestamp)::DATE FROM yard_snapshot_raw)
