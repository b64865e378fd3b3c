-- Each day's last state of every trailer, by owner and id written together.
-- uses: trailer_states
SELECT DISTINCT ON (snapshot_date, mark) * EXCLUDE (mark)
FROM trailer_states
ORDER BY updated_timestamp DESC, trailer_id, owner, equipment_visit_id, appointment_id, yard_building_codes,
         is_empty, visit_reason, location_code
