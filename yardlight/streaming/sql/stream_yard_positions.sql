-- The positions once all updates have arrived.
-- uses: trailer_states
SELECT DISTINCT ON (owner, trailer_id) owner, trailer_id AS equipment_id, updated_timestamp, equipment_visit_id,
       appointment_id, yard_building_codes, is_empty, visit_reason, location_code
FROM trailer_states
WHERE trailer_id IS NOT NULL
ORDER BY updated_timestamp DESC, equipment_visit_id, appointment_id, yard_building_codes, is_empty, visit_reason,
         location_code
