-- The dated yard updates of trailers, with the owner resolved.
SELECT updated_timestamp::DATE AS snapshot_date, equipment_id AS trailer_id, if(r.owner = '', operator, r.owner) AS owner,
       equipment_visit_id, appointment_id, yard_building_codes, is_empty, visit_reason, location_code,
       updated_timestamp, r.owner || equipment_id AS mark
FROM yard_snapshot_raw r
WHERE updated_timestamp IS NOT NULL AND ifnull(contains(lower(asset_type), 'trailer'), true)
