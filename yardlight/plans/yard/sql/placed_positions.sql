-- Every day's positions with their facilities and appointments, before gate times are added.
-- uses: daily_positions, facility_dimension, appointment_latest_version, trailer_fallback_appointment
SELECT p.snapshot_date, f.facility_code, f.facility_type, f.region, p.equipment_visit_id,
       p.trailer_id AS equipment_number, p.owner, p.is_empty,
       if(p.appointment_id IS NULL, assumed.carrier_code, named.carrier_code) AS carrier_code,
       if(p.appointment_id IS NULL, assumed.status, named.status) AS appointment_status,
       if(p.appointment_id IS NULL, assumed.unit_count, named.unit_count) AS unit_count,
       if(lower(p.visit_reason) IS DISTINCT FROM 'outbound' AND lower(p.is_empty) IS DISTINCT FROM 'true'
          AND named.status IN ('ARRIVED', 'CHECKED_IN', 'CLOSED', 'DEFECT', 'SCHEDULED', 'NEW'), 1, 0) AS inbound_check,
       struct_pack(f.country, p.yard_building_codes, p.location_code, p.visit_reason, p.updated_timestamp,
                   reported_id := p.appointment_id,
                   matched_id := if(p.appointment_id IS NULL, assumed.appointment_id, named.appointment_id)) AS detail
FROM (SELECT *, unnest(list_distinct(string_split(yard_building_codes || '/', '/')[1:2])) AS code FROM daily_positions) p
JOIN facility_dimension f ON f.facility_code = p.code
LEFT JOIN appointment_latest_version named ON named.appointment_id = p.appointment_id
LEFT JOIN trailer_fallback_appointment assumed ON assumed.trailer_id = p.trailer_id
