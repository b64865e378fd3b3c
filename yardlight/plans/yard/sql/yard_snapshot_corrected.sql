-- The live snapshot without its known faults.
-- uses: trailer_states, facility_dimension, yard_time_events, trailer_fallback_appointment
WITH positions AS (
    SELECT DISTINCT ON (owner, trailer_id) *
    FROM trailer_states
    WHERE trailer_id IS NOT NULL AND snapshot_date = (SELECT max(updated_timestamp)::DATE FROM yard_snapshot_raw)
    ORDER BY updated_timestamp DESC, equipment_visit_id, appointment_id, yard_building_codes, is_empty, visit_reason,
             location_code
), facilities AS (
    SELECT DISTINCT ON (facility_code) * FROM facility_dimension ORDER BY facility_type, region
), named AS (
    SELECT DISTINCT ON (appointment_id) * FROM appointment_latest_version ORDER BY status, unit_count, carrier_code
), visits AS (
    SELECT equipment_visit_id,
           min(event_time) FILTER (event_type = 'CHECK_IN') AS checkin_time,
           max(event_time) FILTER (is_exit) AS checkout_time,
           count(DISTINCT event_time) FILTER (event_type = 'LOCATION_AUDIT') AS location_changes
    FROM yard_time_events
    GROUP BY ALL
)
SELECT p.snapshot_date, f.facility_code, f.facility_type, f.region, p.equipment_visit_id,
       p.trailer_id AS equipment_number, p.owner, p.is_empty,
       if(named.appointment_id IS NULL, assumed.carrier_code, named.carrier_code) AS carrier_code,
       if(named.appointment_id IS NULL, assumed.status, named.status) AS appointment_status,
       if(named.appointment_id IS NULL, assumed.unit_count, named.unit_count) AS unit_count,
       checkin_time, checkout_time, location_changes,
       round(date_diff('second', checkin_time, ifnull(checkout_time, TIMESTAMP '2026-03-12 20:30:00')) / 36) / 100
           AS yard_dwell_hours,
       if(lower(p.visit_reason) IS DISTINCT FROM 'outbound' AND lower(p.is_empty) IS DISTINCT FROM 'true'
          AND appointment_status IN ('ARRIVED', 'CHECKED_IN', 'CLOSED', 'DEFECT', 'SCHEDULED', 'NEW'), 1, 0)
           AS inbound_check
FROM positions p
JOIN facilities f ON list_contains(string_split(p.yard_building_codes || '/', '/')[1:2], f.facility_code)
LEFT JOIN visits v ON v.equipment_visit_id = p.equipment_visit_id
LEFT JOIN named ON named.appointment_id = p.appointment_id
LEFT JOIN trailer_fallback_appointment assumed ON assumed.trailer_id = p.trailer_id
