-- Each trailer's most recently created active appointment.
-- uses: appointment_latest_version
SELECT DISTINCT ON (trailer_id) trailer_id, appointment_id, facility_code, status, unit_count, carrier_code, created_at
FROM appointment_latest_version
WHERE status IN ('ARRIVED', 'CHECKED_IN', 'SCHEDULED', 'NEW') AND trailer_id IS NOT NULL
ORDER BY created_at DESC, appointment_id, facility_code, status, unit_count, carrier_code
