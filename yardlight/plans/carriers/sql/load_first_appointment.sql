-- Every load with its trailer's first active appointment after pickup.
SELECT DISTINCT ON (r.carrier_code, r.load_id, r.trailer_id, r.pickup_date)
       r.carrier_code, r.load_id, r.trailer_id, r.pickup_date,
       a.appointment_id, a.status AS appointment_status, a.scheduled_datetime, a.checkin_datetime
FROM carrier_dwell_raw r
LEFT JOIN (FROM inbound_appointments WHERE status IN ('ARRIVED', 'CHECKED_IN', 'SCHEDULED', 'NEW')) a
       ON a.trailer_id = r.trailer_id AND a.scheduled_datetime::DATE >= r.pickup_date
ORDER BY a.scheduled_datetime, a.checkin_datetime, a.appointment_id, a.status
