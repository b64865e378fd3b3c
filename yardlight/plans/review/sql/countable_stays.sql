-- The stays that count towards a facility's stock; an open one ends in the far future.
-- uses: gate_stays
SELECT facility_code, checkin_time, ifnull(checkout_time, TIMESTAMP 'infinity') AS left_at
FROM gate_stays
WHERE facility_code IS NOT NULL AND NOT stale AND left_at >= checkin_time
