-- Bookings and dock slots per facility and day.
-- uses: newest_appointments
WITH entries AS (
    SELECT facility_code, scheduled_datetime::DATE AS slot_date, appointment_id, 0 AS dock_slots
    FROM newest_appointments
    WHERE appointment_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
    UNION ALL
    SELECT facility_code, slot_hour::DATE, NULL, ifnull(dock_slots, 0) FROM appointments_hourly
)
SELECT facility_code, slot_date, count(DISTINCT appointment_id) AS booked, sum(dock_slots)::BIGINT AS slots,
       booked / nullif(slots, 0) AS utilization, booked > slots AS overbooked
FROM entries
WHERE facility_code IS NOT NULL AND slot_date IS NOT NULL
GROUP BY facility_code, slot_date
