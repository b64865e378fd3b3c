-- Per appointment, the times of one of its newest versions and how it was booked, moved and kept.
-- uses: newest_appointments
WITH newest AS (
    SELECT DISTINCT ON (appointment_id) appointment_id, facility_code AS booked_facility_code,
           trailer_id AS booked_trailer_id, created_at AS booked_at, scheduled_datetime AS scheduled_at, arrived_at,
           checkin_datetime AS dock_checkin_at
    FROM newest_appointments
    ORDER BY facility_code, trailer_id, created_at, scheduled_datetime, arrived_at, checkin_datetime
), history AS (
    SELECT appointment_id, count(*) AS appointment_versions, min(scheduled_datetime) AS earliest_scheduled_at
    FROM (SELECT DISTINCT * FROM inbound_appointments)
    GROUP BY appointment_id
)
SELECT *,
       epoch(scheduled_at - booked_at) / 3600 AS booking_lead_hours,
       epoch(scheduled_at - earliest_scheduled_at) / 3600 AS postponed_hours,
       epoch(arrived_at - scheduled_at) / 3600 AS arrival_delay_hours,
       epoch(dock_checkin_at - scheduled_at) / 3600 AS checkin_delay_hours,
       epoch(dock_checkin_at - arrived_at) / 3600 AS gate_wait_hours,
       arrived_at > scheduled_at AS arrived_late
FROM newest JOIN history USING (appointment_id)
