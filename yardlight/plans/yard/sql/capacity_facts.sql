-- Per facility, dock slots, bookings and their ratio in five spans around the run time.
-- uses: newest_appointments
WITH bookings AS (
    SELECT DISTINCT facility_code, scheduled_datetime, appointment_id
    FROM newest_appointments
    WHERE appointment_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
), entries AS (
    SELECT facility_code, slot_hour, ifnull(dock_slots, 0) AS slots, 0 AS booked FROM appointments_hourly
    UNION ALL SELECT facility_code, scheduled_datetime, 0, 1 FROM bookings
), spanned AS (
    SELECT *, slot_hour >= TIMESTAMP '2026-03-12 20:00:00' AS next_24h, slot_hour::DATE = DATE '2026-03-12' AS today,
           next_24h AND slot_hour < TIMESTAMP '2026-03-12 21:00:00' AS this_hour, next_24h AND today AS rest_of_day,
           slot_hour::DATE < DATE '2026-03-12' AS past_week
    FROM entries
    WHERE slot_hour >= TIMESTAMP '2026-03-05 00:00:00' AND slot_hour < TIMESTAMP '2026-03-13 20:00:00'
)
SELECT facility_code,
       sum(if(this_hour, slots, 0))::BIGINT AS slots_this_hour,
       sum(if(this_hour, booked, 0))::BIGINT AS booked_this_hour,
       booked_this_hour / nullif(slots_this_hour, 0) AS utilization_this_hour,
       sum(if(rest_of_day, slots, 0))::BIGINT AS slots_rest_of_day,
       sum(if(rest_of_day, booked, 0))::BIGINT AS booked_rest_of_day,
       booked_rest_of_day / nullif(slots_rest_of_day, 0) AS utilization_rest_of_day,
       sum(if(today, slots, 0))::BIGINT AS slots_today,
       sum(if(today, booked, 0))::BIGINT AS booked_today,
       booked_today / nullif(slots_today, 0) AS utilization_today,
       sum(if(next_24h, slots, 0))::BIGINT AS slots_next_24h,
       sum(if(next_24h, booked, 0))::BIGINT AS booked_next_24h,
       booked_next_24h / nullif(slots_next_24h, 0) AS utilization_next_24h,
       sum(if(past_week, slots, 0))::BIGINT AS slots_past_week,
       sum(if(past_week, booked, 0))::BIGINT AS booked_past_week,
       booked_past_week / nullif(slots_past_week, 0) AS utilization_past_week,
       booked_today > slots_today AS overbooked_today
FROM spanned
GROUP BY facility_code
