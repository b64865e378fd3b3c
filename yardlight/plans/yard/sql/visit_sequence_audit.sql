-- Visits with each kind of fault, by the week of their first event.
WITH visits AS (
    SELECT date_trunc('week', min(event_time))::DATE AS week_start,
           count(DISTINCT event_time) FILTER (event_type = 'CHECK_IN') AS checkins,
           min(event_time) FILTER (event_type = 'CHECK_IN') AS checkin_time,
           max(event_time) FILTER (event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')) AS checkout_time,
           count(DISTINCT equipment_number) + bool_or(equipment_number IS NULL)::INTEGER AS numbers,
           count(DISTINCT facility_code) AS facilities
    FROM yard_gate_events
    WHERE equipment_visit_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY equipment_visit_id
)
SELECT week_start, count(*) AS visits,
       count(*) FILTER (checkins = 0) AS without_checkin,
       count(*) FILTER (checkout_time IS NULL) AS without_checkout,
       count(*) FILTER (checkins > 1) AS checked_in_twice,
       count(*) FILTER (checkout_time < checkin_time) AS left_before_arriving,
       count(*) FILTER (numbers > 1) AS several_numbers,
       count(*) FILTER (facilities > 1) AS several_facilities
FROM visits
GROUP BY ALL
