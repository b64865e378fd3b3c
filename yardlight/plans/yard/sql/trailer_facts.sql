-- Per trailer, its visits of the last year and how long the finished ones took.
WITH visits AS (
    SELECT equipment_number, min(event_time) FILTER (event_type = 'CHECK_IN') AS checkin_time,
           epoch(max(event_time) FILTER (event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')) - checkin_time) / 3600 AS hours
    FROM yard_gate_events
    WHERE equipment_visit_id IS NOT NULL
    GROUP BY equipment_visit_id, equipment_number
)
SELECT equipment_number, count(*) AS trailer_visits, min(checkin_time) AS trailer_first_seen_at,
       avg(if(hours < 0, 0, hours)) AS trailer_avg_dwell_hours, max(if(hours < 0, 0, hours)) AS trailer_max_dwell_hours
FROM visits
WHERE checkin_time >= TIMESTAMP '2025-03-12 20:30:00'
GROUP BY equipment_number
