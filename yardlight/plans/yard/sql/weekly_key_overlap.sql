-- Visits per week that the gate log, the yard updates or both know.
WITH gate AS (
    SELECT DISTINCT date_trunc('week', event_time)::DATE AS week_start, equipment_visit_id, true AS at_gate
    FROM yard_gate_events
), yard AS (
    SELECT DISTINCT date_trunc('week', updated_timestamp)::DATE AS week_start, equipment_visit_id, true AS in_yard
    FROM yard_snapshot_raw
)
SELECT week_start, count(*) FILTER (at_gate AND in_yard) AS both_keys, count(*) FILTER (in_yard IS NULL) AS gate_only,
       count(*) FILTER (at_gate IS NULL) AS snapshot_only, both_keys / count(*) AS overlap
FROM gate FULL JOIN yard USING (week_start, equipment_visit_id)
WHERE week_start IS NOT NULL AND equipment_visit_id IS NOT NULL
GROUP BY week_start
