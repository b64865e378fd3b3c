-- Hours beyond free time per owner and week.
-- uses: gate_stays
WITH owners AS (
    SELECT DISTINCT ON (equipment_visit_id) equipment_visit_id, if(owner = '', operator, owner) AS holder
    FROM yard_snapshot_raw
    WHERE updated_timestamp IS NOT NULL
    ORDER BY updated_timestamp DESC, holder
)
SELECT holder AS owner, date_trunc('week', checkout_time)::DATE AS week_start, count(*) AS visits,
       count(*) FILTER (hours > 48) AS detained_visits,
       sum(greatest(hours - 48, 0)) AS detention_hours, avg(greatest(hours - 48, 0)) AS avg_detention_hours
FROM gate_stays LEFT JOIN owners USING (equipment_visit_id)
WHERE checkout_time IS NOT NULL AND NOT stale
GROUP BY ALL
