-- Per visit, its whole gate history: milestones, counts of events, true dwell and detention.
WITH visits AS (
    SELECT equipment_visit_id,
           min(event_time) FILTER (event_type = 'CHECK_IN') AS gate_in_at,
           max(event_time) FILTER (event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')) AS gate_out_at,
           min(event_time) AS first_event_at, max(event_time) AS last_event_at, max(received_at) AS last_received_at,
           min(event_time) FILTER (event_type = 'LOCATION_AUDIT') AS first_move_at,
           max(event_time) FILTER (event_type = 'LOCATION_AUDIT') AS last_move_at,
           min(event_time) FILTER (event_type = 'DOCK_ASSIGN') AS dock_assigned_at,
           max(event_time) FILTER (event_type = 'SEAL_CHECK') AS seal_checked_at,
           count(*) AS gate_events,
           count(*) FILTER (event_type = 'CHECK_IN') AS checkin_events,
           count(*) FILTER (event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')) AS exit_events,
           count(*) FILTER (event_type = 'LOCATION_AUDIT') AS move_events,
           count(*) FILTER (event_type = 'DOCK_ASSIGN') AS dock_assignments,
           count(*) FILTER (event_type = 'SEAL_CHECK') AS seal_checks
    FROM yard_gate_events
    GROUP BY equipment_visit_id
)
SELECT *,
       epoch(ifnull(gate_out_at, TIMESTAMP '2026-03-12 20:30:00') - gate_in_at) / 3600 AS true_dwell_hours,
       CASE WHEN true_dwell_hours >= 120 THEN 'Critical' WHEN true_dwell_hours >= 72 THEN 'High'
            WHEN true_dwell_hours >= 24 THEN 'Watch' ELSE 'Normal' END AS risk_tier,
       gate_in_at IS NOT NULL AND gate_out_at IS NULL AS is_on_site,
       gate_in_at < TIMESTAMP '2025-03-12 20:30:00' AS is_stale_entry,
       gate_in_at + INTERVAL 48 HOUR AS free_time_ends_at,
       if(true_dwell_hours < 48, 0, true_dwell_hours - 48) AS detention_hours,
       epoch(dock_assigned_at - gate_in_at) / 3600 AS hours_to_dock,
       epoch(TIMESTAMP '2026-03-12 20:30:00' - last_event_at) / 3600 AS silent_hours
FROM visits
