-- The home region's gate events with their time on Pacific clocks.
SELECT *, event_time AT TIME ZONE 'UTC' AT TIME ZONE 'US/Pacific' AS yard_time,
       event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT') AS is_exit
FROM yard_gate_events
WHERE region_id = 1 AND event_time IS NOT NULL
