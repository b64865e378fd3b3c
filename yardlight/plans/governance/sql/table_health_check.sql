-- The state of every registered table.
WITH measured(table_name, row_count, latest_date) AS (
    SELECT 'yard_gate_events', count(*), max(received_at)::DATE FROM yard_gate_events
    UNION ALL SELECT 'yard_snapshot_raw', count(*), max(updated_timestamp)::DATE FROM yard_snapshot_raw
    UNION ALL SELECT 'carrier_dwell_raw', count(*), max(load_date) FROM carrier_dwell_raw
    UNION ALL SELECT 'case_events', count(*), max(recorded_at)::DATE FROM case_events
    UNION ALL SELECT 'facility_nodes', count(*), max(snapshot_date) FROM facility_nodes
    UNION ALL SELECT 'load_summary', count(*), NULL FROM load_summary
)
SELECT *, CASE WHEN row_count = 0 THEN 'empty'
               WHEN table_name = 'load_summary' OR latest_date >= DATE '2026-03-11' THEN 'ok'
               ELSE 'stale' END AS status
FROM measured
UNION ALL SELECT 'legacy_yard_feed', NULL, NULL, 'missing'
