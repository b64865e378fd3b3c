-- The open cases per queue as known each morning.
-- uses: case_state_events
WITH runs AS (
    FROM generate_series(TIMESTAMP '2025-12-15 06:00:00', TIMESTAMP '2026-03-12 06:00:00', INTERVAL 1 DAY) days(run_at)
), known AS (
    SELECT DISTINCT ON (run_at, case_id) run_at, queue_name AS section, is_open
    FROM runs JOIN case_state_events ON recorded_at <= run_at
    ORDER BY event_time DESC, event_id DESC
)
SELECT run_at::DATE AS snapshot_date, section, count(*) FILTER (is_open) AS open_count
FROM (SELECT run_at, unnest(['Queue A', 'Queue B', 'Queue C', 'Queue D']) AS section FROM runs)
LEFT JOIN known USING (run_at, section)
GROUP BY ALL
