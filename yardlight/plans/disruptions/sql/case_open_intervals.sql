-- The periods in which each case was open.
-- uses: case_state_events
WITH changes AS (
    FROM case_state_events
    QUALIFY is_open <> lag(is_open, 1, false) OVER (PARTITION BY case_id ORDER BY event_time, event_id)
)
SELECT case_id, ((row_number() OVER in_turn + 1) // 2)::INTEGER AS interval_no, queue_name, event_time AS opened_at,
       lead(event_time) OVER in_turn AS resolved_at
FROM changes
WINDOW in_turn AS (PARTITION BY case_id ORDER BY event_time, event_id)
QUALIFY is_open
