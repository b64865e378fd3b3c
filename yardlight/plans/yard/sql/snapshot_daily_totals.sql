-- Totals of the five latest snapshots.
-- uses: yard_history_append
WITH days AS (
    SELECT snapshot_date, count(*) AS total, sum(inbound_check)::BIGINT AS inbound FROM yard_history_append GROUP BY ALL
)
SELECT d.*, d.inbound - earlier.inbound AS inbound_change, ifnull(abs(inbound_change) > 5000, false) AS jump
FROM days d LEFT JOIN days earlier ON earlier.snapshot_date = d.snapshot_date - 1
ORDER BY d.snapshot_date DESC
LIMIT 5
