-- The positions of the newest day.
-- uses: daily_positions
SELECT * EXCLUDE (updated_timestamp)
FROM daily_positions
WHERE snapshot_date = (SELECT max(updated_timestamp)::DATE FROM yard_snapshot_raw)
