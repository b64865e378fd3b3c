-- The load records that a consolidation inserts into an empty table.
-- uses: carrier_feed_normalize
SELECT DISTINCT ON (carrier_code, load_id, trailer_id, load_date) n.* EXCLUDE (file_id, line_no, rejected), file_id
FROM carrier_feed_normalize n JOIN feed_files USING (file_id)
WHERE is_first AND NOT rejected
ORDER BY landed_at, file_id, line_no
