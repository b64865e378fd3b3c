-- What a consolidation would do with each line, per carrier and day.
-- uses: carrier_feed_normalize
WITH lines AS (
    SELECT n.*, EXISTS (
               FROM carrier_dwell_raw r
               WHERE r.carrier_code = n.carrier_code AND r.load_id = n.load_id AND r.trailer_id = n.trailer_id
                 AND r.load_date = n.load_date) AS stored
    FROM carrier_feed_normalize n JOIN feed_files USING (file_id)
    WHERE is_first
)
SELECT carrier_code, load_date, count(*) AS lines_read, count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected) - count(DISTINCT (load_id, trailer_id)) FILTER (NOT rejected) AS repeated_rows,
       count(DISTINCT (load_id, trailer_id)) FILTER (NOT rejected AND stored) AS already_loaded,
       count(DISTINCT (load_id, trailer_id)) FILTER (NOT rejected AND NOT stored) AS would_insert
FROM lines
GROUP BY ALL
