-- The outcome of every carrier file.
-- uses: carrier_feed_normalize
WITH counts AS (
    SELECT file_id, count(*) FILTER (NOT rejected) AS good, count(*) FILTER (rejected) AS bad
    FROM carrier_feed_normalize
    GROUP BY ALL
)
SELECT file_id, sender,
       CASE WHEN NOT is_first THEN 'duplicate_name' WHEN names IS NULL THEN 'unknown_carrier'
            WHEN header IS NULL THEN 'no_header' ELSE 'ok' END AS outcome,
       if(outcome = 'ok', ifnull(good, 0), NULL) AS accepted_rows,
       if(outcome = 'ok', ifnull(bad, 0), NULL) AS rejected_rows,
       if(outcome = 'ok', ifnull(array_to_string(list_filter(names, lambda name: name NOT IN header), ','), ''), NULL)
           AS missing_columns
FROM feed_files LEFT JOIN counts USING (file_id)
