-- The outcome of every poll.
-- uses: poll_elements
WITH polls AS (
    SELECT *, CASE WHEN ifnull(http_status >= 400, true) THEN 'http_error'
                   WHEN elements IS NULL THEN 'not_a_list'
                   WHEN sender NOT IN ('CARRIER_A', 'CARRIER_B', 'CARRIER_E') THEN 'unknown_carrier'
                   WHEN file_id IN (SELECT file_id FROM poll_elements WHERE shipment_id IS NULL) THEN 'bad_record'
              END AS error_kind
    FROM landed_arrays
    WHERE channel = 'api'
)
SELECT file_id, sender AS carrier, if(error_kind IS NULL, 'ok', 'failed') AS status, error_kind,
       if(error_kind IS NULL, len(elements), NULL) AS record_count
FROM polls
