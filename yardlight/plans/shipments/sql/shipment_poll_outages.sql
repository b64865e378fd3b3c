-- The hours in which all of a carrier's polls failed, with its next successful poll.
-- uses: shipment_poll_report
WITH polls AS (
    SELECT file_id, carrier, error_kind, landed_at FROM shipment_poll_report JOIN landed_files USING (file_id)
    WHERE carrier IN ('CARRIER_A', 'CARRIER_B', 'CARRIER_E')
), failed AS (
    SELECT carrier, date_trunc('hour', landed_at) AS poll_hour, count(*) AS failed_polls,
           last(error_kind ORDER BY landed_at, file_id) AS last_error, min(landed_at) AS failing_since
    FROM polls
    GROUP BY ALL
    HAVING bool_and(error_kind IS NOT NULL)
)
SELECT failed.*, good.landed_at AS recovered_at, epoch(recovered_at - failing_since) / 3600 AS hours_to_recover
FROM failed
ASOF LEFT JOIN (FROM polls WHERE error_kind IS NULL) good
     ON good.carrier = failed.carrier AND failing_since < good.landed_at
