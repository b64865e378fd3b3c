-- Trailers that the live snapshot lists more than once at a facility.
-- uses: yard_snapshot_publish
SELECT facility_code, owner, equipment_number, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM yard_snapshot_publish whole_row
GROUP BY ALL
HAVING row_count > 1
