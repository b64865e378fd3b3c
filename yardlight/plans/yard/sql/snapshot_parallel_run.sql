-- The established and the corrected snapshot side by side, per facility.
-- uses: yard_snapshot_publish, yard_snapshot_corrected
WITH established AS (
    SELECT facility_code, [owner, equipment_number] AS trailer, count(*) AS old_rows, sum(inbound_check) AS old_inbound
    FROM yard_snapshot_publish
    GROUP BY ALL
), corrected AS (
    SELECT facility_code, [owner, equipment_number] AS trailer, count(*) AS new_rows, sum(inbound_check) AS new_inbound
    FROM yard_snapshot_corrected
    GROUP BY ALL
)
SELECT facility_code,
       ifnull(sum(old_rows), 0)::BIGINT AS established_rows, ifnull(sum(new_rows), 0)::BIGINT AS corrected_rows,
       ifnull(sum(old_inbound), 0)::BIGINT AS established_inbound,
       ifnull(sum(new_inbound), 0)::BIGINT AS corrected_inbound,
       count(*) FILTER (old_rows > 0 AND new_rows > 0) AS both_trailers,
       count(*) FILTER (new_rows IS NULL) AS established_only, count(*) FILTER (old_rows IS NULL) AS corrected_only,
       both_trailers / count(*) AS overlap
FROM established FULL JOIN corrected USING (facility_code, trailer)
GROUP BY facility_code
