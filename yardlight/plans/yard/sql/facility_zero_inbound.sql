-- Facilities without inbound trailers today.
-- uses: yard_snapshot_publish, yard_history_append
WITH today AS (
    SELECT facility_code, count(*) AS today_rows, max(inbound_check) AS has_inbound
    FROM yard_snapshot_publish WHERE snapshot_date = DATE '2026-03-12' GROUP BY ALL
), yesterday AS (
    SELECT facility_code, count(*) FILTER (inbound_check = 1) AS inbound
    FROM yard_history_append WHERE snapshot_date = DATE '2026-03-11' GROUP BY ALL
)
SELECT facility_code, today_rows, ifnull(inbound, 0) AS yesterday_inbound, yesterday_inbound > 100 AS alert
FROM today LEFT JOIN yesterday USING (facility_code)
WHERE has_inbound = 0
