-- Reported codes that no facility master knows.
SELECT carrier_code, reported_code, count(*) AS report_rows, count(DISTINCT nullif(load_id, '')) AS loads,
       min(load_date) AS first_seen, max(load_date) AS last_seen
FROM (SELECT *, ifnull(raw_destination, next_facility) AS reported_code FROM carrier_dwell_raw)
ANTI JOIN facility_nodes ON node_code = reported_code
ANTI JOIN appointments_hourly ON facility_code = reported_code
WHERE reported_code IS NOT NULL
GROUP BY ALL
