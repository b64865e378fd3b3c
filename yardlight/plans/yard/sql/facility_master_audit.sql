-- Every facility code in use and how the masters know it.
WITH codes AS (
    SELECT node_code AS code FROM facility_nodes
    UNION SELECT facility_code FROM appointments_hourly
    UNION SELECT unnest(string_split(yard_building_codes, '/')[1:2]) FROM yard_snapshot_raw
), named AS (
    SELECT unnest(list_distinct(string_split(yard_building_codes, '/')[1:2])) AS piece FROM yard_snapshot_raw
), counted AS (
    SELECT code AS facility_code,
           EXISTS (FROM facility_nodes WHERE node_code = code AND region_id = 1 AND scope IN ('US', 'CA')) AS in_nodes,
           (SELECT count(DISTINCT (h.facility_type, h.facility_region, h.country))
            FROM appointments_hourly h WHERE h.facility_code = code AND h.country IN ('US', 'CA')) AS hourly_variants,
           (SELECT count(*) FROM named WHERE piece = code) AS position_rows
    FROM codes
    WHERE code <> ''
)
SELECT *, CASE WHEN hourly_variants > 1 THEN 'ambiguous'
               WHEN in_nodes AND hourly_variants = 1 THEN 'ok'
               WHEN in_nodes THEN 'nodes_only'
               WHEN hourly_variants = 1 THEN 'hourly_only'
               ELSE 'unknown' END AS finding
FROM counted
