-- The network's facilities, reconciled from both masters.
WITH nodes AS (
    FROM facility_nodes
    WHERE region_id = 1 AND scope IN ('US', 'CA')
    QUALIFY row_number() OVER (PARTITION BY node_code ORDER BY snapshot_date DESC NULLS FIRST, node_group, scope) = 1
), described AS (
    SELECT facility_code, facility_type, facility_region, country
    FROM appointments_hourly
    GROUP BY ALL
    HAVING country IN ('US', 'CA')
), listed AS (
    SELECT node_code AS facility_code, ifnull(node_group, facility_type) AS facility_type,
           facility_region AS region, scope AS country
    FROM nodes LEFT JOIN described ON node_code = described.facility_code
    UNION ALL
    FROM described ANTI JOIN nodes ON node_code = facility_code
)
SELECT * REPLACE (ifnull(region, 'unassigned') AS region) FROM listed
