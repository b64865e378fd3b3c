-- Facilities grouped by the yards that they share.
WITH RECURSIVE updates AS (
    SELECT list_filter(string_split(yard_building_codes, '/')[1:2], lambda piece: piece <> '') AS codes,
           equipment_visit_id
    FROM yard_snapshot_raw
), named AS (
    SELECT DISTINCT unnest(codes) AS code, equipment_visit_id FROM updates
), links AS (
    SELECT codes[1] AS one, codes[2] AS other FROM updates WHERE len(codes) = 2
    UNION SELECT codes[2], codes[1] FROM updates WHERE len(codes) = 2
), connected(code, reached) AS (
    SELECT code, code FROM named
    UNION SELECT code, other FROM connected JOIN links ON one = reached
), campuses AS (
    SELECT code, min(reached) AS campus_code, count(*) AS campus_size FROM connected GROUP BY code
), visits AS (
    SELECT campus_code, count(DISTINCT equipment_visit_id) AS campus_visits
    FROM named JOIN campuses USING (code)
    GROUP BY campus_code
)
SELECT code AS facility_code, campus_code, campus_size, campus_visits FROM campuses JOIN visits USING (campus_code)
