-- For each code that no facility master knows, the known facility planned for most of its loads.
-- uses: carrier_unmapped_destinations
WITH plans AS (
    SELECT shipment_id AS load_id, any_value(final_destination) AS facility
    FROM load_summary
    WHERE final_destination <> ''
    GROUP BY shipment_id
    HAVING count(DISTINCT final_destination) = 1
), votes AS (
    SELECT carrier_code, reported_code, facility, count(DISTINCT load_id) AS loads
    FROM (SELECT *, ifnull(raw_destination, next_facility) AS reported_code FROM carrier_dwell_raw WHERE load_id <> '')
    SEMI JOIN carrier_unmapped_destinations USING (carrier_code, reported_code)
    JOIN plans USING (load_id)
    WHERE facility IN (SELECT node_code FROM facility_nodes UNION SELECT facility_code FROM appointments_hourly)
    GROUP BY ALL
)
SELECT carrier_code, reported_code, first(facility ORDER BY loads DESC, facility) AS suggested_facility,
       max(loads) AS agreeing_loads, sum(loads)::BIGINT AS planned_loads, agreeing_loads / planned_loads AS confidence,
       CASE WHEN planned_loads < 3 THEN 'too_few_loads' WHEN confidence > 0.5 THEN 'map' ELSE 'relay' END AS advice
FROM votes
GROUP BY carrier_code, reported_code
