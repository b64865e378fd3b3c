-- The live snapshot with the facts of each row's position, appointment, visit, trailer, yard, docks and loads.
-- uses: live_positions, appointment_facts, visit_facts, trailer_facts, capacity_facts, load_facts
WITH partnered AS (
    SELECT *, [code FOR code IN string_split(detail.yard_building_codes, '/')[1:2]
               IF code NOT IN (facility_code, '')][1] AS partner
    FROM live_positions
), positions AS (
    SELECT * EXCLUDE (detail, partner), TIMESTAMP '2026-03-12 20:30:00' AS snapshot_time,
           date_trunc('week', snapshot_date)::DATE AS snapshot_week, detail.country, detail.yard_building_codes,
           partner IS NOT NULL AS is_shared_yard, partner AS partner_facility_code, detail.location_code,
           upper(string_split(detail.location_code, '-')[1]) AS location_kind, detail.visit_reason,
           detail.updated_timestamp AS position_updated_at,
           epoch(snapshot_time - position_updated_at) / 3600 AS position_age_hours,
           detail.reported_id AS reported_appointment_id,
           CASE WHEN detail.matched_id IS NULL THEN 'none' WHEN detail.reported_id IS NULL THEN 'fallback'
                ELSE 'primary' END AS match_type,
           detail.matched_id AS appointment_id
    FROM partnered
), trailers AS (
    SELECT DISTINCT ON (facility_code, owner, equipment_number) *
    FROM positions
    ORDER BY inbound_check DESC, yard_dwell_hours DESC, unit_count DESC, is_empty DESC, location_kind DESC
), yards AS (
    SELECT facility_code, count(*) AS yard_trailers, count(*) FILTER (inbound_check = 1) AS yard_inbound_trailers,
           count(*) FILTER (lower(is_empty) = 'true') AS yard_empty_trailers,
           count(*) FILTER (location_kind = 'DOOR') AS yard_trailers_at_doors,
           (sum(unit_count) FILTER (inbound_check = 1))::BIGINT AS yard_inbound_units,
           avg(if(yard_dwell_hours < 0, 0, yard_dwell_hours)) AS yard_avg_dwell_hours,
           max(if(yard_dwell_hours < 0, 0, yard_dwell_hours)) AS yard_max_dwell_hours
    FROM trailers
    GROUP BY facility_code
)
SELECT *, facility_code = booked_facility_code AS is_at_booked_facility,
       equipment_number = booked_trailer_id AS is_booked_trailer,
       yard_dwell_hours - yard_avg_dwell_hours AS dwell_above_yard_avg_hours,
       yard_inbound_trailers * 7 / nullif(slots_past_week, 0) AS yard_backlog_days
FROM positions
LEFT JOIN appointment_facts USING (appointment_id)
LEFT JOIN visit_facts USING (equipment_visit_id)
LEFT JOIN trailer_facts USING (equipment_number)
LEFT JOIN yards USING (facility_code)
LEFT JOIN capacity_facts USING (facility_code)
LEFT JOIN load_facts USING (facility_code)
