-- Per facility, the trailers on site and the shipments that are still expected.
-- uses: shipment_poll_upsert, stream_visit_state, stream_yard_positions
WITH standing AS (
    SELECT split_part(yard_building_codes, '/', 1) AS facility_code, count(*) AS trailers
    FROM stream_yard_positions
    SEMI JOIN (FROM stream_visit_state WHERE checkin_time IS NOT NULL) USING (equipment_visit_id)
    ANTI JOIN (FROM stream_visit_state WHERE checkout_time IS NOT NULL) USING (equipment_visit_id)
    GROUP BY ALL
), expected AS (
    SELECT destination AS facility_code, count(*) AS shipments,
           count(*) FILTER (eta < TIMESTAMP '2026-03-12 20:30:00') AS late,
           count(*) FILTER (eta < TIMESTAMP '2026-03-13 20:30:00') - late AS due, count(*) - count(eta) AS undated
    FROM shipment_poll_upsert
    WHERE status IS NULL OR lower(status) <> 'delivered'
    GROUP BY destination
)
SELECT facility_code, ifnull(trailers, 0) AS trailers_on_site, ifnull(shipments, 0) AS expected_shipments,
       ifnull(late, 0) AS overdue, ifnull(due, 0) AS due_24_hours, ifnull(undated, 0) AS without_eta
FROM standing FULL JOIN expected USING (facility_code)
WHERE facility_code <> ''
