-- The last week of the consolidated loads with destination, dwell and risk; `inserted` marks the new ones.
-- uses: carrier_feed_consolidate
SELECT r.load_id, r.carrier_code, r.trailer_id, r.origin_facility,
       coalesce(s.final_destination, r.raw_destination, r.next_facility) AS destination_facility,
       r.pickup_date, r.delivery_date, r.current_stage, r.load_date,
       if(r.current_stage = 'AT_DESTINATION', date_diff('hour', a.checkin_datetime, TIMESTAMP '2026-03-12 20:30:00'), NULL)
           AS dwell_hours,
       CASE WHEN dwell_hours >= 120 THEN 'Critical' WHEN dwell_hours >= 72 THEN 'High'
            WHEN dwell_hours >= 24 THEN 'Watch' ELSE 'Normal' END AS risk_tier,
       r.inserted
FROM (FROM carrier_feed_consolidate WHERE load_date >= DATE '2026-03-05') r
LEFT JOIN load_summary s ON s.shipment_id = r.load_id
LEFT JOIN (FROM inbound_appointments WHERE status IN ('ARRIVED', 'CHECKED_IN', 'SCHEDULED', 'NEW')) a
       ON a.trailer_id = r.trailer_id AND a.scheduled_datetime::DATE >= r.pickup_date
