-- How far polls and feeds report the same loads and destinations.
-- uses: shipment_payload_normalize
WITH polled AS (
    SELECT carrier, shipment_id, list_distinct(list(destination)) AS by_poll FROM shipment_payload_normalize GROUP BY ALL
), fed AS (
    SELECT carrier_code AS carrier, load_id AS shipment_id, list_distinct(list(raw_destination)) AS by_feed
    FROM carrier_dwell_raw
    WHERE load_date >= DATE '2026-03-05' AND load_id <> ''
    GROUP BY ALL
)
SELECT carrier, count(*) FILTER (by_poll IS NOT NULL AND by_feed IS NOT NULL) AS both_loads,
       count(*) FILTER (by_feed IS NULL) AS polled_only, count(*) FILTER (by_poll IS NULL) AS feed_only,
       count(*) FILTER (len(by_poll) > 0 AND len(by_feed) > 0 AND NOT list_has_any(by_poll, by_feed))
           AS destination_conflicts,
       both_loads / count(*) AS overlap
FROM polled FULL JOIN fed USING (carrier, shipment_id)
GROUP BY carrier
