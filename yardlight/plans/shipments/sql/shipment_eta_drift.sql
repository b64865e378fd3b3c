-- The change from each shipment's first eta to its latest, per carrier and first promised day.
-- uses: shipment_payload_normalize
WITH estimates AS (
    SELECT carrier, first(eta ORDER BY polled_at, file_id, position) AS first_eta,
           (epoch_us(last(eta ORDER BY polled_at, file_id, position)) - epoch_us(first_eta)) / 3.6e9 AS drift
    FROM shipment_payload_normalize
    WHERE eta IS NOT NULL
    GROUP BY carrier, shipment_id
)
SELECT carrier, first_eta::DATE AS promised_date, count(*) AS shipments, count(*) FILTER (drift > 0) AS postponed,
       count(*) FILTER (drift < 0) AS brought_forward, avg(drift) AS avg_drift_hours, max(drift) AS max_drift_hours
FROM estimates
GROUP BY ALL
