-- The shipments table after all polls.
-- uses: shipment_payload_normalize
SELECT DISTINCT shipment_id, first_value(carrier) OVER records AS carrier, first_value(origin) OVER records AS origin,
       first_value(destination) OVER records AS destination, last_value(status) OVER records AS status,
       last_value(eta) OVER records AS eta, last_value(polled_at) OVER records AS updated_at
FROM shipment_payload_normalize
WINDOW records AS (
    PARTITION BY shipment_id ORDER BY polled_at, file_id, position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
